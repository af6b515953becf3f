"""Training sequences of a fixed length, filled with documents that are alike.

Each document becomes a hashed vector of its tokens, projected to three
dimensions.  A Hilbert curve runs through these dimensions so that points next
to each other on the curve are close in space.  The documents are sorted along
the curve, laid end to end and cut at every `length` tokens: a sequence holds
neighbours, and only the very last one isn't full.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from burstwatch.llm.bytescan import slices
from burstwatch.llm.sizing import sent
from burstwatch.workspace import save_table

LENGTH = 1024
#: The id after every document.
SEPARATOR = 0
#: Counters of a document's hashed vector, and dimensions and bits of its place in space.
_BUCKETS, _DIMENSIONS, _BITS = 256, 3, 16
#: Documents and bytes of text that are tokenized at once; a longer text is taken by itself.
_DOCUMENTS, _BYTES = 2000, 1 << 20
#: How byte-level tokenizers divide a text before they merge bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_PROJECTION = np.random.default_rng(7).standard_normal((_BUCKETS, _DIMENSIONS))


def byte_pairs(definition: str) -> tiktoken.Encoding:
    """The tokenizer of a byte-level BPE definition, in an engine that gives the same ids in a quarter of the time.

    Such a vocabulary spells every byte as a printable character, and its ids are in the order of the merges.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = (code for code in range(256) if code not in shown)
    byte_of = {chr(code): code for code in shown} | {chr(256 + place): code for place, code in enumerate(hidden)}
    found = json.loads(definition)
    markers = {token["content"] for token in found["added_tokens"]}  # written in a text, they are ordinary text
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in found["model"]["vocab"].items() if token not in markers}
    return tiktoken.Encoding("byte-pairs", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> tiktoken.Encoding:
    """One tokenizer for all tasks of a process."""
    return byte_pairs(definition)


def hilbert_keys(points: np.ndarray, bits: int = _BITS) -> np.ndarray:
    """Position of each point (whole numbers below 2**bits, one row each) along the Hilbert curve."""
    axes = points.T.astype(np.int64).copy()
    count = len(axes)
    bit = 1 << (bits - 1)
    while bit > 1:  # undo the turns and reflections of the curve, from large cubes to small ones
        low = bit - 1
        for axis in range(count):
            set_here = (axes[axis] & bit) != 0
            swapped = np.where(set_here, 0, (axes[0] ^ axes[axis]) & low)
            axes[0] ^= np.where(set_here, low, swapped)
            axes[axis] ^= swapped
        bit >>= 1
    for axis in range(1, count):  # Gray code over the axes
        axes[axis] ^= axes[axis - 1]
    turn = np.zeros_like(axes[0])
    bit = 1 << (bits - 1)
    while bit > 1:
        turn ^= np.where(axes[-1] & bit, bit - 1, 0)
        bit >>= 1
    axes ^= turn
    keys = np.zeros_like(axes[0])
    for place in range(bits - 1, -1, -1):
        for axis in range(count):
            keys = (keys << 1) | ((axes[axis] >> place) & 1)
    return keys


def curve_keys(ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where each document lies on the curve, from its hashed and projected token counts."""
    count = len(ends) - 1
    owner = np.repeat(np.arange(count), np.diff(ends))
    bucket = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(56)
    vectors = np.bincount(owner * _BUCKETS + bucket.astype(np.int64), minlength=count * _BUCKETS).reshape(count, _BUCKETS)
    vectors = np.log1p(vectors)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    # The projections spread like a bell curve; this makes their places about evenly frequent.
    spread = (1 + np.tanh(0.8 * (vectors @ _PROJECTION))) / 2
    return hilbert_keys(np.minimum(spread * (1 << _BITS), (1 << _BITS) - 1).astype(np.int64))


def tokenized(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """`docs` without the text, with `ids` (unsigned 32-bit little-endian, the separator last), `tokens` and `curve`."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = docs.drop(text_col)
    names = kept.columns
    added = [StructField("ids", BinaryType()), StructField("tokens", LongType()), StructField("curve", LongType())]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            texts = pc.fill_null(batch.column(text_col), "")
            sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
            for low, high in slices(np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))), _BYTES):
                for first in range(low, high, _DOCUMENTS):
                    last = min(first + _DOCUMENTS, high)
                    found = [tokenizer.encode_to_numpy(text.as_py(), disallowed_special=()) for text in texts[first:last]]
                    ids, ends = np.concatenate(found), np.concatenate(([0], np.cumsum([len(part) for part in found])))
                    keys = curve_keys(ids, ends)
                    ids = np.insert(ids, ends[1:], SEPARATOR).astype("<u4")
                    ends = ends + np.arange(len(ends))
                    packed = pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), last - first, [None, pa.py_buffer(ends * 4), pa.py_buffer(ids)]
                    ).cast(pa.binary())
                    columns = [batch.column(name).slice(first, last - first) for name in names]
                    yield pa.RecordBatch.from_arrays([*columns, packed, pa.array(np.diff(ends)), pa.array(keys)], [*names, *(f.name for f in added)])

    return docs.mapInArrow(encode, StructType([*kept.schema.fields, *added]))


def _running_total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens before each row of a partition."""
    total = 0
    for batch in batches:
        tokens = batch.column("tokens").to_numpy()
        before = total + np.cumsum(tokens) - tokens
        total += int(tokens.sum())
        yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("row"), batch.column("tokens"), pa.array(before)], ["part", "row", "tokens", "before"])


def places_on_curve(table: DataFrame) -> DataFrame:
    """`row` and `place`: how many tokens lie before each row of `table` along the curve.

    The rows are sorted in ranges; the ranges' totals, one row each, then shift them.
    """
    in_order = table.select("row", "curve", "tokens").repartitionByRange("curve", "row").sortWithinPartitions("curve", "row")
    numbered = in_order.select(F.spark_partition_id().alias("part"), "row", "tokens")
    local = save_table(numbered.mapInArrow(_running_total, "part int, row long, tokens long, before long"), "curve-order")
    totals = {row.part: row.total for row in local.groupBy("part").agg(F.sum("tokens").alias("total")).collect()}
    shifts, total = [], 0
    for part in sorted(totals):
        shifts.append((part, total))
        total += totals[part]
    shift = F.broadcast(table.sparkSession.createDataFrame(shifts, "part int, shift long"))
    return local.join(shift, "part").select("row", (F.col("before") + F.col("shift")).alias("place"))


def pack(docs: DataFrame, tokenizer_file: str, text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Sequences of `length` tokens as pieces of documents: one row for each piece.

    A document is the ids of its text and then id 0; a null text is empty.  Each
    id lies in exactly one piece.  Instead of the text a row has: `start`, the
    document's ids before the piece; `ids`, the piece's own as unsigned 32-bit
    little-endian numbers; `doc_tokens`, all ids of the document; `sequence_id`; and `offset`, where
    the piece starts in its sequence.  Sequences have no gaps, and all but the last are
    full.  Columns of these names are replaced, all others stay.
    """
    docs = docs.drop("start", "length", "ids", "doc_tokens", "sequence_id", "offset")
    names = [name for name in docs.columns if name != text_col]
    packed = docs.select(F.struct(*names).alias("kept") if names else F.lit(None).alias("kept"), F.col(text_col).alias("text"))
    table = save_table(tokenized(packed, tokenizer_file).withColumn("row", F.monotonically_increasing_id()), "token-ids")
    placed = table.join(sent(places_on_curve(table)), "row")
    first = F.floor(F.col("place") / length)
    numbers = F.sequence(first, F.floor((F.col("place") + F.col("tokens") - 1) / length))

    def piece(number):
        start = F.greatest(number * length - F.col("place"), F.lit(0))
        end = F.least((number + 1) * length - F.col("place"), F.col("tokens"))
        return F.struct(
            start.alias("start"), (end - start).alias("length"),
            F.substring("ids", (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")).alias("ids"),
            F.col("tokens").alias("doc_tokens"), number.alias("sequence_id"), ((F.col("place") + start) % length).alias("offset"),
        )

    return placed.select("kept", F.inline(F.transform(numbers, piece))).select(*(F.col("kept")[name].alias(name) for name in names), "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
