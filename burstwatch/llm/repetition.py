"""Stretches of a text that repeat the same few words over and over, found by catching squares.

A square is a run of words directly followed by its copy.  The text is read word
by word.  Whenever a block of 2**k words is complete, a catcher for that block
starts to watch the words after it: it compares the last 2**k words, at each word
that is appended, with its block.  If they are equal at a distance of q words,
from 2**k to 2**(k+1) - 1, the block lies in a square of period q.  Squares of one
period that continue each other are merged into a run.  A run of four periods or more
always holds a complete block of its size with its copy, so none is missed.

The comparisons of all catchers of a size are done together, for the words of
many texts at once: suffixes of 2**k words are compared by their hashes, and each
run is then measured on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from burstwatch.llm.bytescan import mix, slices

#: A run has at least this many words and this many periods.
SHORTEST, PERIODS = 6, 4
#: Texts of this many bytes together are searched at once; a longer text is searched by itself.
_BYTES_AT_ONCE = 4 << 20

RUN = StructType([StructField("start", LongType()), StructField("length", LongType()), StructField("period", LongType())])


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of `words` (numbers that stand for words), in order of their starts."""
    found: list[tuple[int, int, int]] = []
    #: For each word, where the farthest run that covers it ends.
    reach = np.zeros(len(words), np.int64)
    suffixes, size = mix(words.astype(np.uint64)), 1
    while PERIODS * size <= len(words):
        runs = list(_caught(words, suffixes, size, reach))
        for start, length, _ in runs:
            part = reach[start : start + length]
            np.maximum(part, start + length, out=part)
        found += runs
        # The suffix of 2 * size words that ends at a word, from the two halves.
        suffixes[size:] = mix(suffixes[size:] * np.uint64(3) + suffixes[:-size])
        size *= 2
    return sorted(found, key=lambda run: (run[0], run[2]))


def _caught(words: np.ndarray, suffixes: np.ndarray, size: int, reach: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Runs with a period from `size` to 2 * size - 1; those of smaller periods are in `reach` already."""
    ends = suffixes[size - 1 :: size]  # one catcher for each complete block
    appended = suffixes[2 * size - 1 :]
    watched = np.zeros(len(ends) * size, np.uint64)
    watched[: len(appended)] = appended[: len(watched)]
    # Row: a block.  Column: the words that follow it, from the first one at which a copy can end.
    equal = watched.reshape(-1, size) == ends[:, None]
    equal.ravel()[len(appended) :] = False
    block, further = np.nonzero(equal)
    start, period = block * size, further + size
    # Two periods inside a run of a smaller period are no square of their own.
    new = start + 2 * period > reach[start]
    start, period = start[new], period[new]
    order = np.lexsort((start, period))
    start, period = start[order], period[order]
    # Neighbouring blocks with copies at the same distance belong together.
    opens = np.ones(len(start), bool)
    opens[1:] = (period[1:] != period[:-1]) | (start[1:] != start[:-1] + size)
    first = np.flatnonzero(opens)
    count = np.diff(np.append(first, len(start)))
    # At most size - 1 more equal words can lie on either side.
    enough = (count + 2) * size - 2 >= np.maximum((PERIODS - 1) * period[first], SHORTEST - period[first])
    for at, blocks in zip(first[enough], count[enough], strict=True):
        low, high, q = int(start[at]), int(start[at] + blocks * size), int(period[at])
        if not np.array_equal(words[low:high], words[low + q : high + q]):
            continue  # two suffixes with one hash
        while low and words[low - 1] == words[low - 1 + q]:
            low -= 1
        while high + q < len(words) and words[high] == words[high + q]:
            high += 1
        length = high + q - low
        if length >= max(SHORTEST, PERIODS * q):
            yield low, length, q


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, divided at ASCII white space, and where those of each text start and end."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words, ends = lists.flatten(), np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))))
    real = pc.not_equal(pc.binary_length(words), 0)
    before = np.concatenate(([0], np.cumsum(real.to_numpy(zero_copy_only=False))))
    return words.filter(real), before[ends]


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add `runs` and `collapsed`: the periodic runs of each text, and its words with one period left of each run.

    Words are separated by ASCII white space and numbered from 0.  A run is a
    stretch of at least six words and four periods that repeats with its smallest
    period and can't be extended; `runs` are ordered by start, then period.  `collapsed` has the words that
    are in no run, or among the first period of every run that holds them, joined by
    one space.  A null text has no runs and becomes empty.  Columns of these names are
    replaced, all others stay.
    """
    docs = docs.drop("runs", "collapsed")
    names = docs.columns
    schema = StructType([*docs.schema.fields, StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
            for first, last in slices(np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))), _BYTES_AT_ONCE):
                part = batch.slice(first, last - first)
                columns = [part.column(name) for name in names]
                yield pa.RecordBatch.from_arrays([*columns, *_collapsed(part.column(text_col))], schema.names)

    return docs.mapInArrow(collapse, schema)


def _collapsed(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    words, ends = split_words(texts)
    # A number of its own between two texts keeps runs inside them.
    count, texts_before = len(words), np.repeat(np.arange(len(texts)), np.diff(ends))
    numbers = np.arange(count + len(texts)) + count
    numbers[np.arange(count) + texts_before] = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    runs = find_runs(numbers)
    stay = np.ones(len(numbers), bool)
    for start, length, period in runs:
        stay[start + period : start + length] = False
    kept = stay[np.arange(count) + texts_before]
    kept_ends = np.concatenate(([0], np.cumsum(kept)))[ends]
    lists = pa.LargeListArray.from_arrays(pa.array(kept_ends), words.filter(pa.array(kept)))
    collapsed = pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())

    table = np.array(runs, np.int64).reshape(-1, 3)
    opens = ends[:-1] + np.arange(len(texts))
    owner = np.searchsorted(opens, table[:, 0], "right") - 1
    fields = [pa.array(table[:, 0] - opens[owner]), pa.array(table[:, 1]), pa.array(table[:, 2])]
    cuts = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32))
    return pa.ListArray.from_arrays(cuts, pa.StructArray.from_arrays(fields, ["start", "length", "period"])), collapsed
