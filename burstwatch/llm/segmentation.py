"""Sampled subword segmentations of texts with a SentencePiece vocabulary.

All ways to write a word with the vocabulary's pieces form a lattice.  A
forward pass sums the weights of the ways to reach every position; a backward
pass then draws one piece after the other, each with its exact probability.
The random numbers come from the row's key, so a row gets the same
segmentation on any machine and in any run.

Pieces never reach over a space that follows another character, so the lattice
splits into words, and each distinct word of a slice of texts is filtered once.
Long words, as in scripts without spaces, split further wherever no piece
reaches across; such parts don't depend on each other.
Characters without a piece are written as their UTF-8 bytes, so decoding gives
back the text exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from burstwatch.llm.bytescan import column_bytes, hash_spans, mix, release_memory, slices

_SPACE = 0x20
#: Words filtered at once, also within one text; their lattice takes over 100 times as much memory.
_LATTICE_BYTES = 1 << 17
#: Longer words are cut wherever no piece reaches across.
_LONG_WORD = 64


class PieceLattice:
    """The vocabulary as a byte trie with piece weights."""

    def __init__(self, model_file: str, smoothing: float = 1.0):
        """`smoothing` below 1 flattens the distribution over segmentations."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        scores = np.array([model.get_score(i) for i in range(model.get_piece_size())])
        self.bytes_of: list[bytes] = []
        self.byte_ids = np.zeros(256, np.int32)
        ordinary = []
        for i in range(len(scores)):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                self.bytes_of.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or re.search("[^▁]▁", piece):
                self.bytes_of.append(b"")
            else:
                ordinary.append(i)
                self.bytes_of.append(piece.replace("▁", " ").encode())
        # A BPE model stores the rank of each merge; taken as Zipf's law, ranks give probabilities.
        ranked = np.all(scores[ordinary] == np.round(scores[ordinary]))
        self.log_weight = smoothing * (-np.log(2 + np.maximum(-scores, 0)) - np.log(12) if ranked else scores)
        self.log_weight[self.byte_ids] = self.log_weight[ordinary].min()
        self._build_trie(ordinary)

    def _build_trie(self, ordinary: list[int]) -> None:
        prefixes = {self.bytes_of[i][:n] for i in ordinary for n in range(len(self.bytes_of[i]))}
        number = {prefix: k for k, prefix in enumerate(sorted(prefixes, key=lambda prefix: (len(prefix), prefix)))}
        self.inner = len(number)
        self.piece = [-1] * self.inner
        #: Next node by node and byte; 0 (the root) means none.  Nodes from `inner` on have no children.
        self.next = np.zeros((self.inner, 256), np.int32)
        for prefix, node in number.items():
            if prefix:
                self.next[number[prefix[:-1]], prefix[-1]] = node
        for i in ordinary:
            body = self.bytes_of[i]
            node = number.get(body)
            if node is None:
                node = len(self.piece)
                self.piece.append(-1)
                self.next[number[body[:-1]], body[-1]] = node
            self.piece[node] = i
        self.piece = np.array(self.piece, np.int32)
        self.next = self.next.astype(np.min_scalar_type(len(self.piece)))

    def edges(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of every edge of the lattices; `ends` has the end of each byte's word."""
        first_byte = (data & 0xC0) != 0x80
        at = np.flatnonzero(first_byte)
        node, step = np.zeros(len(at), self.next.dtype), 0
        length = np.where(data < 0x80, 1, np.where(data < 0xE0, 2, np.where(data < 0xF0, 3, 4)))
        covered = np.zeros(len(data), bool)
        found = []
        while len(at):
            node = self.next[node, data[at + step]]
            step += 1
            piece = self.piece[node]
            whole = (node > 0) & (piece >= 0)
            found.append((at[whole], at[whole] + step, piece[whole]))
            covered[at[whole & (length[at] == step)]] = True
            on = (node > 0) & (node < self.inner) & (at + step < ends[at])
            at, node = at[on], node[on]
        char = np.maximum.accumulate(np.where(first_byte, np.arange(len(data)), 0))
        alone = np.flatnonzero(~covered[char])
        found.append((alone, alone + 1, self.byte_ids[data[alone]]))
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))

    def sample(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray, word: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces for occurrences of words, and where each occurrence's pieces start.

        `data`, `starts` and `stops` hold the distinct words one after the
        other; `word` and `keys` hold the word and the random key of each occurrence.
        """
        left, right, piece = self.edges(data, np.repeat(stops, stops - starts))
        depth = right - np.repeat(starts, stops - starts)[right - 1]
        order = np.lexsort((right, depth))
        left, right, piece, depth = left[order], right[order], piece[order], depth[order]

        # Forward filtering: positions at the same depth of all words at once.
        log_sum = np.zeros(len(data) + 1)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[starts] = True
        log_way = self.log_weight[piece]
        chance = np.empty(len(left))
        heads = np.flatnonzero(np.concatenate(([True], np.diff(right) != 0)))
        levels = np.searchsorted(depth, np.arange(1, depth[-1] + 2))
        for a, b in zip(levels[:-1], levels[1:], strict=True):
            if a == b:
                continue
            groups = heads[np.searchsorted(heads, a) : np.searchsorted(heads, b)]
            way = log_way[a:b] + np.where(is_start[left[a:b]], 0, log_sum[left[a:b]])
            top = np.maximum.reduceat(way, groups - a)
            sizes = np.diff(np.append(groups, b))
            grown = np.exp(way - np.repeat(top, sizes))
            total = np.add.reduceat(grown, groups - a)
            chance[a:b] = grown / np.repeat(total, sizes)
            here = ~is_start[right[groups]]
            log_sum[right[groups][here]] = (top + np.log(total))[here]

        # Backward sampling: one piece of every unfinished occurrence at a time.
        group_of = np.zeros(len(data) + 1, np.int64)
        group_of[right[heads]] = np.arange(len(heads))
        tails = np.append(heads[1:], len(right)) - 1
        until = np.cumsum(chance)
        before = until[heads] - chance[heads]
        active, position, step = np.arange(len(word)), stops[word], 0
        drawn = []
        while len(active):
            group = group_of[position]
            uniform = (mix(keys[active] + np.uint64(step)) >> np.uint64(11)) * 2.0**-53
            edge, least = tails[group], heads[group]
            mark = before[group] + uniform * (until[edge] - before[group])
            # The longest piece comes last and is the likeliest, so most draws end at once.
            wrong = np.flatnonzero((edge > least) & (mark < until[edge - 1]))
            while len(wrong):
                edge[wrong] -= 1
                at = edge[wrong]
                wrong = wrong[(at > least[wrong]) & (mark[wrong] < until[at - 1])]
            drawn.append((active, piece[edge]))
            position = left[edge]
            on = position > starts[word[active]]
            active, position, step = active[on], position[on], step + 1
        counts = np.zeros(len(word), np.int64)
        for occurrence, _ in drawn:
            counts[occurrence] += 1
        offsets = np.concatenate(([0], np.cumsum(counts)))
        out = np.empty(offsets[-1], np.int32)
        for step, (occurrence, ids) in enumerate(drawn):
            out[offsets[occurrence + 1] - 1 - step] = ids
        return out, offsets

    def encode(self, data: np.ndarray, bounds: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of the texts in `data`, and where each text's pieces start."""
        data, bounds = with_leading_space(data, bounds)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        space = data == _SPACE
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
        starts = np.flatnonzero(begins)
        starts = np.union1d(starts, self._cuts(data, starts, np.append(starts[1:], len(data))))
        stops = np.append(starts[1:], len(data))
        text = np.searchsorted(bounds, starts, "right") - 1
        first_word = np.searchsorted(starts, bounds)
        seeds = mix(keys[text] ^ mix((np.arange(len(starts)) - first_word[text]).astype(np.uint64)))
        pieces, counts = [], []
        for first, last in slices(np.append(starts, len(data)), _LATTICE_BYTES):
            begin, end = starts[first], stops[last - 1]
            ids, offsets = self._encode_words(data[begin:end], starts[first:last] - begin, stops[first:last] - begin, seeds[first:last])
            pieces.append(ids)
            counts.append(np.diff(offsets))
        return np.concatenate(pieces), np.concatenate(([0], np.cumsum(np.concatenate(counts))))[first_word]

    def _encode_words(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of words that lie one after the other, and where each word's pieces start."""
        _, shown, word = np.unique(hash_spans(data, starts, stops), return_index=True, return_inverse=True)
        pieces, offsets = self._sample_distinct(data, starts, stops, shown, word, seeds)
        if not np.array_equal(self.decode_bytes(pieces)[0], data):  # two words with one hash: take every word by itself
            shown = np.arange(len(starts))
            pieces, offsets = self._sample_distinct(data, starts, stops, shown, shown, seeds)
        return pieces, offsets

    def _cuts(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Characters inside long words at which every segmentation starts a new piece."""
        long = stops - starts > _LONG_WORD
        lengths = (stops - starts)[long]
        if not len(lengths):
            return starts[:0]
        ends = np.cumsum(lengths)
        take = np.arange(ends[-1]) + np.repeat(starts[long] - (ends - lengths), lengths)
        left, right, _ = self.edges(data[take], np.repeat(ends, lengths))
        across = np.cumsum(np.bincount(left + 1, minlength=len(take) + 1) - np.bincount(right, minlength=len(take) + 1))[:-1]
        return take[(across == 0) & ((data[take] & 0xC0) != 0x80)]

    def _sample_distinct(self, data, starts, stops, shown, word, seeds):
        lengths = stops[shown] - starts[shown]
        ends = np.cumsum(lengths)
        take = np.arange(ends[-1]) + np.repeat(starts[shown] - (ends - lengths), lengths)
        return self.sample(data[take], ends - lengths, ends, word, seeds)

    def decode_bytes(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that the pieces stand for, and where each piece's bytes start."""
        if not hasattr(self, "_flat"):
            self._flat = np.frombuffer(b"".join(self.bytes_of), np.uint8)
            self._sizes = np.array([len(body) for body in self.bytes_of])
            self._at = np.cumsum(self._sizes) - self._sizes
        sizes = self._sizes[pieces]
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        return self._flat[np.arange(offsets[-1]) + np.repeat(self._at[pieces] - offsets[:-1], sizes)], offsets


def with_leading_space(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put a space before every text that isn't empty, as the vocabulary expects."""
    filled = np.diff(bounds) > 0
    shift = np.cumsum(filled)
    out = np.full(len(data) + int(filled.sum()), _SPACE, np.uint8)
    out[np.arange(len(data)) + np.repeat(shift, np.diff(bounds))] = data
    return out, bounds + np.concatenate(([0], shift))


def encode(docs: DataFrame, model_file: str, key_col: str = "doc_id", text_col: str = "text", out_col: str = "pieces",
           smoothing: float = 1.0) -> DataFrame:
    """Add `out_col`, the ids of one sampled segmentation of each whole text.

    The same key and text always give the same pieces.  Null and empty texts
    have none, and a null key is a key like any other.  An existing `out_col`
    is replaced; all other columns stay.
    """
    docs = docs.drop(out_col)
    lattice = docs.sparkSession.sparkContext.broadcast(PieceLattice(model_file, smoothing))
    kept = docs.columns

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in batches:
            data, bounds = column_bytes(batch.column(text_col))
            keys = batch.column(len(kept)).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            pieces, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
            for first, last in slices(bounds, _LATTICE_BYTES):
                ids, offsets = lattice.value.encode(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first], keys[first:last])
                pieces.append(ids)
                counts.append(np.diff(offsets))
            lists = pa.ListArray.from_arrays(
                pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.array(np.concatenate(pieces))
            )
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], lists], [*kept, out_col])

    key = "row_key"
    while key in kept:
        key += "_"
    return docs.withColumn(key, F.xxhash64(F.col(key_col).cast("string"))).mapInArrow(
        encoded, StructType([*docs.schema.fields, StructField(out_col, ArrayType(IntegerType()))])
    )


def decode(frame: DataFrame, model_file: str, pieces_col: str = "pieces", out_col: str = "decoded") -> DataFrame:
    """Add `out_col`, the text that a row's pieces stand for; no pieces (or null) give an empty text."""
    frame = frame.drop(out_col)
    lattice = frame.sparkSession.sparkContext.broadcast(PieceLattice(model_file))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(pieces_col).fill_null([])
            ids, bounds = lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
            texts: list[str] = []
            for first, last in slices(bounds, _LATTICE_BYTES):
                data, offsets = lattice.value.decode_bytes(ids[bounds[first] : bounds[last]])
                ends = offsets[bounds[first : last + 1] - bounds[first]]
                texts.extend(data[a + 1 : b].tobytes().decode() for a, b in zip(ends[:-1], ends[1:], strict=True))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, out_col])

    return frame.mapInArrow(decoded, StructType([*frame.schema.fields, StructField(out_col, StringType())]))
