"""Passages of benchmark items in a corpus, found with a suffix automaton.

The words of all items go into one generalised suffix automaton.  Streaming a
text's words through it gives, at every word, the length of the longest run
that ends there and occurs in some item.  Runs as long as the window mark
their words as hit, and the state reached tells which items hold them.

The items are a query set that every text meets.  They are taken in blocks, so
the automaton on each machine has a bounded size however many items there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from burstwatch.llm.bytescan import LOWER, column_bytes, find_words, hash_spans, release_memory, slices, word_table
from burstwatch.workspace import save_table

#: A word is a run of ASCII digits and letters and of any non-ASCII characters.
IN_WORD = word_table(bytes(code for code in range(128) if not chr(code).isalnum()))
WINDOW = 10
#: Words of benchmark items in one automaton (some 100 bytes each in memory).
BLOCK_WORDS = 200_000


class PassageAutomaton:
    """Generalised suffix automaton of items, each a list of word hashes."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: Items that hold the one run of `window` words of a state.
        self.holders: dict[int, set[str]] = {}
        #: Items shorter than the window, at the state of all their words.
        self.short: dict[int, list[tuple[int, str]]] = {}
        for name, words in items:
            state = 0
            for count, word in enumerate(words, 1):
                state = self.next[state][word]
                if count >= window:
                    self.holders.setdefault(self._at_window(state), set()).add(name)
            if 0 < len(words) < window:
                self.short.setdefault(state, []).append((len(words), name))
        self.shortest = min([window, *(len(words) for _, words in items if words)])
        self.vocabulary = np.unique(np.array([word for _, words in items for word in words], np.uint64))

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            seen = self.next[last][word]
            return seen if self.length[seen] == self.length[last] + 1 else self._split(last, word, seen)
        state = self._add({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            seen = self.next[last][word]
            self.link[state] = seen if self.length[seen] == self.length[last] + 1 else self._split(last, word, seen)
        return state

    def _split(self, last: int, word: int, seen: int) -> int:
        """Give the shorter runs of `seen` a state of their own."""
        state = self._add(dict(self.next[seen]), self.length[last] + 1, self.link[seen])
        self.link[seen] = state
        while last >= 0 and self.next[last].get(word) == seen:
            self.next[last][word] = state
            last = self.link[last]
        return state

    def _add(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _at_window(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def scan(self, words: np.ndarray, hit: np.ndarray, found: set[str]) -> None:
        """Mark the words of one text that are in a passage, and add the passages' items."""
        if len(words) < self.shortest or not len(self.vocabulary):
            return
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = np.concatenate(([0], self.vocabulary[at] == words, [0])).astype(np.int8)
        edges = np.flatnonzero(np.diff(known))
        for first, last in zip(edges[::2], edges[1::2], strict=True):
            # A passage can't hold an unknown word, so only long runs of known ones are streamed.
            if last - first >= self.shortest:
                self._stream(words[first:last].tolist(), hit[first:last], found)

    def _stream(self, words: list[int], hit: np.ndarray, found: set[str]) -> None:
        state = matched = 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            state = self.next[state].get(word, 0)
            matched = matched + 1 if state else 0
            if matched >= self.window:
                hit[at + 1 - self.window : at + 1] = True
                found |= self.holders[self._at_window(state)]
            above = state if self.short else 0
            while above > 0:
                for count, name in self.short.get(above, ()):
                    if count <= matched:
                        hit[at + 1 - count : at + 1] = True
                        found.add(name)
                above = self.link[above]


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str, limit: int) -> Iterator[list[tuple[str, list[int]]]]:
    """The items' names and words, in blocks of at most `limit` words (a longer item is a block)."""
    block, size = [], 0
    for row in benchmark.select(benchmark[id_col].cast("string").alias("name"), text_col).toLocalIterator():
        data = LOWER[np.frombuffer((row[1] or "").encode(), np.uint8)]
        words = hash_spans(data, *find_words(data, np.array([0, len(data)]), IN_WORD)).tolist()
        if block and size + len(words) > limit:
            yield block
            block, size = [], 0
        block.append((row[0] or "", words))
        size += len(words)
    yield block


def mark_passages(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
    item_text_col: str = "text", window: int = WINDOW, max_coverage: float = 1.0, block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Add what each text shares with the benchmark items, and the text without it.

    A to Z are lower-cased.  Every run of `window` words of an item is a
    passage, and so is a whole item with fewer words (but not none).  Adds
    n_words, n_hit (words inside a passage), items (ids as sorted text, a null
    id as empty text), contaminated, and clean_text: the text without its
    passages, or null if more than `max_coverage` of its words are hit.  Null
    texts have no words and stay null; columns that have these names already
    are replaced, all others stay.
    """
    added = [
        StructField("n_words", LongType()), StructField("n_hit", LongType()), StructField("items", ArrayType(StringType())),
        StructField("contaminated", BooleanType()), StructField("clean_text", StringType()),
        StructField("hit_runs", ArrayType(LongType())),
    ]
    docs = docs.drop(*(field.name for field in added))
    schema = StructType([*docs.schema.fields, *added])
    context = docs.sparkSession.sparkContext
    marked = None
    for block in item_blocks(benchmark, item_id_col, item_text_col, block_words):
        automaton = context.broadcast(PassageAutomaton(block, window))
        source = docs if marked is None else save_table(marked, "passages")
        marked = source.mapInArrow(_marker(automaton, docs.columns, schema.names, text_col, max_coverage), schema)
    return marked.drop("hit_runs")


def _marker(automaton, kept: list[str], names: list[str], text_col: str, max_coverage: float):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in batches:
            texts = batch.column(text_col)
            data, bounds = column_bytes(texts)
            earlier = "hit_runs" in batch.schema.names
            rows = []
            for first, last in slices(bounds):
                part, ends = LOWER[data[bounds[first] : bounds[last]]], bounds[first : last + 1] - bounds[first]
                starts, stops = find_words(part, ends, IN_WORD)
                words, cuts = hash_spans(part, starts, stops), np.searchsorted(starts, ends)
                for i in range(last - first):
                    a, b = cuts[i], cuts[i + 1]
                    hit, found = np.zeros(b - a, bool), set()
                    if earlier:
                        found |= set(batch.column("items")[first + i].as_py())
                        for low, high in np.reshape(batch.column("hit_runs")[first + i].as_py(), (-1, 2)).astype(int):
                            hit[low:high] = True
                    automaton.value.scan(words[a:b], hit, found)
                    runs = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0])).astype(np.int8)))
                    count, clean = int(hit.sum()), texts[first + i]
                    if count > max_coverage * len(hit):
                        clean = None
                    elif count:
                        clean = _without(data[bounds[first + i] : bounds[first + i + 1]], [
                            (starts[a + low] - ends[i], stops[a + high - 1] - ends[i]) for low, high in zip(runs[::2], runs[1::2], strict=True)
                        ])
                    else:
                        clean = clean.as_py()
                    rows.append((b - a, count, sorted(found), count > 0, clean, runs.tolist()))
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 6
            types = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.bool_(), pa.string(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), *map(pa.array, columns, types)], names
            )

    return mark


def _without(text: np.ndarray, spans: list[tuple[int, int]]) -> str:
    stay = np.ones(len(text), bool)
    for low, high in spans:
        stay[low:high] = False
    return text[stay].tobytes().decode()
