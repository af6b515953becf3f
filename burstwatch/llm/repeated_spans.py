"""Byte spans of a corpus that an earlier text holds already.

Every string of SPAN bytes has an anchor: the smallest hash among the short
strings in it.  Equal spans have equal anchors, so only stretches whose anchor
occurs in several texts can repeat.  These stretches are grouped by anchor, and
in each group all spans are put in order as a suffix array is built by bucket
pointers: suffixes start in buckets of their first bytes, and a bucket is
refined by the bucket numbers of the suffixes a fixed offset later, which
doubles the bytes that a number stands for.  Equal numbers are equal spans.
Spans that some of their bytes tell from all others aren't put in order.

What a task sees several times it settles or combines before the shuffle, so a
passage that a third of all texts share reaches a group once per task only.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from burstwatch.llm.bytescan import column_bytes, hash_spans, mix, slices
from burstwatch.llm.sizing import sent
from burstwatch.workspace import save_table

SPAN = 50
#: Bytes of the short strings, a multiple of 8 up to 32; SPAN - ANCHOR + 1 of them lie in a span.
#: Shorter ones occur in more texts by chance, and longer ones make more stretches.
ANCHOR = 24
#: Bytes of text whose anchors make one group, and whose stretches do.
ANCHOR_GROUP_BYTES, STRETCH_GROUP_BYTES = 64 << 20, 4 << 20
#: Bytes of text whose covered spans are put together by one task, and bytes of spans that a task holds before it sends them there.
RANGE_BYTES, _COVER_BYTES = 64 << 20, 16 << 20
_LAST = np.iinfo(np.int64).max
_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)
_KEYS = ["place", "mark"]


def anchored_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first and last span start, and anchor of every run of spans with one anchor."""
    counts = np.maximum(np.diff(bounds) - SPAN + 1, 0)
    if not counts.sum():
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64))
    words = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data).data, strides=(1,)).copy()
    low = np.zeros(len(data) - ANCHOR + 1, np.uint64)
    for at, factor in zip(range(0, ANCHOR, 8), _FACTORS, strict=False):
        low += words[at : at + len(low)] * np.uint64(factor)
    low ^= low >> np.uint64(32)
    low *= np.uint64(0xD6E8FEB86659FD93)
    low ^= low >> np.uint64(29)
    width, window = 1, SPAN - ANCHOR + 1
    while width < window:
        step = min(width, window - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    start = np.arange(counts.sum()) + np.repeat(bounds[:-1] - np.cumsum(counts) + counts, counts)
    anchors = low[start]
    new = np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (np.diff(start) != 1)))
    new[np.cumsum(counts[counts > 0])[:-1]] = True
    head = np.flatnonzero(new)
    first, last = start[head], start[np.append(head[1:], len(start)) - 1]
    return np.searchsorted(bounds, first, "right") - 1, first, last, anchors[head]


def _short(anchors: np.ndarray, groups: int) -> np.ndarray:
    """Group of an anchor in the upper half, 32 of its bits in the lower."""
    return (anchors % np.uint64(groups)) << np.uint64(32) | (anchors >> np.uint64(32))


def _equal_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of every run of equal values."""
    if len(values):
        cuts = [0, *(np.flatnonzero(np.diff(values)) + 1), len(values)]
        yield from zip(cuts[:-1], cuts[1:], strict=True)


def _by_group(short: np.ndarray) -> list[tuple[int, slice]]:
    """The groups in a sorted array of short anchors."""
    group = (short >> np.uint64(32)).astype(np.int64)
    return [(int(group[a]), slice(a, b)) for a, b in _equal_runs(group)]


_FOUND = pa.schema([("part", pa.int64()), ("place", pa.int64()), ("mark", pa.int64()), ("anchors", pa.binary()), ("owners", pa.binary()), ("places", pa.binary())])


def _packed(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


def _anchors_of_texts(groups: int):
    """One anchor of each kind per batch for its group; anchors of several texts are settled here."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = column_bytes(batch.column(2))
            places, marks = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            short, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for a, b in slices(bounds):
                text, _, _, anchors = anchored_runs(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
                short.append(_short(anchors, groups))
                owner.append(text + a)
            short, owner = np.concatenate(short), np.concatenate(owner)
            order = np.lexsort((owner, short))
            short, owner = short[order], owner[order]
            new = np.concatenate(([True], (np.diff(short) != 0) | (np.diff(owner) != 0)))[: len(short)]
            short, owner = short[new], owner[new]
            head = np.concatenate(([True], np.diff(short) != 0))[: len(short)]
            several = np.zeros(len(short), bool)
            several[1:] |= ~head[1:]
            several[:-1] |= ~head[1:]
            rows = [(_settled(k), int(places[k]), int(marks[k]), found.tobytes(), b"", b"") for k, found in _per_owner(owner[several], short[several])]
            short, owner = short[head], owner[head]
            names = np.stack([places, marks], axis=1)
            for group, part in _by_group(short):
                who, index = np.unique(owner[part], return_inverse=True)
                rows.append((group, 0, 0, short[part].astype(np.uint32).tobytes(), index.astype(np.uint32).tobytes(), names[who].tobytes()))
            yield _packed(rows, _FOUND)

    return find


def _settled(number: int) -> int:
    """A negative group, for rows that only pass through the shuffle."""
    return -1 - number


def _per_owner(owner: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(owner, kind="stable")
    owner, values = owner[order], values[order]
    for a, b in _equal_runs(owner):
        yield int(owner[a]), values[a:b]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """The rows of each group, from batches sorted by group."""
    part, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if row["part"] != part and rows:
                yield part, rows
                rows = []
            part = row["part"]
            rows.append(row)
    if rows:
        yield part, rows


def _shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of a group that several batches sent, for each text that sent them."""
    for part, rows in _groups(batches):
        if part < 0:
            yield _packed([(row["place"], row["mark"], row["anchors"]) for row in rows], _REPLY)
            continue
        anchors = np.concatenate([np.frombuffer(row["anchors"], np.uint32) for row in rows])
        names = [np.frombuffer(row["places"], np.int64).reshape(-1, 2) for row in rows]
        base = np.cumsum([0] + [len(name) for name in names])
        owner = np.concatenate([np.frombuffer(row["owners"], np.uint32).astype(np.int64) + at for row, at in zip(rows, base[:-1], strict=True)])
        names = np.concatenate(names)
        _, index, counts = np.unique(anchors, return_inverse=True, return_counts=True)
        several = counts[index] > 1
        short = anchors[several].astype(np.uint64) | np.uint64(part) << np.uint64(32)
        yield _packed([(int(names[k, 0]), int(names[k, 1]), found.tobytes()) for k, found in _per_owner(owner[several], short)], _REPLY)


_REPLY = pa.schema([("place", pa.int64()), ("mark", pa.int64()), ("anchors", pa.binary())])
_STRETCH = pa.schema([
    ("part", pa.int64()), ("place", pa.int64()), ("mark", pa.int64()), ("covered", pa.binary()),
    ("text", pa.binary()), ("lengths", pa.binary()), ("owners", pa.binary()), ("starts", pa.binary()), ("places", pa.binary()),
])


def _combined(data: np.ndarray, first: np.ndarray, stop: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of each stretch's content, whether an earlier text has all of it, and one stretch of each content."""
    order = np.lexsort((stop, first))
    names = np.empty(len(first), np.uint64)
    names[order] = hash_spans(data, first[order], stop[order])
    _, shown, number = np.unique(names, return_index=True, return_inverse=True)
    earliest = np.full(len(shown), _LAST)
    np.minimum.at(earliest, number, place)
    return number, place > earliest[number], shown


def _stretches(anchor_groups: int, groups: int):
    """Stretches with shared anchors, sent to the anchor's group unless an equal one of the batch is earlier."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = column_bytes(batch.column(2))
            places, marks = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            parts = []
            for a, b in slices(bounds):
                text, first, last, anchors = anchored_runs(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
                short, cuts = _short(anchors, anchor_groups), np.searchsorted(text, np.arange(b - a + 1))
                for k in range(b - a):
                    own = slice(cuts[k], cuts[k + 1])
                    shared = np.concatenate([np.frombuffer(found, np.uint64) for found in batch.column(3)[a + k].as_py() or [b""]])
                    take = np.flatnonzero(np.isin(short[own], shared)) + cuts[k]
                    if len(take):
                        parts.append((np.full(len(take), a + k), first[take] + bounds[a], last[take] + bounds[a] + SPAN, _short(anchors[take], groups)))
            if not parts:
                continue
            owner, first, stop, short = (np.concatenate(part) for part in zip(*parts, strict=True))
            _, covered, _ = _combined(data, first, stop, places[owner])
            at = np.stack([first, stop], axis=1) - bounds[owner][:, None]
            rows = [(_settled(k), int(places[k]), int(marks[k]), at[found].tobytes(), *[b""] * 5) for k, found in _per_owner(owner[covered], np.flatnonzero(covered))]
            left = np.flatnonzero(~covered)
            left = left[np.argsort(short[left] >> np.uint64(32), kind="stable")]
            names = np.stack([places, marks], axis=1)
            for group, part in _by_group(short[left]):
                own = left[part]
                who, index = np.unique(owner[own], return_inverse=True)
                body = b"".join(data[a:b].tobytes() for a, b in zip(first[own], stop[own], strict=True))
                rows.append((
                    group, 0, 0, b"", zlib.compress(body, 1), (stop - first)[own].astype(np.int32).tobytes(), index.astype(np.int32).tobytes(),
                    at[own, 0].astype(np.int32).tobytes(), names[who].tobytes(),
                ))
            yield _packed(rows, _STRETCH)

    return find


def _refined(numbers: np.ndarray, at: np.ndarray, later: np.ndarray) -> np.ndarray:
    """New bucket numbers for the suffixes `at`, by their own bucket and that of the suffixes `later`."""
    out = np.zeros(len(numbers), np.uint64)
    out[at] = np.unique(numbers[at] << np.uint64(32) | numbers[later], return_inverse=True)[1].astype(np.uint64)
    return out


def _seen_twice(words: np.ndarray, at: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """The span starts whose span may occur again; all others are told apart by their bytes at the offsets."""
    bits = max(8, int(4 * len(at)).bit_length())
    slot = np.zeros(len(at), np.uint64)
    for offset, factor in zip(offsets, _FACTORS, strict=True):
        slot += words[at + offset] * np.uint64(factor)
    slot ^= slot >> np.uint64(32)
    slot = ((slot * np.uint64(_FACTORS[0])) >> np.uint64(64 - bits)).astype(np.int64)
    number = np.arange(len(at), dtype=np.int32)
    last = np.zeros(1 << bits, np.int32)
    last[slot] = number
    again = np.zeros(1 << bits, bool)
    again[slot[last[slot] != number]] = True
    return at[again[slot]]


def earlier_spans(data: np.ndarray, bounds: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The span starts in `data` whose span also lies in a stretch with a smaller place."""
    counts = np.diff(bounds) - SPAN + 1
    at = np.arange(counts.sum()) + np.repeat(bounds[:-1] - np.cumsum(counts) + counts, counts)
    words = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data).data, strides=(1,)).copy()
    for offsets in ((0, 14, 28, 42), (7, 21, 35, 42)):
        at = _seen_twice(words, at, offsets)
    if not len(at):
        return at

    # The suffixes that each step needs, from the whole spans back to their first bytes.
    steps, width = [], 8
    while width < SPAN:
        steps.append(min(width, SPAN - width))
        width += steps[-1]
    needed = np.zeros(len(data), bool)
    needed[at] = True
    suffixes = [at]
    for offset in reversed(steps):
        needed[offset:] |= needed[:-offset].copy()
        suffixes.append(np.flatnonzero(needed))
    first = suffixes.pop()
    numbers = np.zeros(len(data), np.uint64)
    numbers[first] = np.unique(words[first], return_inverse=True)[1].astype(np.uint64)
    for offset in steps:
        wanted = suffixes.pop()
        numbers = _refined(numbers, wanted, wanted + offset)
    owner = place[np.searchsorted(bounds, at, "right") - 1]
    bucket = numbers[at].astype(np.int64)
    earliest = np.full(int(bucket.max()) + 1, _LAST)
    np.minimum.at(earliest, bucket, owner)
    return at[earliest[bucket] < owner]


def _covered_spans(ranges: int):
    """The bytes of stretches that an earlier text holds, one row for each range of texts that a task has found any in."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part, rows in _groups(batches):
            for found in _settled_covers(rows) if part < 0 else _covers_of_group(rows):
                held.append(found)
                size += found.nbytes
            if size > _COVER_BYTES:
                yield _in_ranges(np.concatenate(held), ranges)
                held, size = [], 0
        if held:
            yield _in_ranges(np.concatenate(held), ranges)

    return find


def _in_ranges(covers: np.ndarray, ranges: int) -> pa.RecordBatch:
    """Rows of (place, mark, begin, end), divided by a hash of the text."""
    part = (mix(covers[:, 0].astype(np.uint64) ^ mix(covers[:, 1].astype(np.uint64))) % np.uint64(ranges)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    covers, part = covers[order], part[order]
    return _packed([(int(part[a]), zlib.compress(covers[a:b].tobytes(), 1)) for a, b in _equal_runs(part)], _COVERS)


def _covers_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All covered bytes of each text of a range."""
    for _, rows in _groups(batches):
        covers = np.concatenate([np.frombuffer(zlib.decompress(row["covers"]), np.int64) for row in rows]).reshape(-1, 4)
        covers = covers[np.lexsort((covers[:, 2], covers[:, 1], covers[:, 0]))]
        text = np.cumsum(np.concatenate(([0], (np.diff(covers[:, :2], axis=0) != 0).any(1))))
        # Texts lie one after the other on one line, where overlapping spans become one.
        begin, end = covers[:, 2] + (text << 40), np.maximum.accumulate(covers[:, 3] + (text << 40))
        head = np.flatnonzero(np.concatenate(([True], begin[1:] > end[:-1])))
        last = np.append(head[1:], len(covers)) - 1
        spans = np.stack([covers[head, 2], end[last] - (text[last] << 40)], axis=1)
        yield _packed([(int(covers[head[a], 0]), int(covers[head[a], 1]), spans[a:b].tobytes()) for a, b in _equal_runs(text[head])], _COVER)


def _settled_covers(rows: list[dict]) -> Iterator[np.ndarray]:
    for row in rows:
        spans = np.frombuffer(row["covered"], np.int64).reshape(-1, 2)
        yield np.concatenate([np.broadcast_to([row["place"], row["mark"]], spans.shape), spans], axis=1)


def _covers_of_group(rows: list[dict]) -> Iterator[np.ndarray]:
    """The bytes of a group's stretches that an earlier text holds, as rows of (place, mark, begin, end)."""
    data = np.frombuffer(b"".join(zlib.decompress(row["text"]) for row in rows), np.uint8)
    lengths, inner, starts = (np.concatenate([np.frombuffer(row[name], np.int32) for row in rows]).astype(np.int64) for name in ("lengths", "owners", "starts"))
    names = [np.frombuffer(row["places"], np.int64).reshape(-1, 2) for row in rows]
    base = np.cumsum([0] + [len(name) for name in names])
    owner = inner + np.repeat(base[:-1], [len(row["owners"]) // 4 for row in rows])
    names = np.concatenate(names)
    stop = np.cumsum(lengths)
    first, place = stop - lengths, names[owner, 0]
    number, covered, shown = _combined(data, first, stop, place)
    found = [(owner[covered], starts[covered], (starts + lengths)[covered])]

    # The distinct contents, each for its earliest text.
    width = lengths[shown]
    bounds = np.concatenate(([0], np.cumsum(width)))
    earliest = np.full(len(shown), _LAST)
    np.minimum.at(earliest, number, place)
    body = data[np.arange(bounds[-1]) + np.repeat(first[shown] - bounds[:-1], width)]
    spans = earlier_spans(body, bounds, earliest)
    content = np.searchsorted(bounds, spans, "right") - 1
    cuts = np.searchsorted(content, np.arange(len(shown) + 1))
    open_ones = np.flatnonzero(~covered)
    open_ones = open_ones[cuts[number[open_ones] + 1] > cuts[number[open_ones]]]
    sizes = (cuts[1:] - cuts[:-1])[number[open_ones]]
    take = np.arange(sizes.sum()) + np.repeat(cuts[number[open_ones]] - np.cumsum(sizes) + sizes, sizes)
    begin = spans[take] - bounds[content[take]] + np.repeat(starts[open_ones], sizes)
    found.append((np.repeat(owner[open_ones], sizes), begin, begin + SPAN))

    who, begin, end = (np.concatenate(part) for part in zip(*found, strict=True))
    order = np.lexsort((begin, who))
    who, begin, end = who[order], begin[order], end[order]
    # Spans that follow one another closely become one.
    new = np.concatenate(([True], (np.diff(who) != 0) | (begin[1:] > end[:-1])))[: len(who)]
    head = np.flatnonzero(new)
    if len(head):
        yield np.concatenate([names[who[head]], np.stack([begin[head], np.maximum.reduceat(end, head)], axis=1)], axis=1)


_COVERS = pa.schema([("part", pa.int64()), ("covers", pa.binary())])
_COVER = pa.schema([("place", pa.int64()), ("mark", pa.int64()), ("covered", pa.binary())])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = column_bytes(batch.column("body"))
        sizes, removed, spans, kept = [], [], [], []
        for k, found in enumerate(batch.column("covered")):
            text = data[bounds[k] : bounds[k + 1]]
            gone = np.zeros(len(text) + 1, np.int64)
            pairs = np.frombuffer(found.as_py() or b"", np.int64).reshape(-1, 2)
            np.add.at(gone, pairs[:, 0], 1)
            np.add.at(gone, pairs[:, 1], -1)
            hit = np.cumsum(gone)[:-1] > 0
            sizes.append(len(text))
            removed.append(int(hit.sum()))
            spans.append(int(np.count_nonzero(np.diff(np.concatenate(([0], hit)).astype(np.int8)) == 1)))
            kept.append(text[~hit].tobytes() if removed[-1] else text.tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            ["id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take out every byte that lies in a string of SPAN bytes which an earlier text holds too.

    Texts are UTF-8 bytes; earlier means a smaller id (a number).  A null id is
    later than all others, rows with one id are never earlier than each other,
    and a null text counts as empty.  All strings are judged on the input.

    Returns `id_col`, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept (the bytes that are left, which may cut a character).
    """
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(int(_LAST))).alias("place"), F.xxhash64(text_col).alias("mark"),
        F.coalesce(F.col(text_col), F.lit("")).alias("body"), F.col(id_col).alias("id"),
    )
    size = texts.agg(F.sum(F.octet_length("body").cast("long"))).first()[0] or 0
    anchor_groups, stretch_groups = max(8, size // ANCHOR_GROUP_BYTES), max(8, size // STRETCH_GROUP_BYTES)

    def grouped(frame: DataFrame) -> DataFrame:
        return frame.repartition("part").sortWithinPartitions("part")

    anchors = texts.select(*_KEYS, "body").mapInArrow(
        _anchors_of_texts(anchor_groups), "part long, place long, mark long, anchors binary, owners binary, places binary"
    )
    shared = grouped(anchors).mapInArrow(_shared_anchors, "place long, mark long, anchors binary")
    shared = shared.groupBy(*_KEYS).agg(F.collect_list("anchors").alias("shared"))

    stretches = texts.join(shared, _KEYS).select(*_KEYS, "body", "shared").mapInArrow(
        _stretches(anchor_groups, stretch_groups),
        "part long, place long, mark long, covered binary, text binary, lengths binary, owners binary, starts binary, places binary",
    )
    covers = grouped(stretches).mapInArrow(_covered_spans(max(8, size // RANGE_BYTES)), "part long, covers binary")
    covered = grouped(covers).mapInArrow(_covers_of_texts, "place long, mark long, covered binary")
    covered = save_table(covered, "covered")

    schema = StructType([
        docs.schema[id_col], StructField("n_bytes", LongType()), StructField("n_removed", LongType()),
        StructField("n_spans", LongType()), StructField("kept", BinaryType()),
    ])
    return texts.join(sent(covered, F.sum(F.length("covered"))), _KEYS, "left").select("id", "body", "covered").mapInArrow(
        _cut, StructType([StructField("id", docs.schema[id_col].dataType), *schema.fields[1:]])
    ).withColumnRenamed("id", id_col)
