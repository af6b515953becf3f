"""The corpus operators against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import os
import random
import re
from urllib.parse import quote

import numpy as np
import pytest
from pyspark.sql import functions as F

from burstwatch.llm import (
    decontaminate, exact_copies, jaccard_join, line_templates, quality, repeated_spans, secrets, segmentation, transcripts, warc,
)
from burstwatch.sources.tables import read_table

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts() -> list[str | None]:
    """Texts with exact and near copies, shared passages, empty ones and a long one."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdeéß") for _ in range(draw.randint(1, 7))) for _ in range(300)]
    plain = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(40)]
    passage = " ".join(draw.choices(words, k=30))
    near = []
    for text in plain[:15]:
        parts = text.split(" ")
        parts[draw.randrange(len(parts))] = "changed"
        near.append(" ".join(parts))
    shared = [f"{text}\n{passage} {text[:20]}" for text in plain[15:30]]
    return [*plain, *near, *shared, plain[3].upper(), plain[3], "", None, "   ", "É", "é", " ".join(draw.choices(words, k=4000))]


@pytest.fixture(scope="module")
def docs(spark):
    """An id, a text and columns whose names operators use themselves."""
    rows = [(k * 7 % 101, text, "x", 1) for k, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_hit int").repartition(4).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {row.doc_id: row.text for row in docs.collect()}


@pytest.fixture(scope="module")
def odd_docs(spark, docs):
    """The same with null ids and repeated rows and ids."""
    odd = spark.createDataFrame([(None, "a b c", "x", 1), (None, None, None, None), (7, "other text", "x", 1), (0, "a b c", "x", 1)], docs.schema)
    return docs.unionByName(odd).unionByName(docs.limit(3))


def test_exact_copies_match_grouping_by_text(docs, texts):
    groups: dict[str, list[int]] = {}
    for key, text in texts.items():
        groups.setdefault((text or "").translate(LOWER), []).append(key)
    for row in exact_copies.find_copies(docs, block_bytes=16).collect():
        body = (texts[row.doc_id] or "").translate(LOWER)
        group = groups[body]
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), row.doc_id == max(group))
        assert row.text_sha256 == hashlib.sha256(body.encode()).hexdigest()


def test_near_copies_match_all_pairs(docs, texts):
    sets, parent = {}, {key: key for key in texts}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[key] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    def root(key):
        return key if parent[key] == key else root(parent[key])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in jaccard_join.link_similar(docs).collect()}
    assert found == {key: (len(sets[key]), root(key)) for key in texts}
    assert len({component for _, component in found.values()}) < len(texts)


def test_every_link_between_different_texts_counts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_CLASSES", 7, raising=False)
    draw = random.Random(8)
    base = [f"w{k}" for k in range(60)]
    rows = [(None, " ".join(base)), (90, " ".join(base)), (90, " ".join(base)), (91, "a text of its own"), (92, None)]
    for k in range(40):
        words = list(base)
        for at in draw.sample(range(60), draw.randint(1, 2)):
            words[at] = f"other{k}"
        rows.append((k, " ".join(words)))
    sets = [frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if (words := (text or "").split()) else frozenset() for _, text in rows]
    alike = {one: sum(one != other and 100 * len(one & other) >= 80 * len(one | other) for other in set(sets) if other) for one in set(sets)}
    expected = sorted((-1 if key is None else key, alike[one]) for (key, _), one in zip(rows, sets, strict=True))
    found = jaccard_join.link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((-1 if row.doc_id is None else row.doc_id, row.n_links) for row in found) == expected
    assert len({n for _, n in expected}) > 5


def test_sketches_never_differ_more_than_their_sets(spark):
    rng = np.random.default_rng(5)
    rows = []
    for size in (1, 60, 64, 65, 130, 1000, 3000):
        one = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
        for changed in (0, 1, size // 9, size // 5, size):
            other = np.unique(np.concatenate([one[changed:], rng.integers(0, 1 << 63, changed + changed // 4).astype(np.uint64)]))
            if len(other):
                shared = len(np.intersect1d(one, other))
                alike = 100 * shared >= 80 * (len(one) + len(other) - shared)
                rows.append((jaccard_join.sketch(one).tolist(), jaccard_join.sketch(other).tolist(), len(one), len(other), alike, changed == size > 60))
    pairs = spark.createDataFrame(rows, "a array<long>, b array<long>, n long, m long, alike boolean, unlike boolean")
    pairs = pairs.withColumn("near", F.expr(jaccard_join._near("a", "b", "n", "m", 80)))
    assert pairs.where("alike and not near").count() == 0 < pairs.where("alike").count()
    assert pairs.where("unlike and near").count() == 0 < pairs.where("unlike").count()


def test_repeated_spans_match_a_table_of_all_spans(docs, texts):
    first: dict[bytes, int] = {}
    for key in sorted(texts):
        body = (texts[key] or "").encode()
        for k in range(len(body) - 49):
            first.setdefault(body[k : k + 50], key)
    total = 0
    for row in repeated_spans.remove_repeats(docs).collect():
        body = (texts[row.doc_id] or "").encode()
        hit = np.zeros(len(body) + 1, bool)
        for k in range(len(body) - 49):
            if first[body[k : k + 50]] < row.doc_id:
                hit[k : k + 50] = True
        runs = int(np.count_nonzero(np.diff(hit.astype(int), prepend=0) == 1))
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(body), int(hit.sum()), runs)
        assert bytes(row.kept) == bytes(b for b, gone in zip(body, hit, strict=False) if not gone)
        total += row.n_removed
    assert total


def test_only_spans_that_may_repeat_are_put_in_order(monkeypatch):
    draw, ordered = random.Random(3), []
    refined = repeated_spans._refined
    monkeypatch.setattr(repeated_spans, "_refined", lambda numbers, at, later: ordered.append(len(at)) or refined(numbers, at, later))
    passage = draw.randbytes(70)
    texts = [draw.randbytes(draw.randint(50, 400)) + passage[k % 9 :] + draw.randbytes(300) for k in range(40)]
    bounds, place = np.cumsum([0] + [len(text) for text in texts]), np.array(draw.sample(range(100), 40))
    first: dict[bytes, int] = {}
    spans = [(bounds[k] + at, text[at : at + 50], int(place[k])) for k, text in enumerate(texts) for at in range(len(text) - 49)]
    for _, span, owner in spans:
        first[span] = min(first.get(span, owner), owner)
    found = repeated_spans.earlier_spans(np.frombuffer(b"".join(texts), np.uint8), bounds, place)
    assert found.tolist() == [at for at, span, owner in spans if first[span] < owner]
    assert len(found) and max(ordered) < len(spans) / 2


@pytest.mark.parametrize("block_words", [200_000, 20])
def test_benchmark_passages_match_all_windows(spark, docs, texts, block_words):
    items = [(1, texts[0]), (20, " ".join((texts[7] or "").split()[:6])), (3, None), (4, "not in there at all"), (None, texts[14])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict[tuple, set[str]] = {}
    for name, text in items:
        words = word.findall((text or "").translate(LOWER))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add("" if name is None else str(name))
    for row in decontaminate.mark_passages(docs, benchmark, block_words=block_words).collect():
        words = word.findall((texts[row.doc_id] or "").translate(LOWER))
        hit, found = set(), set()
        for window, names in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= names
        assert (row.n_words, row.n_hit, row["items"], row.contaminated) == (len(words), len(hit), sorted(found), bool(hit))
        if not hit:
            assert row.clean_text == texts[row.doc_id]


def test_segmentations_decode_to_the_text_and_depend_on_the_key_only(spark, docs):
    odd = spark.createDataFrame([(None, "  two  spaces ▁ 🦊\n\t"), (5, "x" * 5000), (6, "the same words"), (7, "the same words")], "doc_id long, text string")
    for frame in (docs.select("doc_id", "text"), odd):
        rows = segmentation.decode(segmentation.encode(frame, MODEL), MODEL).collect()
        assert all(row.decoded == (row.text or "") for row in rows)
    again = segmentation.encode(docs.repartition(7), MODEL).select("doc_id", "pieces")
    once = segmentation.encode(docs, MODEL).select("doc_id", "pieces")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))


def test_samples_follow_the_exact_distribution():
    lattice = segmentation.PieceLattice(MODEL)
    data = np.frombuffer(b" the", np.uint8)
    ways: dict[tuple, float] = {}

    def spell(at, pieces, weight):
        if at == len(data):
            ways[pieces] = weight
        for start, end, piece in edges:
            if start == at:
                spell(end, (*pieces, int(piece)), weight * np.exp(lattice.log_weight[piece]))

    edges = list(zip(*lattice.edges(data, np.full(len(data), len(data))), strict=True))
    spell(0, (), 1.0)
    n = 20000
    keys = np.arange(n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    pieces, offsets = lattice.sample(data, np.array([0]), np.array([len(data)]), np.zeros(n, int), keys)
    counts: dict[tuple, int] = {}
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        counts[tuple(pieces[a:b].tolist())] = counts.get(tuple(pieces[a:b].tolist()), 0) + 1
    total = sum(ways.values())
    assert set(counts) <= set(ways)
    assert all(abs(counts.get(way, 0) / n - weight / total) < 0.02 for way, weight in ways.items())


def test_long_words_are_cut_only_where_no_piece_reaches_across():
    lattice = segmentation.PieceLattice(MODEL)
    draw = random.Random(3)
    words = ["thequickbrownfox" * 40, "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(300)), "é" * 200, "short"]
    data = np.frombuffer("".join(words).encode(), np.uint8)
    stops = np.cumsum([len(word.encode()) for word in words])
    starts = np.append(0, stops[:-1])
    cuts = set(lattice._cuts(data, starts, stops).tolist())
    left, right, _ = lattice.edges(data, np.repeat(stops, stops - starts))
    crossed = {k for a, b in zip(left, right, strict=True) for k in range(a + 1, b)}
    chars = set(np.flatnonzero((data & 0xC0) != 0x80).tolist())
    assert cuts == {k for k in chars - crossed if k < starts[3]} and len(cuts) > 100


def test_training_texts_are_whole_and_bounded_by_their_bytes(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality, "train", lambda texts, labels: seen.append(sorted(map(len, texts))))
    rows = [(k, "x" * (20_000 if k % 2 else 10)) for k in range(1, 40)]
    docs = spark.createDataFrame([*rows, (41, None)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "1 as quality")
    quality.fit(docs, labels)
    quality.fit(docs, labels, max_bytes=50_000)
    quality.fit(docs.limit(0), labels)
    assert set(seen[0]) == {10, 20_000} and seen[1].count(20_000) == 2 and seen[1].count(10) == seen[0].count(10) and seen[2] == []


def test_quality_on_held_out_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = quality.score(docs, quality.fit(docs, labels, max_texts=2000)).where(quality.held_out(F.col("doc_id")))
    right = scored.join(labels, "doc_id").select(((F.col("score") >= 0.3) == (F.col("quality") == 1)).cast("int").alias("right"))
    assert right.agg(F.avg("right")).first()[0] > 0.95


# Made-up credentials, open and wrapped in several layers.
SECRET = "password = hunter2hunter2"


def test_secrets_are_found_in_every_layer():
    packed = base64.b64encode(gzip.compress(SECRET.encode())).decode()
    twice = quote(base64.b64encode(f"see {packed} there".encode()).decode() + "=") + " end"
    assert secrets.find_secrets(SECRET) == ([("assign", 0, 25)], [("assign", 0, 25)])
    assert secrets.find_secrets("é " + quote(SECRET)) == ([], [("assign", 2, 33)])
    assert secrets.find_secrets(f"see {packed}")[1] == [("assign", 4, 4 + len(packed.rstrip("=")) + packed.count("="))]
    assert [kind for kind, *_ in secrets.find_secrets(twice)[1]] == ["assign"]
    assert secrets.find_secrets("token: short secret=token:abcdefgh12")[0] == []
    assert secrets.find_secrets("AKIA" + "B" * 12 + " " + "0a" * 16)[0] == [("access", 0, 16), ("hex", 17, 49)]


def test_secrets_are_found_at_every_place_of_an_encoded_part():
    for data in (SECRET.encode(), gzip.compress(SECRET.encode())):
        packed = base64.b64encode(data).decode()
        text = f"one {packed} two {packed} three {quote('é ' + packed)}"
        starts = [start for _, start, _ in secrets.find_secrets(text)[1]]
        assert starts == [found.start() for found in re.finditer(re.escape(packed[:20]), text)]


def test_secrets_are_found_in_odd_wrapped_and_large_layers():
    def kinds(data: bytes, wrapped: bool = False) -> list[tuple[str, int, int]]:
        packed = (base64.encodebytes if wrapped else base64.b64encode)(data).decode().strip()
        spans = secrets.find_secrets(f"see\n{packed}\nthere")[1]
        assert all(4 <= start < end <= 4 + len(packed) for _, start, end in spans)
        return [(kind, start - 4, end - 4 - len(packed)) for kind, start, end in spans]

    # Made-up bytes around the secret: no-break space, byte order mark, form feed, and one that isn't UTF-8.
    for odd in ("\xa0".encode(), "\ufeff".encode(), b"\f", b"\xff"):
        data = odd + b" " + SECRET.encode() + b" " + odd
        assert kinds(data) == kinds(gzip.compress(data)) == [("assign", 0, 0)]
    noise = random.Random(1).randbytes(300).hex(",").encode()
    assert kinds(gzip.compress(noise + SECRET.encode()), wrapped=True) == [("assign", 0, 0)]
    assert [kind for kind, *_ in kinds(b"." * 50 + SECRET.encode() + b"." * 50, wrapped=True)] == ["assign"]
    assert kinds(gzip.compress(b"<>" * (33 << 20) + SECRET.encode())) == [("assign", 0, 0)]
    assert kinds(gzip.compress(gzip.compress(SECRET.encode()))) == [("assign", 0, 0)]


def test_no_piece_of_a_large_layer_cuts_a_secret(monkeypatch):
    monkeypatch.setattr(secrets, "PIECE_BYTES", 64)
    inner = base64.b64encode(gzip.compress(random.Random(2).randbytes(90).hex(",").encode() + SECRET.encode())).decode()
    for shift in range(0, 64, 7):
        packed = base64.b64encode(gzip.compress(("<" * shift + f"({inner})" + "é" * 100).encode())).decode()
        assert [kind for kind, *_ in secrets.find_secrets(packed)[1]] == ["assign"]


def test_lines_of_a_recurring_template_go(spark):
    rows = [(k, f"own line {'abcdefghijklmnop'[k]} of text number\nServed from cache in {k} ms by node alpha\n") for k in range(12)]
    frame = spark.createDataFrame([*rows, (50, None), (51, ""), (52, "Served from somewhere else")], "doc_id long, text string")
    found = {row.doc_id: row for row in line_templates.drop_template_lines(frame, depth=6).collect()}
    assert all(found[k].text == text.split("\n")[0] + "\n" and found[k].n_dropped == 1 for k, text in rows)
    assert [(found[k].text, found[k].n_lines, found[k].n_dropped) for k in (50, 51, 52)] == [(None, 0, 0), ("", 0, 0), ("Served from somewhere else", 1, 0)]


def test_message_types_with_equal_beginnings_are_told_apart(spark):
    names = ["".join(pair) for pair in itertools.product("abcdef", "uvwxyz")]
    kinds = ["{} logged in from the office", "{} has left the building now", "{} could not open the door"]
    rows = [(k, f"2024-01-0{k % 9} 12:00 {k} " + kinds[k % 3].format(names[k])) for k in range(36)]
    ends = ["dark night", "good day", "long way", "red house", "cold wind", "new song", "late train", "big tree", "wild ride", "small town", "fine line", "sad end"]
    unique = [(100 + k, f"It was a {end}") for k, end in enumerate(ends)]
    frame = spark.createDataFrame([*rows, *unique], "doc_id long, text string")
    found = {row.doc_id: row.n_dropped for row in line_templates.drop_template_lines(frame).collect()}
    assert found == {k: int(k < 100) for k, _ in [*rows, *unique]}


def test_long_lines_of_two_different_texts_go_but_not_those_of_copies(spark):
    words = [f"w{''.join(pair)}" for pair in itertools.product("abcdefgh", "stuvwxyz")]
    own = [" ".join(words[k : k + 12]) for k in range(0, 48, 12)]
    shared = "this page was printed on day {} and may not be sold or copied by anyone"
    rows = [(1, f"{own[0]}\n{shared.format(1)}\n{own[1]}"), (2, f"{own[2]}\n{shared.format(22)}"), (3, f"{own[3]}\n{own[3][::-1]}"), (4, f"{own[3]}\n{own[3][::-1]} more")]
    found = {row.doc_id: row for row in line_templates.drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[k].n_dropped for k in (1, 2, 3, 4)] == [1, 1, 0, 0]
    assert found[1].text == f"{own[0]}\n{own[1]}"


def test_archive_gives_back_every_page(spark):
    page = "<html>\r\n\r\n" + "é" * 100
    rows = [(3, "http://b.example.org/x", page), (1, "https://a.example.org/y?z", page), (2, None, page + "!"), (4, "http://b.example.org/x", None), (None, "x y\n", "short"), (5, "q", "short")]
    directory = warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = {row.page_id: row for row in warc.read_archive(directory).collect()}
    assert len(found) == len(rows)
    for key, _, body in rows:
        row, body = found[None if key is None else str(key)], (body or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", "1") if key == 3 else ("response", None))
        assert key == 3 or bytes(row.payload) == body
    assert {record["page_id"] for record in warc.find_captures(directory, "http://b.example.org/x")} == {"3", "4"}
    assert warc.find_captures(directory, "http://nowhere.example/") == []


def test_roles_come_back_without_some_markers():
    # A made-up chat; the third turn has no marker.
    chat = "User: How do I sort a list?\n\nAssistant: Use sorted().\nIt returns a new list.\n\nAnd in place?\n\n**A:** Call its sort method. <|user|>"
    turns = transcripts.parse_transcript(chat)
    assert [role for role, _ in turns] == ["user", "assistant", "user", "assistant"]
    assert turns[1][1] == "Use sorted().\nIt returns a new list."
    assert transcripts.render(turns).count("<|user|>") == 2
    assert transcripts.parse_transcript(" \n\n") == []


OPERATORS = {
    "copies": exact_copies.find_copies,
    "near copies": jaccard_join.link_similar,
    "spans": repeated_spans.remove_repeats,
    "lines": line_templates.drop_template_lines,
    "secrets": secrets.add_secrets,
    "pieces": lambda docs: segmentation.encode(docs, MODEL),
    "quality": lambda docs: quality.score(docs, quality.new_network(1)),
    "passages": lambda docs: decontaminate.mark_passages(docs, docs.select(F.col("doc_id").alias("item_id"), "text").limit(2)),
    "chats": lambda docs: transcripts.format_chats(docs, "text"),
    "archive": lambda docs: warc.read_archive(warc.write_archive(docs, "doc_id", "score", "text")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(odd_docs, name):
    assert OPERATORS[name](odd_docs).count() == odd_docs.count()
    assert OPERATORS[name](odd_docs.limit(0)).count() == 0
