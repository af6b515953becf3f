"""Near-duplicate texts by the exact Jaccard similarity of their word runs.

If two sets are similar enough, then under any order of all tokens the first
few tokens of both (their prefixes) share one.  Several orders are used:

1. Rare tokens first.  Texts that share a token of this prefix meet in a
   bucket; tokens that many texts hold come last, so they seldom open one.
2. Two orders by hash.  A pair must also share prefix tokens under both of
   them before its whole sets are compared.

Whole sets only travel for pairs whose sketches are near enough.  A sketch has
one bit for each of many parts of the token space, which says whether the set's
number of tokens there is odd.  A token that only one of two sets has flips one
bit, so sets differ in at least as many tokens as their sketches in bits: no
similar pair is lost.

Equal sets are one class from the start.  In a bucket every class is first
compared with one leader only; in crowded buckets the classes left over then
meet other leaders.  What is still unconnected after that is compared with the
rest of the bucket, except for classes that are already in one component: so
large groups of near copies never turn into all their pairs while they are
being found, and no connection between different texts is lost.

All links lie inside the components found so.  There, the sets are compared
with all others to count each one's links: a component is divided into blocks,
and a task finds the common tokens of two blocks with one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstwatch.llm.bytescan import LOWER, column_bytes, find_words, hash_spans, mix, release_memory, shingle_hashes, slices, word_table
from burstwatch.llm.components import connected_components
from burstwatch.llm.sizing import sent
from burstwatch.workspace import save_table

IN_WORD = word_table(b" \t\n\x0b\x0c\r")
SHINGLE_WORDS = 5
#: Similarity in percent from which two texts are linked.
PERCENT = 80
#: Frequent tokens known to every task (8 bytes each).  Which ones are known
#: only changes how fast the join is, never its result.
FREQUENT_TOKENS = 1 << 20
#: Buckets with more classes than this get further leaders, up to LEADER_TURNS times.
CROWDED = 32
LEADER_TURNS = 2
#: Classes of a component, and tokens of these, that make a block; a task compares two blocks.
BLOCK_CLASSES, BLOCK_TOKENS = 1024, 1 << 20
_COUNT_AT_ONCE = 1 << 22
_COLUMNS_AT_ONCE = 1 << 11
_BYTES_AT_ONCE = 1 << 24


def token_sets(column: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's word runs."""
    data, bounds = column_bytes(column)
    for first, last in slices(bounds):
        part, ends = LOWER[data[bounds[first] : bounds[last]]], bounds[first : last + 1] - bounds[first]
        starts, stops = find_words(part, ends, IN_WORD)
        words, cuts = hash_spans(part, starts, stops), np.searchsorted(starts, ends)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield np.unique(shingle_hashes(words[a:b], shingle_words))


def prefix_length(size: int, percent: int) -> int:
    """Tokens of a set of which a similar set must have one, under any order."""
    return size - -(-size * percent // 100) + 1 if size else 0


def similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sets reach the similarity; the prefixes of two further orders are tried first."""
    a, b = prefix_length(len(one), percent), prefix_length(len(other), percent)
    if not np.isin(one[-a:], other[-b:], assume_unique=True).any():
        return False
    salt = np.uint64(0x5851F42D4C957F2D)
    if not np.isin(np.sort(mix(one ^ salt))[:a], np.sort(mix(other ^ salt))[:b], assume_unique=True).any():
        return False
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * shared >= percent * (len(one) + len(other) - shared)


def _seen_again(tokens: np.ndarray) -> pa.RecordBatch:
    """The tokens that occur more than once, with their number; sorts `tokens` in place, since copies of them are large."""
    tokens.sort()
    again = np.zeros(len(tokens) + 1, bool)
    np.equal(tokens[1:], tokens[:-1], out=again[1:-1])  # equal to the token before it
    first = np.flatnonzero(~again[:-1] & again[1:])
    last = np.flatnonzero(again[:-1] & ~again[1:])
    return pa.RecordBatch.from_arrays([pa.array(tokens[first].view(np.int64)), pa.array(last - first + 1)], ["token", "count"])


def frequent_tokens(docs: DataFrame, text_col: str, shingle_words: int) -> DataFrame:
    """The most frequent tokens of the corpus, counted where a task sees them several times."""

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = np.empty(_COUNT_AT_ONCE, np.uint64), 0
        for batch in batches:
            for tokens in token_sets(batch.column(0), shingle_words):
                while len(tokens):
                    part = tokens[: _COUNT_AT_ONCE - size]
                    held[size : size + len(part)] = part
                    size, tokens = size + len(part), tokens[len(part) :]
                    if size == _COUNT_AT_ONCE:
                        yield _seen_again(held)
                        size = 0
        yield _seen_again(held[:size])
        del held
        release_memory()

    counts = docs.select(text_col).mapInArrow(repeated, "token long, count long")
    top = counts.groupBy("token").agg(F.sum("count").alias("count")).orderBy(F.desc("count"), "token").limit(FREQUENT_TOKENS)
    return save_table(top.select("token"), "frequent")


def _signature(tokens: np.ndarray) -> tuple[int, int]:
    """128 bits that stand for a whole set."""
    return tuple(int(np.add.reduce(mix(tokens ^ np.uint64(salt)), dtype=np.uint64).view(np.int64)) for salt in (11, 1 << 40))


def sketch(tokens: np.ndarray) -> np.ndarray:
    """For each part of the token space, one bit: whether the set has an odd number of tokens there.

    There are at least as many parts as tokens, and a power of two of them.
    The two halves of a sketch, xored, are the sketch of half the length.
    """
    bits = max(64, 1 << max(len(tokens) - 1, 0).bit_length())
    return np.packbits(np.bincount((mix(tokens) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).view(np.int64)


def _near(bits: str, other_bits: str, size: str, other_size: str, percent: int) -> str:
    """Whether the sketches of two sets differ in no more bits than similar sets may differ in tokens.

    Sketches whose lengths are more than one halving apart aren't compared.
    """

    def differ(short: str, long: str) -> str:
        folded = f"if(size({long}) > size({short}), {long}[k + size({short})], 0L)"
        return f"aggregate(sequence(0, size({short}) - 1), 0, (n, k) -> n + bit_count({short}[k] ^ {long}[k] ^ {folded}))"

    bound = f"{100 - percent} * ({size} + {other_size})"
    return (
        f"case when greatest(size({bits}), size({other_bits})) > 2 * least(size({bits}), size({other_bits})) then true "
        f"when size({bits}) <= size({other_bits}) then {100 + percent} * {differ(bits, other_bits)} <= {bound} "
        f"else {100 + percent} * {differ(other_bits, bits)} <= {bound} end"
    )


def describe(docs: DataFrame, often: DataFrame, id_col: str, text_col: str, shingle_words: int, percent: int) -> DataFrame:
    """Id, set size, signature, number of frequent tokens, sketch and rare-first prefix of each text."""
    tokens = often.toArrow().column("token").to_numpy().astype(np.int64).view(np.uint64)
    frequent = docs.sparkSession.sparkContext.broadcast(np.sort(tokens))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in batches:
            sizes, one, two, usual, sketches, prefixes = [], [], [], [], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for tokens in token_sets(batch.column(1), shingle_words):
                sizes.append(len(tokens))
                a, b = _signature(tokens)
                one.append(a)
                two.append(b)
                known = frequent.value
                often = known[np.minimum(np.searchsorted(known, tokens), len(known) - 1)] == tokens if len(known) else np.zeros(len(tokens), bool)
                usual.append(int(often.sum()))
                sketches.append(sketch(tokens))
                prefixes.append(np.concatenate([tokens[~often], tokens[often]])[: prefix_length(len(tokens), percent)])
            ends = np.cumsum([len(prefix) for prefix in prefixes])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(prefixes).view(np.int64)))
            bits = pa.ListArray.from_arrays(pa.array(np.cumsum([len(words) for words in sketches]), pa.int32()), pa.array(np.concatenate(sketches)))
            numbers = [pa.array(values, pa.int64()) for values in (sizes, one, two, usual)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *numbers, bits, lists], ["id", "size", "sig1", "sig2", "usual", "bits", "prefix"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(
        described, f"id {kind}, size long, sig1 long, sig2 long, usual long, bits array<long>, prefix array<long>"
    )


def link_similar(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT,
) -> DataFrame:
    """One row per input row with the group of near duplicates it belongs to.

    A text is the set of its runs of `shingle_words` words (A to Z lower-cased,
    split at ASCII white space); a text with fewer words is one run.  Two texts
    are linked when their sets have `percent` of their union in common.  Null,
    empty and blank texts have no set and no links.  Rows may repeat; null ids
    are allowed and never name a group that has another id.

    Returns `id_col`, n_shingles, component_id (the smallest id that links
    lead to, the row's own included) and n_links (how many different sets the
    row's set is linked to).
    """
    key = ["size", "sig1", "sig2"]
    often = frequent_tokens(docs, text_col, shingle_words)
    texts = save_table(describe(docs, often, id_col, text_col, shingle_words, percent).withColumn("row", F.monotonically_increasing_id()), "sets")
    classes = save_table(
        texts.where("size > 0").groupBy(*key).agg(F.min("row").alias("class"), F.min("id").alias("first_id"), F.min("usual").alias("usual")), "classes"
    )
    sketches = texts.select(F.col("row").alias("class"), "bits")
    copies = texts.where("size > 0").select("row", *key).join(classes, key).where("row != class").select("row")
    opened = texts.join(sent(save_table(copies, "copies")), "row", "left_anti").select(
        F.col("row").alias("class"), F.explode("prefix").alias("token")
    )
    leaders = save_table(opened.groupBy("token").agg(F.min("class").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n"), "leaders")
    leaders = leaders.join(F.broadcast(often.withColumn("often", F.lit(True))), "token", "left").fillna({"often": False})
    buckets = save_table(opened.join(leaders, "token").join(sent(classes.select("class", "size", "usual")), "class"), "buckets")
    heads = sent(classes.select(F.col("class").alias("leader"), F.col("size").alias("leader_size"), F.col("usual").alias("leader_usual")))

    led = buckets.where("class != leader").join(heads, "leader")
    first = led.where(_possible("size", "leader_size", "usual", "leader_usual", percent)).select(F.col("leader").alias("x"), F.col("class").alias("y")).distinct()
    links = _verified(docs, classes, sketches, first, id_col, text_col, shingle_words, percent)
    tried = first
    for turn in range(LEADER_TURNS + 1):
        mixed = _mixed_buckets(buckets, connected_components(links))
        crowded = mixed.where(F.col("members") > CROWDED)
        last = turn == LEADER_TURNS or not crowded.limit(1).count()
        pairs = _all_pairs(mixed, sketches, percent) if last else _leader_pairs(crowded, turn, percent)
        pairs = save_table(pairs.join(tried, ["x", "y"], "left_anti"), "tries")
        links = links.unionByName(_verified(docs, classes, sketches, pairs, id_col, text_col, shingle_words, percent))
        if last:
            break
        tried = tried.unionByName(pairs)
        buckets = mixed.drop("component", "largest", "members")  # a bucket in one component stays so

    labels = connected_components(links)
    named = save_table(classes.join(labels, classes["class"] == labels.node, "left").select(
        *key, "class", "first_id", F.coalesce("component", "class").alias("component")
    ), "named")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    degree = links.select(F.explode(F.array("x", "y")).alias("class")).groupBy("class").agg(F.count("*").alias("n_links"))
    counted = _count_links(docs, named, id_col, text_col, shingle_words, percent)
    known = named.join(smallest, "component").join(degree, "class", "left").join(sent(counted), "class", "left")
    known = save_table(known.select(*key, "component_id", F.coalesce("counted", "n_links").alias("n_links")), "near-groups")
    return texts.join(known, key, "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _possible(size: str, other_size: str, usual: str, other_usual: str, percent: int) -> str:
    """Whether two sets that meet in a bucket can be similar, by their sizes alone.

    A set that is in the bucket of a frequent token has all its rare tokens in
    its prefix.  So two such sets either meet in a rare token's bucket too, or
    have at most the frequent tokens of the poorer one in common.
    """
    return (
        f"100 * least({size}, {other_size}) >= {percent} * greatest({size}, {other_size}) and "
        f"(not often or {100 + percent} * least({usual}, {other_usual}) >= {percent} * ({size} + {other_size}))"
    )


def _mixed_buckets(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """The buckets whose classes lie in several components, each with the component that has most of them."""
    placed = save_table(
        buckets.join(labels, buckets["class"] == labels.node, "left")
        .select("token", "often", "class", "size", "usual", F.coalesce("component", "class").alias("component")),
        "placed",
    )
    parts = placed.groupBy("token", "component").agg(F.count("*").alias("n"))
    largest = parts.groupBy("token").agg(
        F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("members"), F.count("*").alias("parts")
    )
    largest = save_table(largest.where("parts > 1").select("token", F.col("top.component").alias("largest"), "members"), "largest")
    return save_table(placed.join(largest, "token"), "mixed")


def _leader_pairs(mixed: DataFrame, turn: int, percent: int) -> DataFrame:
    """Classes outside a bucket's largest component, each with one member of that component."""
    inside = mixed.where("component = largest")
    # An unedited copy has the fewest rare tokens and is closest to all others.
    order = F.struct(F.floor(4 * (F.col("size") - F.col("usual")) / F.col("size")), F.xxhash64("class", F.lit(turn)))
    if not turn:
        order = F.struct((F.col("size") - F.col("usual")) / F.col("size"), "class")
    chosen = F.min_by(F.struct("class", "size", "usual"), order).alias("chosen")
    leaders = save_table(inside.groupBy("token").agg(chosen).select(
        "token", F.col("chosen.class").alias("leader"), F.col("chosen.size").alias("leader_size"), F.col("chosen.usual").alias("leader_usual")
    ), "leaders")
    met = mixed.where("component != largest").join(leaders, "token").where(_possible("size", "leader_size", "usual", "leader_usual", percent))
    return met.select(
        F.least("class", "leader").alias("x"), F.greatest("class", "leader").alias("y")
    ).distinct()


def _sketches_of(sketches: DataFrame, classes: DataFrame) -> DataFrame:
    """The sketches of the given classes."""
    return save_table(sketches.join(sent(save_table(classes.distinct(), "wanted")), "class", "left_semi"), "sketches")


def _all_pairs(mixed: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Classes outside a bucket's largest component with all near ones that are in another component than they."""
    mixed = save_table(mixed.join(_sketches_of(sketches, mixed.select("class")), "class"), "sketched")
    minor = mixed.where("component != largest").select("token", "often", "class", "size", "usual", "bits", "component")
    other = mixed.select("token", *(F.col(name).alias(f"other_{name}") for name in ("class", "size", "usual", "bits", "component")))
    met = minor.join(other, "token").where("component != other_component").where(_possible("size", "other_size", "usual", "other_usual", percent))
    met = met.where(_near("bits", "other_bits", "size", "other_size", percent))
    return met.select(
        F.least("class", "other_class").alias("x"), F.greatest("class", "other_class").alias("y")
    ).distinct()


def _verified(
    docs: DataFrame, classes: DataFrame, sketches: DataFrame, pairs: DataFrame, id_col: str, text_col: str, shingle_words: int, percent: int
) -> DataFrame:
    """The pairs of classes whose whole sets are similar.

    Pairs whose sketches are too far apart are left out first.  The sets of x travel with their pairs to the set of y, so a whole set is
    shuffled once for each pair it is the x of, and once as a y.
    """
    sizes = classes.select("class", "size")
    pairs = pairs.join(sizes.toDF("x", "size_x"), "x").join(sizes.toDF("y", "size_y"), "y")
    pairs = save_table(pairs.where(f"100 * least(size_x, size_y) >= {percent} * greatest(size_x, size_y)"), "pairs")
    known = _sketches_of(sketches, pairs.select(F.explode(F.array("x", "y")).alias("class")))
    pairs = pairs.join(known.toDF("x", "bits_x"), "x").join(known.toDF("y", "bits_y"), "y")
    pairs = save_table(pairs.where(_near("bits_x", "bits_y", "size_x", "size_y", percent)).select("x", "y"), "near-pairs")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    named = classes.select("class", "sig1", "sig2", "first_id")

    def sets_of(wanted: DataFrame) -> DataFrame:
        """The whole set of each wanted class, read from the text that has its signature."""
        wanted = sent(save_table(wanted.join(named, "class"), "wanted"))
        found = texts.join(wanted, texts.id.eqNullSafe(wanted.first_id)).select("body", "class", "other", "sig1", "sig2")
        return found.mapInArrow(_whole_sets(shingle_words), "class long, other long, tokens binary")

    ones = sets_of(pairs.select(F.col("y").alias("class"), F.col("x").alias("other"))).toDF("y", "x", "one")
    twos = sets_of(pairs.select(F.col("x").alias("class"), F.lit(0).cast("long").alias("other")).distinct())
    joined = ones.join(twos.select(F.col("class").alias("x"), F.col("tokens").alias("two")), "x").select("x", "y", "one", "two")

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [
                similar(np.frombuffer(one.as_py(), np.uint64), np.frombuffer(two.as_py(), np.uint64), percent)
                for one, two in zip(batch.column(2), batch.column(3), strict=True)
            ]
            yield batch.select(["x", "y"]).filter(pa.array(keep, pa.bool_()))

    return save_table(joined.mapInArrow(checked, "x long, y long").distinct(), "links")


def _count_links(docs: DataFrame, named: DataFrame, id_col: str, text_col: str, shingle_words: int, percent: int) -> DataFrame:
    """How many others each class is linked to, for components of more than two classes.

    The texts of a component travel once for each of its blocks.
    """
    parts = named.groupBy("component").agg(F.count("*").alias("n"), F.sum("size").alias("tokens")).where("n > 2")
    parts = parts.select("component", F.ceil(F.greatest(F.col("n") / BLOCK_CLASSES, F.col("tokens") / BLOCK_TOKENS)).alias("blocks"))
    placed = named.join(parts, "component").select(
        "component", "class", "sig1", "sig2", "first_id", "blocks", F.expr("pmod(xxhash64(class), blocks)").alias("block")
    )
    placed = sent(save_table(placed, "placed"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    met = texts.join(placed, texts.id.eqNullSafe(placed.first_id)).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    pair = ["component", "low", "high"]
    met = met.select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "class", "block", "sig1", "sig2", "body")
    # A given number of tasks, since the work follows the pairs and not the bytes by which small tasks are merged.
    met = met.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), *pair)

    def compared(table: pa.Table) -> pa.Table:
        found = {}  # by class, since rows may repeat
        for batch in table.to_batches():
            rows = zip(*(batch.column(name).to_pylist() for name in ("class", "block", "sig1", "sig2")), strict=True)
            for (number, block, *signature), tokens in zip(rows, token_sets(batch.column("body"), shingle_words), strict=True):
                if _signature(tokens) == tuple(signature):
                    found[number] = (block, tokens)
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        ones, others = ([number for number, (block, _) in found.items() if block == side] for side in (low, high))
        linked = linked_sets([found[number][1] for number in ones], [found[number][1] for number in others], percent)
        if low == high:
            np.fill_diagonal(linked, False)
            numbers, counts = ones, linked.sum(1)
        else:
            numbers, counts = ones + others, np.concatenate([linked.sum(1), linked.sum(0)])
        return pa.table({"class": pa.array(numbers, pa.int64()), "n": pa.array(counts, pa.int64())})

    counts = met.groupBy(*pair).applyInArrow(compared, "class long, n long")
    return save_table(counts.groupBy("class").agg(F.sum("n").alias("counted")), "counted")


def linked_sets(ones: list[np.ndarray], others: list[np.ndarray], percent: int) -> np.ndarray:
    """For each of `ones` (rows) and each of `others` (columns), whether the two sets reach the similarity."""
    sizes, other_sizes = (np.array([len(tokens) for tokens in sets], np.int64) for sets in (ones, others))
    shared = np.zeros((len(ones), len(others)), np.int64)
    if shared.size:
        known = np.intersect1d(np.concatenate(ones), np.concatenate(others))
        (row, column), (other_row, other_column) = _places(ones, known), _places(others, known)
        for first in range(0, len(known), _COLUMNS_AT_ONCE):
            sides = []
            for count, rows, columns in ((len(ones), row, column), (len(others), other_row, other_column)):
                part = slice(*np.searchsorted(columns, [first, first + _COLUMNS_AT_ONCE]))
                side = np.zeros((count, _COLUMNS_AT_ONCE), np.float32)
                side[rows[part], columns[part] - first] = 1
                sides.append(side)
            shared += (sides[0] @ sides[1].T).astype(np.int64)
    return 100 * shared >= percent * (sizes[:, None] + other_sizes - shared)


def _places(sets: list[np.ndarray], known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the set and place among the known tokens of each known token in the sets, by place."""
    tokens, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])
    hit = np.isin(tokens, known)
    column, row = np.searchsorted(known, tokens[hit]), row[hit]
    order = np.argsort(column, kind="stable")
    return row[order], column[order]


def _whole_sets(shingle_words: int):
    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in batches:
            rows = zip(*(batch.column(k).to_pylist() for k in range(1, 5)), strict=True)
            held, size = [], 0
            for (number, other, *signature), tokens in zip(rows, token_sets(batch.column(0), shingle_words), strict=True):
                if _signature(tokens) == tuple(signature):  # rows that repeat an id may have another text
                    held.append((number, other, tokens.tobytes()))
                    size += tokens.nbytes
                if size > _BYTES_AT_ONCE:
                    yield _set_batch(held)
                    held, size = [], 0
            yield _set_batch(held)

    return whole_sets


def _set_batch(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    types = (pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["class", "other", "tokens"])
