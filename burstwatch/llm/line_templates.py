"""Lines that recur across texts with other values in their variable fields.

A token with a digit counts as a variable.  Lines that are equal up to these
are one pattern, and a pattern in enough texts is boilerplate.  So are patterns
that differ in some words, such as names, but share most of them:

1. Patterns are sorted into leaves by their number of tokens and their leading
   tokens.  Only what follows these tells how similar two of them are.
2. Two patterns that share over half of the following tokens share two that are
   neighbours, if the last is a neighbour of the first.  So there is one group
   for each pair of neighbours, and all message types of a leaf meet in groups
   of their own.  A pattern first enters the groups that occur in the most texts:
   what is constant in a message mostly occurs in more of them than what varies.
3. The tokens that most patterns of a group have at their position make its
   template.  If the patterns that fit it occur in enough texts, their lines go.
4. Patterns that fit none of these templates are tried in all of their groups,
   which all patterns enter then.  Groups of the same patterns are tried once.

A long line is no coincidence, so two texts are enough for its pattern, if they
differ around the line.  Copies of one text don't, and keep what they share.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstwatch.llm.sizing import sent
from burstwatch.workspace import passing_tables, save_table

#: Leading tokens that decide the leaf.
DEPTH = 3
#: Different texts a template must occur in to be dropped.
MIN_TEXTS = 10
#: Share of a line's tokens after the leading ones that must equal the template's constants.
MIN_SHARE = 0.6
#: Groups that a pattern enters at first.
GROUPS = 8
#: Lines of at least this many tokens go if two texts that differ around them hold them.
LONG_TOKENS = 10
#: Tokens on each side of a long line that tell whether texts differ there.
AROUND = 8
DIGIT = re.compile(rb"[0-9]")
_ROWS_AT_ONCE = 1 << 14


def _hash(data: bytes, size: int = 16) -> bytes:
    return hashlib.blake2b(data, digest_size=size).digest()


def _masked(body: bytes) -> bytes:
    """A line of tokens parted by one space, with a mark for every token that has a digit."""
    parts, last = [], 0
    while found := DIGIT.search(body, last):
        parts += body[last : body.rfind(b" ", last, found.start()) + 1 or last], b"<*>"
        last = body.find(b" ", found.end())
        if last < 0:
            return b"".join(parts)
    return b"".join([*parts, body[last:]]) if parts else body


def _lines(docs: DataFrame, text_col: str, depth: int, with_body: bool) -> DataFrame:
    """Every line that isn't blank: its text's 128-bit key, its number, pattern and leaf.

    With the pattern's body if asked for, otherwise with the tokens around long lines.
    """
    keyed = docs.where(F.col(text_col).isNotNull()).select(*_keys(F.col(text_col)), F.col(text_col).cast("binary").alias("body"))
    names = ["k1", "k2", "line", "pattern", "leaf", "body" if with_body else "around"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for k1, k2, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                found = [(number, tokens) for number, line in enumerate(text.split(b"\n")) if (tokens := line.split())]
                for k, (number, tokens) in enumerate(found):
                    body = _masked(b" ".join(tokens))
                    leaf = b"%d " % len(tokens) + b" ".join(body.split(b" ", depth)[:depth])
                    last = body if with_body else None
                    if not with_body and len(tokens) >= LONG_TOKENS and len(found) > 1:
                        before, after = found[k - 1][1][-AROUND:] if k else [], found[k + 1][1][:AROUND] if k + 1 < len(found) else []
                        last = b" ".join(before + after)
                    rows.append((k1, k2, number, _hash(body), _hash(leaf), last))
                if len(rows) >= _ROWS_AT_ONCE:
                    yield _batch(rows, types, names)
                    rows = []
        if rows:
            yield _batch(rows, types, names)

    return keyed.mapInArrow(listed, "k1 long, k2 long, line int, pattern binary, leaf binary, " + names[-1] + " binary")


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def _keys(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("k1"), F.xxhash64(F.lit(7), text).alias("k2")]


def _similar_patterns(bodies: DataFrame, places: DataFrame, depth: int, min_texts: int, min_share: float) -> DataFrame:
    """Patterns that fit a template which occurs in enough texts.

    `bodies` has pattern, leaf, body and the number of texts; `places` has the texts of each pattern.
    """
    rest = F.slice(F.split(F.col("body").cast("string"), " "), depth + 1, 1 << 30)
    with passing_tables(places.sparkSession) as save:
        # Of one or two tokens all must be equal, which is the same pattern.
        bodies = save(bodies.select("pattern", "leaf", "texts", rest.alias("rest")).where("size(rest) > 2"), "bodies")
        pair = "transform(rest, (token, at) -> xxhash64(leaf, at, token, rest[(at + 1) % size(rest)]))"
        paired = bodies.select("pattern", "texts", F.explode(F.expr(pair)).alias("group"))
        groups = paired.groupBy("group").agg(F.sum("texts").alias("texts"), F.count("*").alias("total"))
        groups = save(groups.where((F.col("texts") >= min_texts) & (F.col("total") > 1)), "groups")
        # Only hashes are sorted out; the tokens of a pattern follow it into its groups.
        entries = save(paired.select("pattern", "group").join(sent(groups), "group"), "entries")
        largest = F.slice(F.sort_array(F.collect_list(F.struct("texts", "group")), asc=False), 1, GROUPS)
        tokens = bodies.select("pattern", "texts", "rest")
        first = entries.groupBy("pattern").agg(largest.alias("largest")).select("pattern", F.explode("largest.group").alias("group"))
        first = save(first.join(tokens, "pattern"), "members")
        similar = save(_fitting_patterns(first, places, min_texts, min_share, save), "fitting")

        entered = first.groupBy("group").agg(F.count("*").alias("entered"))
        partly = groups.join(entered, "group", "left").where("entered is null or entered < total").select("group")
        untried = entries.join(sent(similar), "pattern", "left_anti").select("group").distinct().join(partly, "group")
        whole = entries.join(sent(save(untried, "untried")), "group").select("group", "pattern")
        marks = [F.bit_xor(F.xxhash64(F.lit(salt), "pattern")).alias(f"mark{salt}") for salt in (1, 2)]
        once = whole.groupBy("group").agg(*marks).groupBy("mark1", "mark2").agg(F.min("group").alias("group")).select("group")
        rest_members = save(whole.join(sent(save(once, "once")), "group").join(tokens, "pattern"), "members")
        others = _fitting_patterns(rest_members, places, min_texts, min_share, save)
        return save_table(similar.unionByName(others).distinct(), "similar")


def _fitting_patterns(members: DataFrame, places: DataFrame, min_texts: int, min_share: float, save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The patterns that fit the template of one of their groups, if those that fit it occur in enough texts.

    `members` has group, pattern, number of texts and tokens.
    """
    values = members.select("group", F.posexplode("rest").alias("at", "token"))
    sizes = members.groupBy("group").agg(F.count("*").alias("total"))
    common = values.groupBy("group", "at", "token").agg(F.count("*").alias("n")).join(sent(save(sizes, "sizes")), "group").where("2 * n > total")
    templates = save(common.groupBy("group").agg(F.map_from_entries(F.collect_list(F.struct("at", "token"))).alias("constants")), "templates")
    equal = F.size(F.filter(F.transform("rest", lambda token, at: token == F.coalesce(F.try_element_at("constants", at), F.lit(""))), lambda same: same))
    fits = members.join(templates, "group").where(equal >= min_share * F.size("rest"))
    fitted = save(fits.select("group", "pattern", "texts"), "fitted")

    often = fitted.groupBy("group").agg(F.max("texts").alias("most"), F.sum("texts").alias("all")).where(F.col("all") >= min_texts)
    often = save(often, "often")
    counted = fitted.join(often.where(F.col("most") < min_texts), "group").join(places, "pattern").select("group", "k1", "k2").distinct()
    counted = counted.groupBy("group").agg(F.count("*").alias("n")).where(F.col("n") >= min_texts).select("group")
    recurring = save(often.where(F.col("most") >= min_texts).select("group").unionByName(counted), "recurring")
    return fitted.join(sent(recurring), "group", "left_semi").select("pattern").distinct()


def _shared_long_patterns(lines: DataFrame, patterns: DataFrame, min_texts: int) -> DataFrame:
    """Patterns of long lines in fewer than `min_texts` texts, two of which differ around the line."""
    few = save_table(patterns.where((F.col("texts") > 1) & (F.col("texts") < min_texts)).select("pattern"), "few")
    around = lines.where("around is not null").join(sent(few), "pattern").groupBy("pattern", "k1", "k2").agg(F.min("around").alias("around"))
    sides = around.groupBy("pattern").agg(F.collect_list(F.array_distinct(F.split(F.col("around").cast("string"), " "))).alias("sides"))
    differ = "exists(sides, a -> exists(sides, b -> 2 * size(array_intersect(a, b)) < least(size(a), size(b))))"
    return sides.where(differ).select("pattern")


def drop_template_lines(
    docs: DataFrame, text_col: str = "text", depth: int = DEPTH, min_texts: int = MIN_TEXTS, min_share: float = MIN_SHARE
) -> DataFrame:
    """Remove from every text the lines whose template occurs in at least `min_texts` different texts.

    Of long lines that differ in numbers only, two texts are enough if they differ
    around the line.  Equal texts count once, so copies alone make no template.  Adds n_lines and
    n_dropped and replaces the text; columns of these names are replaced, all
    others stay.  Blank lines stay.  A null text stays null and has no lines.
    """
    docs = docs.drop("n_lines", "n_dropped")
    key = ["k1", "k2"]
    lines = save_table(_lines(docs, text_col, depth, with_body=False), "lines")
    places = lines.select("pattern", "leaf", *key).distinct()
    patterns = save_table(places.groupBy("pattern", "leaf").agg(F.count("*").alias("texts")), "patterns")
    leaves = patterns.groupBy("leaf").agg(F.sum("texts").alias("n"), F.count("*").alias("patterns"))
    leaves = save_table(leaves.where((F.col("n") >= min_texts) & (F.col("patterns") > 1)).select("leaf"), "leaves")
    bodies = _lines(docs, text_col, depth, with_body=True).select("pattern", "leaf", "body").join(sent(leaves), "leaf", "left_semi")
    bodies = bodies.groupBy("pattern", "leaf").agg(F.first("body").alias("body")).join(patterns.select("pattern", "texts"), "pattern")
    similar = _similar_patterns(bodies, places.select("pattern", *key), depth, min_texts, min_share)
    gone = patterns.where(F.col("texts") >= min_texts).select("pattern").unionByName(similar)
    gone = gone.unionByName(_shared_long_patterns(lines, patterns, min_texts)).distinct()
    gone = save_table(gone, "gone")
    dropped = save_table(lines.join(sent(gone), "pattern").groupBy(*key).agg(F.collect_set("line").alias("dropped")), "dropped")

    # The rows' own columns travel as one, so that none can clash with those of the join.
    marked = docs.select(F.struct(*docs.columns).alias("own"), *_keys(F.col(text_col))).join(sent(dropped), key, "left")
    text, whole = F.col("own")[text_col], F.col("dropped").isNull()
    rest = F.array_join(F.filter(F.split(text, "\n"), lambda _, at: ~F.array_contains("dropped", at)), "\n")
    n_lines = F.coalesce(F.size(F.filter(F.split(text, "\n"), lambda line: F.trim(line) != "")), F.lit(0))
    return marked.select(
        *((F.when(whole, text).otherwise(rest) if name == text_col else F.col("own")[name]).alias(name) for name in docs.columns),
        F.when(text.isNull(), 0).otherwise(n_lines).alias("n_lines"),
        F.when(whole, 0).otherwise(F.size("dropped")).alias("n_dropped"),
    )
