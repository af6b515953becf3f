"""Exact copies of texts, found by naming their blocks with integers.

Every text is cut into blocks of a fixed number of bytes.  The distinct blocks
are sorted and numbered; then adjacent numbers of a text are paired, the
distinct pairs are sorted and numbered again, and so on until one number is
left for each text.  Two texts have the same last number (at the same depth)
exactly when they are equal, since names are given to contents, not to hashes.
Hashes only carry the names back to the texts, after a check that no two
blocks share one.

Only DataFrame functions are used, and every number a later step relies on is
read from a written table, so a lost executor can't change it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstwatch.workspace import save_table

BLOCK_BYTES = 4096
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _LOWER)
    )


def find_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_cols: tuple[str, ...] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per input row: the group of equal texts it is in and whether it stays.

    Texts are equal when they are identical after lower-casing A to Z.  Of each
    group the row with the largest id stays; among rows that repeat that id,
    one of them.  A null id is smaller than any other, and a null text counts
    as empty, so all empty texts are one group.  No input rows give no rows.

    Returns `id_col`, `keep_cols`, keep_id, group_size, kept and text_sha256.
    """
    body = lower_ascii(F.col(text_col)).cast("binary")
    source = docs.select(F.col(id_col).alias("id"), F.struct(F.lit(0).alias("_"), *keep_cols).alias("carried"), body.alias("body"))
    cut = F.expr(
        f"transform(sequence(0, int((greatest(octet_length(body), 1) - 1) div {block_bytes})),"
        f" i -> substring(body, i * {block_bytes} + 1, {block_bytes}))"
    )
    rows = save_table(
        source.select(
            F.monotonically_increasing_id().alias("row"), "id", "carried", F.sha2("body", 256).alias("text_sha256"),
            F.transform(cut, _address).alias("blocks"),
        ),
        "copies-rows",
    )
    blocks = source.select(F.explode(cut).alias("block"))
    names = _numbered(blocks.select(_address(F.col("block")).alias("address"), "block"), "block").select("address", "name")
    names = save_table(names, "copies-names")
    if names.groupBy("address").count().where("count > 1").limit(1).count():
        raise RuntimeError("two different blocks share a 128-bit address; choose another block size")

    level = 0
    current = _renamed(rows.select("row", F.posexplode("blocks").alias("at", "address")), names, "address", level)
    done = current.where(F.size("names") == 1)
    rest = current.where(F.size("names") > 1)
    while rest.limit(1).count():
        level += 1
        pairs = rest.select("row", F.posexplode(F.expr(
            "transform(sequence(0, int((size(names) - 1) div 2)),"
            " i -> struct(names[2 * i] as left, coalesce(get(names, 2 * i + 1), -1L) as right))"
        )).alias("at", "pair"))
        names = save_table(_numbered(pairs.select("pair"), "pair"), "copies-names")
        current = _renamed(pairs, names, "pair", level)
        done = done.unionByName(current.where(F.size("names") == 1))
        rest = current.where(F.size("names") > 1)

    known = save_table(
        rows.drop("blocks").join(done.select("row", "level", F.col("names")[0].alias("name")), "row"), "copies-known"
    )
    groups = save_table(
        known.groupBy("level", "name").agg(F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("group_size")),
        "copies-groups",
    )
    return known.join(groups, ["level", "name"]).select(
        F.col("id").alias(id_col), *(F.col("carried")[name].alias(name) for name in keep_cols),
        F.col("keep.id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256",
    )


def _address(block: Column) -> Column:
    return F.struct(F.xxhash64(block).alias("a"), F.xxhash64(F.lit(7), block).alias("b"))


def _numbered(items: DataFrame, order: str) -> DataFrame:
    """The distinct items, sorted within each partition and given one integer each."""
    return items.distinct().sortWithinPartitions(order).withColumn("name", F.monotonically_increasing_id())


def _renamed(parts: DataFrame, names: DataFrame, key: str, level: int) -> DataFrame:
    """The names of each row's parts, in order."""
    found = parts.join(names, key).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("at", "name"))).alias("found"))
    return save_table(found.select("row", F.col("found.name").alias("names"), F.lit(level).alias("level")), "copies-level")
