"""Running values in arrival order that stay bounded under skew.

A running count or maximum over a group in `seq` order would put a whole
group, possibly a third of all rows, into one window-function task.
Instead each group is cut into slices of consecutive `seq` values: the
window function runs inside (group, slice), a small per-slice table of
totals gets its own prefix over the slices of a group, and a join adds
that prefix back.  No task holds more than one slice of a group, and the
per-slice table has one row per (group, slice).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burstwatch import settings


def _sliced(df: DataFrame, order: str, slice_rows: int) -> DataFrame:
    return df.withColumn("_slice", F.floor(F.col(order) / F.lit(int(slice_rows))))


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: str = "seq",
    name: str = "running_count",
    slice_rows: int = settings.DEFAULT_SLICE_ROWS,
    start: DataFrame | None = None,
) -> DataFrame:
    """Add `name`: rows of the same `keys` at or before this one in `order` (unique).

    `start` holds `keys` and `start`, counts to go on from; it only meets the
    per-slice table, so no row is shuffled for it.
    """
    keys = list(keys)
    d = _sliced(df, order, slice_rows)
    local = F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(order))
    d = d.withColumn("_local", local)
    per_slice = d.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    per_slice = per_slice.select(*keys, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    if start is not None:
        total = F.col("_before") + F.coalesce(F.col("start"), F.lit(0))
        per_slice = per_slice.join(start, keys, "left").select(*keys, "_slice", total.alias("_before"))
    return (
        d.join(per_slice, keys + ["_slice"], "left")
        .withColumn(name, (F.col("_local") + F.col("_before")).cast("bigint"))
        .drop("_slice", "_local", "_before")
    )


def prior_max(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    order: str = "seq",
    name: str = "prior_max",
    slice_rows: int = settings.DEFAULT_SLICE_ROWS,
    start: DataFrame | None = None,
) -> DataFrame:
    """Add `name`: the largest `value` among rows of the same `keys` strictly before this one.

    `start` holds `keys` and `start`, the largest values of an earlier run.
    """
    keys = list(keys)
    d = _sliced(df, order, slice_rows)
    inside = Window.partitionBy(*keys, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local", F.max(value).over(inside))
    per_slice = d.groupBy(*keys, "_slice").agg(F.max(value).alias("_m"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    per_slice = per_slice.select(*keys, "_slice", F.max("_m").over(before).alias("_before"))
    if start is not None:
        largest = F.greatest("_before", "start")
        per_slice = per_slice.join(start, keys, "left").select(*keys, "_slice", largest.alias("_before"))
    return (
        d.join(per_slice, keys + ["_slice"], "left")
        .withColumn(name, F.greatest(F.col("_local"), F.col("_before")))
        .drop("_slice", "_local", "_before")
    )
