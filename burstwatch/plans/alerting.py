"""The alert stage replayed exactly, in one batch or one micro-batch at a time.

Rows with a service are assigned to tumbling windows of record time.
Zero-grace lateness drops a row whose window ended at or before the clock
of its domain (a topic partition by default, or partition and service).
Kept rows of each (service, window) in arrival order give running counts
1, 2, ...; with `emit="each"` every count at or above the threshold is an
alert, with `emit="final"` each breached window gives its last count.

The saved state of a resumable run is small: one clock per domain and one
count per open window.  A micro-batch starts from the state its
predecessor saved.  If every domain's rows arrive in `seq` order over the
batches, their alerts are those of one run over all of the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstwatch import settings
from burstwatch.operators.alerts import alert_project
from burstwatch.operators.lateness import PARTITION_CLOCK, drop_late, late_rows, with_clock
from burstwatch.operators.running import running_count
from burstwatch.operators.windows import countable, with_window

WINDOW_KEY = ["service", "window_start"]


class AlertState(NamedTuple):
    """Saved clocks (domain columns, `clock`, `last_seq`) and open counts (service, window_start, window_end, errorCount)."""

    clock: DataFrame | None
    counts: DataFrame | None


def clocked_rows(
    logs: DataFrame,
    window_seconds: int = settings.DEFAULT_WINDOW_SECONDS,
    clock_by: Sequence[str] = PARTITION_CLOCK,
    saved: AlertState | None = None,
    slice_rows: int = settings.DEFAULT_SLICE_ROWS,
) -> DataFrame:
    """Rows with a service, their window and the clock of their domain."""
    rows = with_window(countable(logs).select("seq", *[c for c in clock_by if c != "service"], "service", "record_ts"), window_seconds)
    return with_clock(rows, clock_by, saved.clock if saved is not None else None, slice_rows)


def kept_rows(logs: DataFrame, window_seconds=settings.DEFAULT_WINDOW_SECONDS, clock_by=PARTITION_CLOCK, saved=None, slice_rows=settings.DEFAULT_SLICE_ROWS) -> DataFrame:
    """Rows that zero-grace lateness keeps."""
    return drop_late(clocked_rows(logs, window_seconds, clock_by, saved, slice_rows))


def dropped_rows(logs: DataFrame, window_seconds=settings.DEFAULT_WINDOW_SECONDS, clock_by=PARTITION_CLOCK, saved=None, slice_rows=settings.DEFAULT_SLICE_ROWS) -> DataFrame:
    """Rows that zero-grace lateness drops, with their `clock`."""
    return late_rows(clocked_rows(logs, window_seconds, clock_by, saved, slice_rows))


def _with_saved_counts(df: DataFrame, saved: AlertState | None) -> DataFrame:
    if saved is None:
        return df
    prior = saved.counts.select(*WINDOW_KEY, F.col("errorCount").alias("_prior"))
    return df.join(prior, WINDOW_KEY, "left").withColumn(
        "errorCount", F.col("errorCount") + F.coalesce(F.col("_prior"), F.lit(0))
    ).drop("_prior")


def alerts_of_clocked(
    rows: DataFrame,
    threshold: int = settings.DEFAULT_THRESHOLD,
    window_seconds: int = settings.DEFAULT_WINDOW_SECONDS,
    emit: str = "each",
    saved: AlertState | None = None,
    triggered_at=None,
    slice_rows: int = settings.DEFAULT_SLICE_ROWS,
) -> DataFrame:
    """Alerts of rows that already carry their window and clock (see `clocked_rows`).

    With `emit="each"` an alert has the `seq` of the row that raised its count.
    """
    kept = drop_late(rows)
    if emit == "each":
        start = saved.counts.select(*WINDOW_KEY, F.col("errorCount").alias("start")) if saved is not None else None
        counts = running_count(kept, WINDOW_KEY, "seq", "errorCount", slice_rows, start)
        counts, saved = counts.select("seq", "service", "window_start", "window_end", "errorCount"), None
    elif emit == "final":
        counts = kept.groupBy("service", "window_start", "window_end").agg(F.count(F.lit(1)).alias("errorCount"))
    else:
        raise ValueError(f"emit must be 'each' or 'final', not {emit!r}")
    counts = _with_saved_counts(counts, saved)
    breaches = counts.where(F.col("errorCount") >= F.lit(int(threshold)))
    return alert_project(breaches, threshold, window_seconds, triggered_at)


def replay_alerts(
    logs: DataFrame,
    threshold: int = settings.DEFAULT_THRESHOLD,
    window_seconds: int = settings.DEFAULT_WINDOW_SECONDS,
    clock_by: Sequence[str] = PARTITION_CLOCK,
    emit: str = "each",
    saved: AlertState | None = None,
    triggered_at=None,
    slice_rows: int = settings.DEFAULT_SLICE_ROWS,
) -> DataFrame:
    """Alerts of the stage over `logs` (every row with a service counts).

    Callers choose the counted rows: the error branch of typed logs, or the
    whole error topic, whose records the stage does not re-check.
    """
    rows = clocked_rows(logs, window_seconds, clock_by, saved, slice_rows)
    return alerts_of_clocked(rows, threshold, window_seconds, emit, saved, triggered_at, slice_rows)


def advanced_clock(rows: DataFrame, clock: DataFrame | None, clock_by: Sequence[str] = PARTITION_CLOCK) -> DataFrame:
    """The clocks and the last `seq` of all domains after `rows`."""
    new = rows.groupBy(*clock_by).agg(F.max("record_ts").alias("clock"), F.max("seq").alias("last_seq"))
    if clock is None:
        return new
    return new.unionByName(clock).groupBy(*clock_by).agg(F.max("clock").alias("clock"), F.max("last_seq").alias("last_seq"))


def changed_counts(rows: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """The counts of the windows that `rows` add to, on top of the saved `counts`."""
    new = drop_late(rows).groupBy("service", "window_start", "window_end").agg(F.count(F.lit(1)).alias("errorCount"))
    return _with_saved_counts(new, None if counts is None else AlertState(None, counts))


def state_of_clocked(
    rows: DataFrame,
    saved: AlertState | None,
    clock_by: Sequence[str] = PARTITION_CLOCK,
    n_domains: int | None = None,
) -> AlertState:
    """State after rows that carry their window and clock: clocks advanced, kept counts added.

    Every window's count is kept, since a domain that is seen for the first
    time may still bring rows for old windows.  With `n_domains`, the number of
    all domains there are, windows that each of them has closed are left out.
    """
    clock = advanced_clock(rows, None if saved is None else saved.clock, clock_by)
    counts = changed_counts(rows)
    if saved is not None:
        counts = counts.unionByName(saved.counts).groupBy("service", "window_start", "window_end").agg(
            F.sum("errorCount").cast("bigint").alias("errorCount")
        )
    if n_domains is not None:
        low = clock.agg(F.min("clock").alias("_low"), F.count(F.lit(1)).alias("_seen"))
        low = low.select(F.when(F.col("_seen") >= n_domains, F.col("_low")).otherwise(F.lit("0001-01-01").cast("timestamp")).alias("_low"))
        counts = counts.join(F.broadcast(low), F.col("window_end") > F.col("_low"), "left_semi")
    return AlertState(clock, counts)


def out_of_order(rows: DataFrame, saved: AlertState, clock_by: Sequence[str] = PARTITION_CLOCK) -> DataFrame:
    """Domains whose rows start at or before the last `seq` of an earlier batch."""
    first = rows.groupBy(*clock_by).agg(F.min("seq").alias("first_seq"))
    return first.join(saved.clock.select(*clock_by, "last_seq"), list(clock_by)).where("first_seq <= last_seq")


def next_state(
    logs: DataFrame,
    saved: AlertState | None,
    window_seconds: int = settings.DEFAULT_WINDOW_SECONDS,
    clock_by: Sequence[str] = PARTITION_CLOCK,
    slice_rows: int = settings.DEFAULT_SLICE_ROWS,
) -> AlertState:
    """State after `logs`, starting from `saved` (see `state_of_clocked`)."""
    return state_of_clocked(clocked_rows(logs, window_seconds, clock_by, saved, slice_rows), saved, clock_by)
