"""Tumbling event-time windows and error counts per service.

Windows are `[k*size, (k+1)*size)` of UTC epoch time, taken from the
record (broker) time, never from the producer's clock in the payload.
Counting aggregates partially before the shuffle, so a hot service sends
one partial count per map task and window rather than all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstwatch import settings


def with_window(df: DataFrame, window_seconds: int = settings.DEFAULT_WINDOW_SECONDS, time_col: str = "record_ts") -> DataFrame:
    """Add `window_start` and `window_end` of the tumbling window holding `time_col`."""
    w = F.window(F.col(time_col), settings.window_interval(window_seconds))
    return df.withColumn("window_start", w.start).withColumn("window_end", w.end)


def tumbling_window(logs: DataFrame, window_seconds: int = settings.DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Every record with its one window: seq, record_ts, window_start, window_end."""
    return with_window(logs.select("seq", "record_ts"), window_seconds)


def counted_errors(logs: DataFrame) -> DataFrame:
    """Rows the alert stage counts: level exactly ERROR and a non-null service."""
    return logs.where((F.col("level") == F.lit("ERROR")) & F.col("service").isNotNull())


def countable(logs: DataFrame) -> DataFrame:
    """Rows with a service; grouping by service never makes a NULL group."""
    return logs.where(F.col("service").isNotNull())


def group_by_service(errors: DataFrame) -> DataFrame:
    """Error total per service field (the record key plays no part)."""
    return countable(errors).groupBy("service").agg(F.count(F.lit(1)).alias("errorCount"))


def window_counts(errors: DataFrame, window_seconds: int = settings.DEFAULT_WINDOW_SECONDS, time_col: str = "record_ts") -> DataFrame:
    """Count rows per service and window; repeated rows count each time."""
    w = F.window(F.col(time_col), settings.window_interval(window_seconds))
    return (
        countable(errors)
        .groupBy(F.col("service"), w.alias("w"))
        .agg(F.count(F.lit(1)).alias("errorCount"))
        .select("service", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "errorCount")
    )


def error_window_counts(logs: DataFrame, window_seconds: int = settings.DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Errors per service and tumbling window of record time; late rows count."""
    return window_counts(counted_errors(logs), window_seconds)


def threshold_filter(counts: DataFrame, threshold: int = settings.DEFAULT_THRESHOLD) -> DataFrame:
    """Window counts at or above the threshold (inclusive)."""
    return counts.where(F.col("errorCount") >= F.lit(int(threshold)))
