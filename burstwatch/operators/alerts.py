"""Alerts built from breached window counts, and their text lines.

An alert carries the service, the count so far, the threshold, the window
length as a label (`"60s"`) and the wall-clock time it was made.  Typed
alerts also keep `window_start` and `window_end`; the wire form and the
rekeyed stream carry only the service as key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstwatch import settings
from burstwatch.functions.wire import iso_local_text


def alert_project(
    breaches: DataFrame,
    threshold: int = settings.DEFAULT_THRESHOLD,
    window_seconds: int = settings.DEFAULT_WINDOW_SECONDS,
    triggered_at: Column | None = None,
) -> DataFrame:
    """One alert per breached row: settings as literals, `triggeredAt` the local clock.

    `triggered_at` defaults to `localtimestamp()`, one value per query.  A `seq`
    of the record that raised the count is kept.
    """
    clock = triggered_at if triggered_at is not None else F.localtimestamp()
    extra = [c for c in ("window_start", "window_end") if c in breaches.columns]
    return breaches.select(
        "service",
        *extra,
        F.col("errorCount").cast("bigint").alias("errorCount"),
        F.lit(int(threshold)).alias("threshold"),
        F.lit(settings.window_label(window_seconds)).alias("windowSizeSeconds"),
        clock.cast("timestamp_ntz").alias("triggeredAt"),
        *(c for c in ("seq",) if c in breaches.columns),
    )


def alert_rekey(alerts: DataFrame) -> DataFrame:
    """Key alerts by service alone; the window leaves the key and nothing merges."""
    return alerts.select(
        F.col("service").alias("record_key"),
        "service",
        "errorCount",
        "threshold",
        "windowSizeSeconds",
        "triggeredAt",
    )


def breach_audit(
    breaches: DataFrame,
    threshold: int = settings.DEFAULT_THRESHOLD,
    window_seconds: int = settings.DEFAULT_WINDOW_SECONDS,
) -> DataFrame:
    """One warning line per breached (service, window)."""
    line = F.format_string(
        "ALERT: service '%s' exceeded %d errors in %s window (count: %d)",
        F.col("service"),
        F.lit(int(threshold)),
        F.lit(settings.window_label(window_seconds)),
        F.col("errorCount"),
    )
    return breaches.select("service", "window_start", "errorCount", line.alias("line"))


def _shown(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def notify_line() -> Column:
    """The listener's notification text of a typed alert; NULL fields print `null`.

    The window label already ends in `s` and the text adds another, so a
    `"60s"` label prints as `60ss`.
    """
    return F.concat(
        F.lit("ALERT RECEIVED — service: '"),
        _shown(F.col("service")),
        F.lit("' had "),
        _shown(F.col("errorCount")),
        F.lit(" errors in a "),
        _shown(F.col("windowSizeSeconds")),
        F.lit("s window (threshold: "),
        _shown(F.col("threshold")),
        F.lit("). Triggered at: "),
        _shown(iso_local_text(F.col("triggeredAt"))),
    )


def alert_notify(alerts: DataFrame) -> DataFrame:
    """Decoded alerts with their notification `line`."""
    return alerts.withColumn("line", notify_line())
