"""One UTC timeline for logs whose producers stamp their own local clocks.

The broker time of a record is UTC, the producer's time has no zone.  Zones are
multiples of 15 minutes, so the usual distance between the two clocks gives the
zone, even if single logs were delivered hours late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MINUTE = 60_000_000
_QUARTER = 15 * _MINUTE


def local_micros(time: Column) -> Column:
    """Microseconds from 1970 to a time without zone, whatever the session's zone is."""
    seconds = F.unix_date(time.cast("date")).cast("bigint") * 86400 + F.hour(time) * 3600 + F.minute(time) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("bigint")


def utc_timeline(logs: DataFrame) -> DataFrame:
    """Every log with its producer's zone and the UTC time at which it was created.

    Logs of one service and UTC date share a zone: the multiple of 15 minutes
    nearest to the median distance of their clocks.  Rounding keeps the order of
    distances, so they are rounded first and the median needs only the counts of
    a few zones, however busy the service is.  A log without a service, or whose
    service has no producer time on that date, has no zone.
    """
    rows = logs.select(
        "seq", "service", "record_ts", F.floor(F.unix_seconds("record_ts") / 86400).alias("day"), local_micros(F.col("event_time")).alias("local")
    )
    shift = F.col("local") - F.unix_micros("record_ts") + _QUARTER // 2
    nearest = ((shift - F.pmod(shift, F.lit(_QUARTER))) / _MINUTE).cast("int")
    zones = (
        rows.where("service is not null and local is not null")
        .select("service", "day", nearest.alias("zone"))
        .groupBy("service", "day")
        .agg(F.expr("percentile_disc(0.5) within group (order by zone)").cast("int").alias("zoneMinutes"))
    )
    created = F.timestamp_micros(F.col("local") - F.col("zoneMinutes").cast("bigint") * _MINUTE)
    return rows.join(zones, ["service", "day"], "left").select("seq", "service", "record_ts", "zoneMinutes", created.alias("created_ts"))
