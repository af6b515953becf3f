"""Logs of producers with wrong or shifted clocks on one timeline, and what errors say of other services."""

from __future__ import annotations

import datetime as dt

from burstwatch import settings
from burstwatch.operators import timeline

NOON = dt.datetime(2026, 3, 2, 12)


def clocked(spark, shifts):
    """One log per (service, minutes between its two clocks); None is a log without producer time."""
    rows = [
        (k, 0, k, NOON.replace(tzinfo=dt.timezone.utc), "k", "id", "INFO", service, "m", None if shift is None else NOON + dt.timedelta(minutes=shift))
        for k, (service, shift) in enumerate(shifts)
    ]
    return {row.seq: row for row in timeline.utc_timeline(spark.createDataFrame(rows, settings.TYPED_LOG)).collect()}


def test_the_median_decides_the_zone(spark):
    found = clocked(spark, [("a", 61), ("a", 59), ("a", -400), ("b", -7.5), ("b", 500), ("c", None), (None, 60), ("", 345), ("", None)])
    assert [found[k].zoneMinutes for k in range(9)] == [60, 60, 60, 0, 0, None, None, 345, 345]
    assert [found[k].created_ts is None for k in range(9)] == [False] * 5 + [True, True, False, True]


def test_summer_time_of_the_session_changes_nothing(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:  # 02:30 doesn't exist on this day in Berlin
        when = dt.datetime(2026, 3, 29, 2, 30)
        row = (1, 0, 1, when.replace(tzinfo=dt.timezone.utc), "k", "id", "INFO", "a", "m", when)
        out = timeline.utc_timeline(spark.createDataFrame([row], settings.TYPED_LOG)).selectExpr("zoneMinutes", "created_ts = record_ts as same")
        assert tuple(out.first()) == (0, True)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
