"""Small helpers for building test rows and comparing results."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from burstwatch import settings

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC broker time from `YYYY-MM-DD HH:MM:SS[.ffffff]`."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def logs_df(spark, rows):
    """Typed logs from tuples (seq, partition, record_ts text, level, service), other fields filled in."""
    full = []
    for i, (seq, part, when, level, service) in enumerate(rows):
        full.append((seq, part, seq, ts(when), f"id-{seq}", f"id-{seq}", level, service, f"msg {seq}", dt.datetime(2026, 3, 2, 0, 0)))
    return spark.createDataFrame(full, settings.TYPED_LOG)


def wire_df(spark, payloads, partition=0):
    """Wire records with one payload each, in arrival order, one second apart."""
    base = ts("2026-03-02 00:00:00")
    rows = []
    for i, p in enumerate(payloads):
        data = p.encode("utf-8") if isinstance(p, str) else p
        rows.append((i, partition, i, base + dt.timedelta(seconds=i), f"k{i}", data))
    return spark.createDataFrame(rows, settings.WIRE_RECORD)


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(UTC).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def bag(rows) -> Counter:
    """Order-insensitive multiset of rows with comparable values."""
    return Counter(tuple(norm(x) for x in r) for r in rows)
