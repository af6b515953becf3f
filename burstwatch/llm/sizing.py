"""Broadcasts of tables whose size has been checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tables of up to this many rows and bytes of content are sent to every executor; larger ones are joined by a shuffle.
BROADCAST_ROWS, BROADCAST_BYTES = 1_000_000, 128 << 20


def sent(frame: DataFrame, content: Column | None = None) -> DataFrame:
    """The same table, marked for a broadcast if it is small enough.

    `content` sums the bytes of columns without a fixed width.
    """
    rows, size = frame.agg(F.count("*"), F.lit(0) if content is None else content).first()
    return F.broadcast(frame) if rows <= BROADCAST_ROWS and (size or 0) <= BROADCAST_BYTES else frame
