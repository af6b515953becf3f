"""Stamping of requested log lines into logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def log_stamp(requests: DataFrame, id_col: Column | None = None, time_col: Column | None = None) -> DataFrame:
    """Give each (level, service, message) line a new id and the current time.

    The id defaults to a random UUID per row, distinct also for repeated
    inputs; the time to `localtimestamp()`, one value per query.  Nothing is
    validated or dropped.
    """
    ident = id_col if id_col is not None else F.expr("uuid()")
    clock = time_col if time_col is not None else F.localtimestamp()
    return requests.select(
        "request_id",
        ident.alias("id"),
        "level",
        "service",
        "message",
        clock.cast("timestamp_ntz").alias("timestamp"),
    )
