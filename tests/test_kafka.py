"""Kafka column mapping: source envelope, sink columns, and record time across a hop.

The Kafka connector is not needed: the tests build DataFrames shaped like
the Kafka source's output and check the mapping.
"""

from __future__ import annotations

import datetime as dt
from burstwatch.sources.kafka import kafka_records
from tests.helpers import norm

KAFKA_SOURCE = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int, headers array<struct<key:string,value:binary>>"
)


def test_source_columns_map_to_the_envelope(spark):
    when = dt.datetime(2026, 3, 2, 0, 0, 5, tzinfo=dt.timezone.utc)
    rows = [(b"k1", b"{}", "raw-logs", 2, 7, when, 0, None), (None, None, "raw-logs", 2, 8, when, 0, [])]
    out = kafka_records(spark.createDataFrame(rows, KAFKA_SOURCE))
    assert out.columns == ["seq", "topic_partition", "partition_offset", "record_ts", "record_key", "payload"]
    got = [(r.seq, r.topic_partition, r.partition_offset, norm(r.record_ts), r.record_key, r.payload) for r in out.collect()]
    assert got == [(7, 2, 7, "2026-03-02T00:00:05", "k1", b"{}"), (8, 2, 8, "2026-03-02T00:00:05", None, None)]
