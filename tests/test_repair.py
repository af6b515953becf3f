"""Refused logs that can be mended, and those that can't."""

from __future__ import annotations

import datetime as dt
import os

from burstwatch import jobs
from burstwatch.operators import codec
from burstwatch.sources.tables import read_table
from tests.helpers import bag

# Made up for the test.
PAYLOADS = [
    '{"id":"1","level":"INFO","host":"x","service":"a","message":"m","timestamp":[2026,3,2,1,5]}',
    '{"id":"2","level":" error\\n","host":{"level":"INFO"}}',
    '{"level":"Warn\\t","timestamp":"2026-03-02T01:05","id":null}',
    '{"level":2,"host":1}',
    '{"host":1}',
    '{"level":"DEBUG"}',
    '{"level":"\\u0131nfo"}',
    '{"level":"info","timestamp":"never"}',
    '{"level":"info"',
    "[]",
    '{"level":"info","level":"warn","id":"9","id":"10"}',
    '{"level":["info"]}',
]


def test_a_second_run_adds_nothing_and_no_log_is_routed_twice(spark, sf001, scratch):
    name = os.path.basename(scratch)
    first = jobs.quarantine_repair_job(spark, sf001, run=name).collect()
    second = jobs.quarantine_repair_job(spark, sf001, run=name)
    assert first and bag(first) == bag(second.collect())
    decoded = codec.decode_logs(read_table(spark, sf001, "raw_log_records"))
    assert second.join(decoded.rows, "seq").count() == 0
    kept = spark.read.parquet(f"{jobs.run_folder(spark, 'quarantine_repair_job', name)}/quarantine")
    assert kept.join(second, "seq").count() == 0 < kept.count() <= decoded.quarantine.count() - second.count()
