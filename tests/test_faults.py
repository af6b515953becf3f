"""Inputs that arrive split, late, damaged or not at all."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from burstwatch import jobs
from burstwatch.operators import codec
from burstwatch.sources.kafka import kafka_sink_columns
from burstwatch.sources.tables import read_table
from burstwatch.streaming import jobs as streams
from tests.helpers import bag, logs_df, wire_df

TABLES = ["app_logs", "raw_log_records", "error_log_records", "alert_records", "log_requests"]
STREAMED = ["log_source", "alert_source", "error_source", "log_routing_job", "alert_listener_job", "resumable_counts"]
ALERTED = ["error_alerting_job", "log_alert_topology", "log_alert_service"]
FIXED = ["service", "errorCount", "threshold"]


# Made up for the test: payloads that don't hold exactly one JSON value.
GOOD = json.dumps({"id": "1", "level": "INFO", "service": "a", "message": "m", "timestamp": None})
BAD = [GOOD + " trailing", GOOD + GOOD, "null x", GOOD + ',"end of payload"', GOOD + ',"end of payload"] trailing', '{"id":"1"},"x":1', "{'id':'1','id':'2'}", '{"id":"1","id":"2"', "{}]", ""]


def test_a_payload_is_exactly_one_json_value(spark):
    found = codec.decode_logs(wire_df(spark, [GOOD, "null", " {} ", *BAD]))
    assert sorted(row.seq for row in found.rows.collect()) == [0, 2]
    assert sorted(row.seq for row in found.quarantine.collect()) == list(range(3, 3 + len(BAD)))
    alerts = codec.decode_alerts(wire_df(spark, ['{"service":"a","errorCount":3}', "null", '{"service":"a"} x', "null x"]))
    assert [row.seq for row in alerts.rows.collect()] == [0]
    assert sorted(row.seq for row in alerts.quarantine.collect()) == [2, 3]


def test_of_a_repeated_key_the_last_value_counts(spark):
    # Made up for the test.
    payloads = [
        '{"id":"1","level":"INFO","level":2,"id":"2","timestamp":[2026,3,2,1,5],"message":"a","message":null}',
        '{"id":"1","id":"2","host":"x"}',
        '{"level":"INFO","level":"info"}',
        '{"timestamp":"never","timestamp":"2026-03-02T01:05"}',
        '{"id":"1","id":"2"} {}',
    ]
    found = codec.decode_logs(wire_df(spark, payloads))
    got = {row.seq: (row.id, row.level, row.message, row.timestamp) for row in found.rows.collect()}
    time = dt.datetime(2026, 3, 2, 1, 5)
    assert got == {0: ("2", "ERROR", None, time), 3: (None, None, None, time)}
    assert {row.seq: row.reason for row in found.quarantine.collect()} == {1: "unknown field", 2: "unknown level", 4: "malformed json"}
    alerts = codec.decode_alerts(wire_df(spark, ['{"service":"a","service":"b","errorCount":"x","errorCount":3,"other":1}']))
    assert [(row.service, row.errorCount, row.threshold) for row in alerts.rows.collect()] == [("b", 3, 0)]


def test_a_batch_from_before_an_earlier_one_is_an_error(spark, scratch):
    run = streams.alert_batch_writer(f"{scratch}/alerts", f"{scratch}/state")
    run(logs_df(spark, [(5, 0, "2026-03-02 00:05:00", "ERROR", "a")]), 0)
    with pytest.raises(ValueError, match="topic_partition 0.*seq 4 .*seq 5"):
        run(logs_df(spark, [(4, 0, "2026-03-02 00:00:10", "ERROR", "a")]), 1)


def test_a_partition_that_appears_late_goes_on_counting(spark, scratch):
    run = streams.alert_batch_writer(f"{scratch}/alerts", f"{scratch}/state")
    early = [(1, 0, "2026-03-02 00:00:10", "ERROR", "a"), (2, 0, "2026-03-02 00:00:20", "ERROR", "a"), (3, 0, "2026-03-02 00:05:00", "ERROR", "b")]
    run(logs_df(spark, early), 0)
    run(logs_df(spark, [(4, 1, "2026-03-02 00:00:30", "ERROR", "a"), (5, 1, "2026-03-02 00:00:40", "ERROR", "a")]), 1)
    assert sorted(row.errorCount for row in streams.read_alerts(spark, f"{scratch}/alerts").collect()) == [3, 4]


@pytest.fixture(scope="module")
def split_tables(spark, sf0001, tmp_path_factory):
    """The smallest tables, each as a folder of three part files."""
    folder = str(tmp_path_factory.mktemp("split"))
    for name in TABLES:
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", STREAMED + ALERTED)
def test_a_folder_of_part_files_gives_the_rows_of_one_file(spark, sf0001, split_tables, job):
    results = [getattr(jobs, job)(spark, folder) for folder in (sf0001, split_tables)]
    if job in ALERTED:  # these carry the time of the run
        results = [found.select(*FIXED) for found in results]
    whole, split = (bag(found.collect()) for found in results)
    assert split == whole and (whole or job in ALERTED)


@pytest.fixture(scope="module")
def empty_tables(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        read_table(spark, sf0001, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [*STREAMED, *ALERTED, "severity_sinks", "alert_sink", "alert_notify", "log_publish", "alert_pipeline", "decode_logs"])
def test_no_input_gives_no_rows(spark, empty_tables, job):
    assert getattr(jobs, job)(spark, empty_tables).count() == 0


def test_a_named_run_goes_on_where_it_stopped(spark, sf0001, scratch):
    records = read_table(spark, sf0001, "error_log_records")
    middle = records.agg(F.expr("percentile(seq, 0.5)")).first()[0]
    path = f"{scratch}/error_log_records.parquet"
    records.where(F.col("seq") <= middle).coalesce(1).write.parquet(path)
    name = os.path.basename(scratch)
    first = jobs.error_alerting_job(spark, scratch, run=name).select(*FIXED).count()
    records.where(F.col("seq") > middle).coalesce(1).write.mode("append").parquet(path)
    resumed = jobs.error_alerting_job(spark, scratch, run=name).select(*FIXED)
    whole = jobs.error_alerting_job(spark, sf0001).select(*FIXED)
    assert bag(resumed.collect()) == bag(whole.collect())
    assert resumed.count() >= first


def test_sink_columns_keep_quarantined_bytes_and_take_alerts(spark):
    routed = spark.createDataFrame([("k", None, bytearray(b"{bad"), "quarantine")], "record_key string, payload string, raw_payload binary, topic string")
    row = kafka_sink_columns(routed).first()
    assert bytes(row.value) == b"{bad" and row.headers == []
