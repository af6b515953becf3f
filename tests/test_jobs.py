"""Jobs that write: destinations, quarantine tables, publishing and notification tables."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from burstwatch import jobs, settings
from burstwatch.operators import archive, codec
from burstwatch.sources.tables import read_table, read_topic_stream
from burstwatch.streaming import jobs as streams
from tests.helpers import bag

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


def _folder_of(df) -> str:
    """Root folder a job's result was read back from."""
    path = df.inputFiles()[0]
    return path.split("/topic=")[0] if "/topic=" in path else os.path.dirname(path)


def test_alert_sink_payloads(spark, sf001):
    out = jobs.alert_sink(spark, sf001)
    parsed = out.select("record_key", F.from_json("payload", "service string, errorCount bigint, threshold int, windowSizeSeconds string").alias("a"))
    assert parsed.where("a.service != record_key or a.errorCount < 3 or a.threshold != 3 or a.windowSizeSeconds != '60s'").count() == 0
    assert out.count() == jobs.alert_project(spark, sf001).count()


def test_publishing_quarantines_unknown_levels_and_keys_by_id(spark, sf001):
    logs = read_table(spark, sf001, "app_logs")
    out = jobs.log_publish(spark, sf001)
    sendable = logs.where(F.col("level").isNull() | F.col("level").isin(*settings.LEVELS))
    assert bag(out.select("seq", "record_key").collect()) == bag(sendable.select("seq", "id").collect())
    root = _folder_of(out).removeprefix("file:")
    quarantine = spark.read.parquet(os.path.join(os.path.dirname(root), "quarantine"))
    assert quarantine.count() == logs.count() - sendable.count()


def test_stamped_lines_get_distinct_uuids_and_one_time(spark, sf001):
    out = jobs.log_publishing_job(spark, sf001).cache()
    requests = read_table(spark, sf001, "log_requests")
    sendable = requests.where(F.col("level").isNull() | F.col("level").isin(*settings.LEVELS))
    assert out.count() == sendable.count()
    assert out.select("id").distinct().count() == out.count()
    assert all(UUID.match(r.id) for r in out.select("id").collect())
    assert out.where("record_key != id").count() == 0
    assert out.select("timestamp").distinct().count() == 1
    first = out.orderBy("request_id").first()
    assert f'"id":"{first.id}"' in first.payload
    stamped = jobs.log_stamp(spark, sf001)
    assert stamped.count() == requests.count()


def test_quarantine_tables_hold_exactly_the_bad_records(spark, sf001):
    bad_logs = jobs.log_decode_quarantine(spark, sf001)
    decoded = jobs.decode_logs(spark, sf001)
    raw = read_table(spark, sf001, "raw_log_records")
    null_events = codec.classify_log_records(raw).where("null_event").count()
    assert bad_logs.count() + decoded.count() + null_events == raw.count()
    assert bad_logs.where("reason is null").count() == 0
    bad_alerts = jobs.alert_decode_quarantine(spark, sf001)
    alerts = jobs.decode_alerts(spark, sf001)
    records = read_table(spark, sf001, "alert_records")
    empty = codec.classify_alert_records(records).where("empty").count()
    assert bad_alerts.count() + alerts.count() + empty == records.count()


def test_notification_lines_per_decoded_alert(spark, sf001):
    lines = jobs.alert_notify(spark, sf001)
    assert lines.count() == jobs.decode_alerts(spark, sf001).count()
    assert lines.where(~F.col("line").startswith("ALERT RECEIVED — service: '")).count() == 0
    listened = jobs.alert_listener_job(spark, sf001)
    assert bag(listened.collect()) == bag(lines.collect())


def test_the_archive_holds_each_delivery_once_over_several_loads(spark, sf0001, scratch):
    records = read_table(spark, sf0001, "raw_log_records")
    copies = ["topic_partition", "record_key", "record_ts", "payload"]
    first = codec.classify_log_records(records).where("reason is null and not null_event").groupBy(*copies).agg(F.min("seq").alias("seq"))
    want = sorted(row.seq for row in first.collect())
    places = f"{scratch}/archive", f"{scratch}/quarantine"
    middle = records.agg(F.expr("percentile(seq, 0.5)")).first()[0]
    for part in (records.where(F.col("seq") <= middle), records, records):
        archive.load_archive(part, *places)
    got = spark.read.parquet(places[0])
    assert sorted(row.seq for row in got.collect()) == want
    assert spark.read.parquet(places[1]).count() == codec.classify_log_records(records).where("reason is not null").count()
    assert bag(jobs.log_archive_job(spark, sf0001).select("seq", "message").collect()) == bag(got.select("seq", "message").collect())


def test_everything_the_application_sends(spark, sf0001, scratch):
    name = os.path.basename(scratch)
    sent = jobs.broker_log_alert_job(spark, sf0001, run=name)
    logs = jobs.log_routing_job(spark, sf0001).select("seq", "topic", "record_key", F.encode("payload", "UTF-8"), "record_ts")
    bad = jobs.log_decode_quarantine(spark, sf0001).select("seq", F.lit("quarantine"), "record_key", "payload", "record_ts")
    rows = sent.where("topic != 'alerts'")
    assert bag(rows.collect()) == bag(logs.union(bad).collect())
    alerts = sent.where("topic = 'alerts'").select("seq", "record_key", F.from_json(F.col("value").cast("string"), "errorCount long").errorCount)
    replayed = jobs.alert_pipeline(spark, sf0001).select("service", "errorCount")
    assert bag(alerts.drop("seq").collect()) == bag(replayed.collect())
    assert alerts.select("seq").distinct().count() == alerts.count()
    assert jobs.broker_log_alert_job(spark, sf0001, run=name).count() == sent.count()


def test_strict_mode_stops_and_a_chosen_sink_gets_the_records(spark, sf0001, scratch):
    with pytest.raises(StreamingQueryException, match="undecodable log record"):
        jobs.broker_log_alert_job(spark, sf0001, on_error="fail")
    records = read_topic_stream(spark, sf0001, settings.WIRE_RECORD, "raw_log_records")
    assert jobs.broker_log_alert_job(spark, "", records=records, sink=streams.parquet_sink(f"{scratch}/sent")) is None
    assert spark.read.parquet(f"{scratch}/sent").count() == jobs.broker_log_alert_job(spark, sf0001).count()


def test_named_counts_go_on_from_their_state(spark, sf0001, scratch):
    logs = read_table(spark, sf0001, "app_logs")
    middle = logs.agg(F.expr("percentile(seq, 0.5)")).first()[0]
    path, name = f"{scratch}/app_logs.parquet", os.path.basename(scratch)
    logs.where(F.col("seq") <= middle).coalesce(1).write.parquet(path)
    first = {tuple(row)[:2]: row.errorCount for row in jobs.resumable_counts(spark, scratch, run=name).collect()}
    updates = jobs.alerts_update_stream(spark, scratch, run=name).count()
    logs.where(F.col("seq") > middle).coalesce(1).write.mode("append").parquet(path)
    resumed = jobs.resumable_counts(spark, scratch, run=name)
    assert bag(resumed.collect()) == bag(jobs.error_window_counts(spark, sf0001).collect())
    assert 0 < sum(first.values()) < resumed.agg(F.sum("errorCount")).first()[0]
    # The second call has read only the new logs: one more batch of updates.
    out = jobs.run_folder(spark, "resumable_counts", name)
    assert spark.read.parquet(f"{out}/updates").select("batch_id").distinct().count() == 2
    assert jobs.alerts_update_stream(spark, scratch, run=name).count() >= updates
