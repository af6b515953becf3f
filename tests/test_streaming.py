"""Checkpointed streaming jobs: resumption, subscribers, and agreement with batch.

Each test splits a table into files by arrival order and lets the stream
see them in two runs from one checkpoint, with a stop in between.
"""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from burstwatch import settings
from burstwatch.operators import codec, windows
from burstwatch.plans import alerting
from burstwatch.sources.tables import read_table, read_topic_stream, table_path
from burstwatch.streaming import jobs as streams
from tests.helpers import bag


def stage(source: str, name: str, folder: str, parts: int, first: int, order: str = "seq") -> callable:
    """Write the first `first` of `parts` slices of a table by `order` now; return a function adding the rest."""
    table = pq.read_table(table_path(source, name))
    seq = table.column(order).to_pylist()
    lo, hi = min(seq), max(seq) + 1
    cuts = [lo + (hi - lo) * i // parts for i in range(parts + 1)]
    os.makedirs(folder, exist_ok=True)

    def write(i):
        mask = pc.and_(pc.greater_equal(table[order], cuts[i]), pc.less(table[order], cuts[i + 1]))
        pq.write_table(table.filter(mask), f"{folder}/chunk-{i:03d}.parquet")

    for i in range(first):
        write(i)

    def rest():
        for i in range(first, parts):
            write(i)

    return rest


def test_landing_resumes_without_gaps_or_repeats(spark, sf001, scratch):
    topic = f"{scratch}/topic"
    rest = stage(sf001, "raw_log_records", topic, 4, 2)
    streams.land_records(spark, topic, None, f"{scratch}/landed", f"{scratch}/cp", max_files_per_trigger=1).awaitTermination()
    first = spark.read.parquet(f"{scratch}/landed").count()
    rest()
    streams.land_records(spark, topic, None, f"{scratch}/landed", f"{scratch}/cp", max_files_per_trigger=1).awaitTermination()
    landed = spark.read.parquet(f"{scratch}/landed")
    whole = read_table(spark, sf001, "raw_log_records")
    assert 0 < first < whole.count()
    assert landed.count() == landed.select("seq").distinct().count() == whole.count()
    assert bag(landed.collect()) == bag(whole.collect())


def test_each_subscriber_keeps_its_own_position(spark, sf001, scratch):
    topic = f"{scratch}/alerts"
    rest = stage(sf001, "alert_records", topic, 2, 1)
    root = f"{scratch}/checkpoints"
    streams.start_listener(spark, topic, None, f"{scratch}/a", root, "alert-group").awaitTermination()
    rest()
    streams.start_listener(spark, topic, None, f"{scratch}/a", root, "alert-group").awaitTermination()
    streams.start_listener(spark, topic, None, f"{scratch}/b", root, "audit-group").awaitTermination()
    a = spark.read.parquet(f"{scratch}/a")
    b = spark.read.parquet(f"{scratch}/b")
    decoded = codec.decode_alerts(read_table(spark, sf001, "alert_records"))
    assert a.count() == a.select("seq").distinct().count()
    assert bag(a.select("seq", "line").where("outcome = 'notified'").collect()) == bag(b.select("seq", "line").where("outcome = 'notified'").collect())
    assert a.where("outcome = 'notified'").count() == decoded.rows.count()
    assert a.where("outcome = 'quarantine'").count() == decoded.quarantine.count()


def test_exact_alerting_across_batches_and_restarts(spark, sf001, scratch):
    topic = f"{scratch}/errors"
    rest = stage(sf001, "app_logs", topic, 5, 2)
    out, state, cp = f"{scratch}/alerts", f"{scratch}/state", f"{scratch}/cp"

    def run():
        errors = windows.counted_errors(read_topic_stream(spark, topic, settings.TYPED_LOG, max_files_per_trigger=1))
        streams.start_alerting(errors, out, state, cp).awaitTermination()

    run()
    rest()
    run()
    got = spark.read.parquet(out).select("service", "window_start", "errorCount", "threshold", "windowSizeSeconds")
    batch = alerting.replay_alerts(windows.counted_errors(read_table(spark, sf001, "app_logs")), emit="each")
    want = batch.select("service", "window_start", "errorCount", "threshold", "windowSizeSeconds")
    assert bag(got.collect()) == bag(want.collect())
    assert spark.read.parquet(out).where(F.col("record_key") != F.col("service")).count() == 0


def test_window_counts_survive_a_restart(spark, sf001, scratch):
    topic = f"{scratch}/logs"
    rest = stage(sf001, "app_logs", topic, 4, 2)
    for _ in range(2):
        logs = read_topic_stream(spark, topic, settings.TYPED_LOG, max_files_per_trigger=1)
        streams.start_window_counts(logs, f"{scratch}/updates", f"{scratch}/cp").awaitTermination()
        rest()
    got = streams.latest_counts(spark, f"{scratch}/updates")
    want = windows.error_window_counts(read_table(spark, sf001, "app_logs"))
    assert bag(got.collect()) == bag(want.collect())


def test_chained_streams_equal_the_batch_pipeline(spark, sf001):
    from burstwatch import jobs

    cols = ["service", "window_start", "window_end", "errorCount", "threshold", "windowSizeSeconds"]
    streamed = jobs.log_alert_topology(spark, sf001).select(*cols)
    batch = jobs.alert_pipeline(spark, sf001).select(*cols)
    assert bag(streamed.collect()) == bag(batch.collect())
    assert batch.count() > 0


def test_exact_alerting_with_a_clock_per_service(spark, sf001, scratch):
    topic = f"{scratch}/errors"
    rest = stage(sf001, "app_logs", topic, 3, 1)
    clock_by = ("topic_partition", "service")

    def run():
        errors = windows.counted_errors(read_topic_stream(spark, topic, settings.TYPED_LOG, max_files_per_trigger=1))
        streams.start_alerting(errors, f"{scratch}/alerts", f"{scratch}/state", f"{scratch}/cp", clock_by=clock_by).awaitTermination()

    run()
    rest()
    run()
    got = spark.read.parquet(f"{scratch}/alerts").select("service", "window_start", "errorCount")
    batch = alerting.replay_alerts(windows.counted_errors(read_table(spark, sf001, "app_logs")), clock_by=clock_by, emit="each")
    assert bag(got.collect()) == bag(batch.select("service", "window_start", "errorCount").collect())


def test_live_updates_on_ordered_input_end_at_the_batch_counts(spark, sf001, scratch):
    import pyarrow as pa

    table = pq.read_table(table_path(sf001, "app_logs")).sort_by("record_ts")
    stamps = sorted(set(table.column("record_ts").to_pylist()))
    cuts = [stamps[len(stamps) * i // 3] for i in range(1, 3)]
    os.makedirs(f"{scratch}/logs")
    bounds = [None, *cuts, None]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        mask = pa.array([True] * table.num_rows)
        if lo is not None:
            mask = pc.and_(mask, pc.greater_equal(table["record_ts"], lo))
        if hi is not None:
            mask = pc.and_(mask, pc.less(table["record_ts"], hi))
        pq.write_table(table.filter(mask), f"{scratch}/logs/chunk-{i:03d}.parquet")
    logs = read_topic_stream(spark, f"{scratch}/logs", settings.TYPED_LOG, max_files_per_trigger=1)
    streams.start_update_alerts(logs, f"{scratch}/alerts", f"{scratch}/cp").awaitTermination()
    alerts = spark.read.parquet(f"{scratch}/alerts")
    assert alerts.where("errorCount < 3").count() == 0
    last = alerts.groupBy("service", "window_start").agg(F.max("errorCount").alias("errorCount"))
    want = windows.threshold_filter(windows.error_window_counts(read_table(spark, sf001, "app_logs")), 3)
    assert bag(last.collect()) == bag(want.select("service", "window_start", "errorCount").collect())
    assert alerts.select("batch_id").distinct().count() >= 1


def test_a_byte_limit_cuts_the_stream_into_batches(spark, sf001, scratch):
    import pytest

    topic = f"{scratch}/raw"
    stage(sf001, "raw_log_records", topic, 4, 4)
    with pytest.raises(ValueError):
        read_topic_stream(spark, topic, settings.WIRE_RECORD, max_files_per_trigger=1, max_bytes_per_trigger=1)
    stream = read_topic_stream(spark, topic, settings.WIRE_RECORD, max_bytes_per_trigger=1)
    query = stream.writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True).start()
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) == 4
    assert spark.read.parquet(f"{scratch}/out").count() == read_table(spark, sf001, "raw_log_records").count()


def test_publishing_stream_stamps_each_line_once(spark, sf001, scratch):
    topic = f"{scratch}/requests"
    rest = stage(sf001, "log_requests", topic, 2, 1, order="request_id")
    for _ in range(2):
        requests = read_topic_stream(spark, topic, settings.LOG_REQUEST, max_files_per_trigger=1)
        streams.start_publishing(requests, f"{scratch}/out", f"{scratch}/cp").awaitTermination()
        rest()
    out = spark.read.parquet(f"{scratch}/out").cache()
    lines = read_table(spark, sf001, "log_requests")
    published = out.where("outcome = 'published'")
    assert out.count() == lines.count()
    assert published.count() == lines.where(F.col("level").isNull() | F.col("level").isin(*settings.LEVELS)).count()
    assert out.select("id").distinct().count() == out.count()
    assert published.where("record_key != id").count() == 0
    assert out.select("timestamp").distinct().count() <= 2
    decoded = codec.decode_logs(published.select(
        F.col("request_id").alias("seq"), F.lit(0).alias("topic_partition"), F.col("request_id").alias("partition_offset"),
        F.current_timestamp().alias("record_ts"), "record_key", F.encode("payload", "UTF-8").alias("payload"),
    ))
    assert decoded.quarantine.count() == 0
