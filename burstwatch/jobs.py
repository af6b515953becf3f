"""Runnable jobs over a folder of tables, one function per job.

Each function takes a SparkSession and the folder holding the tables
(`app_logs`, `raw_log_records`, `error_log_records`, `alert_records`,
`log_requests`, one `<name>.parquet` each) and returns a DataFrame.  Batch
jobs return a lazy plan.  Streaming jobs run once over what is available
(`availableNow`), writing their checkpoints and outputs in a folder under the
session's `spark.checkpoint.dir`, and return what they wrote.  A job called
with the same `run` name again continues where it stopped; without a name it
starts afresh.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from burstwatch import settings
from burstwatch.operators import alerts as alert_ops
from burstwatch.operators import archive, codec, repair, reports, routing, stamp, timeline, windows
from burstwatch.operators.lateness import PARTITION_CLOCK
from burstwatch.operators.running import running_count
from burstwatch.plans import alerting
from burstwatch.plans.routing import destination, routed_logs, routed_records
from burstwatch.sources.tables import read_table, read_topic_stream
from burstwatch.streaming import delivery, history, sinks
from burstwatch.streaming import jobs as streams
from burstwatch.workspace import new_folder, read_output, save_table, shared_folder

THRESHOLD = settings.DEFAULT_THRESHOLD
WINDOW = settings.DEFAULT_WINDOW_SECONDS
LOG_COLUMNS = list(settings.ENVELOPE_FIELDS) + ["id", "level", "service", "message", "event_time"]


def run_folder(spark: SparkSession, job: str, run: str | None = None) -> str:
    """The folder of a named run of `job`, or a new one, under the shared folder."""
    return f"{shared_folder(spark)}/burstwatch/{job}-{run or uuid.uuid4().hex}"


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def app_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The typed log history."""
    return read_table(spark, folder, "app_logs")


# --- routing of typed logs ---------------------------------------------------------------------


def valid_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Logs that have a level, unchanged."""
    return routing.valid_logs(app_logs(spark, folder))


def route_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Valid logs with the destination of their level branch."""
    return routing.route_by_level(app_logs(spark, folder))


def info_logs(spark: SparkSession, folder: str) -> DataFrame:
    """INFO branch."""
    return routing.info_logs(app_logs(spark, folder))


def warn_logs(spark: SparkSession, folder: str) -> DataFrame:
    """WARN branch."""
    return routing.warn_logs(app_logs(spark, folder))


def error_logs(spark: SparkSession, folder: str) -> DataFrame:
    """ERROR branch."""
    return routing.error_logs(app_logs(spark, folder))


# --- windows and counts ------------------------------------------------------------------------


def tumbling_window(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its 60-second window."""
    return windows.tumbling_window(app_logs(spark, folder), WINDOW)


def group_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Error totals per service field."""
    return windows.group_by_service(routing.error_logs(app_logs(spark, folder)))


def error_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Errors per service and 60-second window."""
    return windows.error_window_counts(app_logs(spark, folder), WINDOW)


def threshold_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Window error counts at or over the threshold."""
    return windows.threshold_filter(error_window_counts(spark, folder), THRESHOLD)


def alert_project(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per breached window."""
    return alert_ops.alert_project(threshold_filter(spark, folder), THRESHOLD, WINDOW)


def alert_rekey(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts keyed by service alone."""
    return alert_ops.alert_rekey(alert_project(spark, folder))


def breach_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One warning line per breach."""
    return alert_ops.breach_audit(threshold_filter(spark, folder), THRESHOLD, WINDOW)


def count_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Each window's running error count, one update per counted record."""
    rows = windows.with_window(windows.counted_errors(app_logs(spark, folder)).select("seq", "service", "record_ts"), WINDOW)
    counted = running_count(rows, ["service", "window_start"], "seq", "errorCount")
    return counted.select("seq", "service", "window_start", "window_end", "errorCount")


# --- zero-grace lateness and exact replay ----------------------------------------------------


def _counted(spark: SparkSession, folder: str) -> DataFrame:
    return windows.counted_errors(app_logs(spark, folder))


def drop_late(spark: SparkSession, folder: str) -> DataFrame:
    """Error rows that zero grace keeps, judged by each partition's clock."""
    kept = alerting.kept_rows(_counted(spark, folder), WINDOW, PARTITION_CLOCK)
    return kept.select("seq", "topic_partition", "service", "record_ts", "window_start", "window_end")


def late_drop_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Error rows that zero grace drops, with the clock that closed their window."""
    late = alerting.dropped_rows(_counted(spark, folder), WINDOW, PARTITION_CLOCK)
    return late.select("seq", "topic_partition", "service", "record_ts", "window_start", "window_end", "clock")


def alert_replay_strict(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per error from the threshold on, with per-partition zero grace."""
    return alerting.replay_alerts(_counted(spark, folder), THRESHOLD, WINDOW, PARTITION_CLOCK, "each").drop("seq")


def alert_windows_strict_per_service(spark: SparkSession, folder: str) -> DataFrame:
    """Final alert per breached window, each service with its own clock per partition."""
    out = alerting.replay_alerts(_counted(spark, folder), THRESHOLD, WINDOW, ("topic_partition", "service"), "final")
    return out.drop("triggeredAt")


# --- wire codecs -------------------------------------------------------------------------------


def _rows_and_quarantine(spark: SparkSession, job: str, found: codec.Decoded) -> DataFrame:
    """The good rows; the others are written to the job's quarantine table."""
    found.quarantine.write.parquet(f"{new_folder(spark, job)}/quarantine")
    return found.rows


def decode_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Raw log wire records decoded into typed logs; bad records set aside."""
    return _rows_and_quarantine(spark, "decode_logs", codec.decode_logs(read_table(spark, folder, "raw_log_records")))


def log_decode_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw log records that cannot be decoded, written to a quarantine table."""
    out = run_folder(spark, "log_decode_quarantine")
    codec.decode_logs(read_table(spark, folder, "raw_log_records")).quarantine.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


REPAIRED = [*settings.ENVELOPE_FIELDS, "id", "level", "service", "message", "timestamp"]


def quarantine_repair_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Refused raw log records whose content is intact, written to the destinations of their levels.

    What can't be mended goes to a quarantine table.  A named run that is
    called again adds only records that it hasn't handled.
    """
    out = run_folder(spark, "quarantine_repair_job", run)
    bad = codec.decode_logs(read_table(spark, folder, "raw_log_records")).quarantine.drop("reason")
    read = repair.mend_logs(bad)
    kept = read.where("reason is not null").select("seq", "record_ts", "record_key", "payload", "reason")
    mended = routing.route_by_level(read.where("reason is null")).select(*REPAIRED, "topic")
    for name, rows in (("repaired", mended), ("quarantine", kept)):
        held = read_output(spark, f"{out}/{name}", rows.schema).select("seq")
        writer = rows.join(held, "seq", "left_anti").write.mode("append")
        (writer.partitionBy("topic") if name == "repaired" else writer).parquet(f"{out}/{name}")
    logs = read_output(spark, f"{out}/repaired", mended.schema)
    return logs.select("seq", "topic", "record_key", "record_ts", "id", "level", "service", "message", "timestamp")


def encode_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed logs as wire JSON."""
    return _rows_and_quarantine(spark, "encode_logs", codec.encode_logs(app_logs(spark, folder))).select("seq", "payload")


def decode_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert wire records decoded leniently."""
    rows = _rows_and_quarantine(spark, "decode_alerts", codec.decode_alerts(read_table(spark, folder, "alert_records")))
    return rows.select("seq", "record_key", *codec.ALERT_COLUMNS)


def alert_decode_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Alert records the listener cannot decode, written to a quarantine table."""
    out = run_folder(spark, "alert_decode_quarantine")
    bad = codec.decode_alerts(read_table(spark, folder, "alert_records")).quarantine
    bad.select("seq", "record_ts", "record_key", "payload", "reason").write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def encode_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded alerts as wire JSON keyed by service."""
    return codec.encode_alerts(decode_alerts(spark, folder)).select("seq", "record_key", "payload")


def alert_notify(spark: SparkSession, folder: str) -> DataFrame:
    """Notification lines of the alert records, appended to a notifications table."""
    out = run_folder(spark, "alert_notify")
    lines = alert_ops.alert_notify(codec.decode_alerts(read_table(spark, folder, "alert_records")).rows)
    lines.select("seq", "line").write.mode("append").parquet(f"{out}/notifications")
    return spark.read.parquet(f"{out}/notifications")


# --- publishing ----------------------------------------------------------------------------------


def log_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Requested lines stamped with a new id and the current time."""
    return stamp.log_stamp(read_table(spark, folder, "log_requests"))


def log_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Typed logs appended to the raw log topic as wire records keyed by id."""
    out = run_folder(spark, "log_publish")
    encoded = codec.encode_logs(app_logs(spark, folder))
    encoded.quarantine.write.parquet(f"{out}/quarantine")
    records = encoded.rows.select("seq", F.col("id").alias("record_key"), "payload")
    records.write.mode("append").parquet(f"{out}/{settings.RAW_LOGS_TOPIC}")
    return spark.read.parquet(f"{out}/{settings.RAW_LOGS_TOPIC}")


def log_publishing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Requested lines stamped, encoded and appended to the raw log topic.

    The records are written first and read back, so the returned ids and
    times are exactly the published ones.
    """
    out = run_folder(spark, "log_publishing_job")
    stamped = stamp.log_stamp(read_table(spark, folder, "log_requests"))
    encoded = codec.encode_logs(stamped, time_col="timestamp")
    encoded.quarantine.write.parquet(f"{out}/quarantine")
    records = encoded.rows.select(
        "request_id", "id", "level", "service", "message", "timestamp", F.col("id").alias("record_key"), "payload"
    )
    records.write.mode("append").parquet(f"{out}/{settings.RAW_LOGS_TOPIC}")
    return spark.read.parquet(f"{out}/{settings.RAW_LOGS_TOPIC}")


def severity_sinks(spark: SparkSession, folder: str) -> DataFrame:
    """Valid logs written to three destinations by level in one pass."""
    out = run_folder(spark, "severity_sinks")
    routed = routing.route_by_level(app_logs(spark, folder)).withColumn("payload", codec.log_payload("event_time"))
    routed = routed.select("seq", "record_key", "record_ts", "payload", "topic")
    routed.write.partitionBy("topic").parquet(out)
    return read_output(spark, out, routed.schema).select("seq", "topic", "record_key", "record_ts", "payload")


def alert_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts appended as wire JSON keyed by service; a replayed batch adds nothing."""
    out = run_folder(spark, "alert_sink")
    wire = codec.encode_alerts(alert_project(spark, folder)).select("record_key", F.encode("payload", "UTF-8").alias("payload"))
    sinks.publish_batch(wire, out, 0)
    return spark.read.parquet(out).select("record_key", F.col("payload").cast("string").alias("payload"))


# --- streaming jobs ----------------------------------------------------------------------------


def log_source(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The raw log topic landed record by record from its earliest record."""
    out = run_folder(spark, "log_source", run)
    _await(streams.land_records(spark, folder, "raw_log_records", f"{out}/landed", f"{out}/checkpoint"))
    return read_output(spark, f"{out}/landed", settings.WIRE_RECORD)


def alert_source(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The alert topic read under one subscriber name from its earliest record."""
    out = run_folder(spark, "alert_source", run)
    checkpoint = streams.subscriber_checkpoint(f"{out}/checkpoints", "alert-group")
    _await(streams.land_records(spark, folder, "alert_records", f"{out}/landed", checkpoint))
    return read_output(spark, f"{out}/landed", settings.WIRE_RECORD)


def error_source(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The error topic decoded for the alert stage, with its own checkpoint."""
    out = run_folder(spark, "error_source", run)
    _await(streams.start_error_decode(spark, folder, "error_log_records", f"{out}/decoded", f"{out}/checkpoint"))
    decoded = read_output(spark, f"{out}/decoded", streams.DECODED).where(F.col("outcome") == "decoded")
    return decoded.select(*settings.ENVELOPE_FIELDS, "id", "level", "service", "message", "timestamp")


def log_routing_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Raw log records decoded and routed to the three destinations."""
    out = run_folder(spark, "log_routing_job", run)
    _await(streams.start_routing(spark, folder, "raw_log_records", f"{out}/routed", f"{out}/checkpoint"))
    routed = routed_logs(read_output(spark, f"{out}/routed", streams.ROUTED))
    return routed.select("seq", "topic", "record_key", "record_ts", "id", "level", "service", "message", "timestamp", "payload")


def routed_log_merge_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """All routed logs, those of finished days from few large files; a named run merges what has come since."""
    out = run_folder(spark, "routed_log_merge_job", run)
    routed, merged = f"{out}/routed", f"{out}/merged"
    _await(streams.start_routing(spark, folder, "raw_log_records", routed, f"{out}/checkpoint", by_date=True))
    history.merge_finished_days(spark, routed, merged, streams.ROUTED_BY_DATE, [topic for topic, _ in settings.BRANCHES])
    logs = routed_logs(history.read_history(spark, routed, merged, streams.ROUTED_BY_DATE))
    return logs.select("seq", "topic", "record_date", "record_key", "record_ts", "payload")


TAKEN = (
    "seq long, record_key string, service string, errorCount long, threshold int, windowSizeSeconds string, "
    "triggeredAt timestamp_ntz, reason string"
)
ALERT_OUTPUT = ["service", "window_start", "window_end", "errorCount", "threshold", "windowSizeSeconds", "triggeredAt"]


def _error_alerts(spark: SparkSession, folder: str, out: str, missing: str, max_bytes: int) -> str:
    _await(streams.start_error_decode(spark, folder, "error_log_records", f"{out}/decoded", f"{out}/checkpoints/decode"))
    decoded = streams.read_counted_stream(spark, f"{out}/decoded", streams.DECODED, F.col("outcome") == "decoded", max_bytes)
    _await(streams.start_alerting(decoded, f"{out}/alerts", f"{out}/state", f"{out}/checkpoints/alerts", THRESHOLD, WINDOW, missing=missing))
    return f"{out}/alerts"


def error_alerting_job(
    spark: SparkSession, folder: str, run: str | None = None, missing: str = "wait", max_bytes: int = settings.DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Exact alerts over the error topic, resumable from checkpoints.

    Files may come in any order.  Records wait for earlier ones of their partition; a call with
    `missing="skip"` gives up those that haven't come.
    """
    out = run_folder(spark, "error_alerting_job", run)
    return streams.read_alerts(spark, _error_alerts(spark, folder, out, missing, max_bytes)).select(*ALERT_OUTPUT, "record_key")


def alert_once_delivery_job(
    spark: SparkSession,
    folder: str,
    run: str | None = None,
    send: Callable[[DataFrame, int], None] | None = None,
    messages: DataFrame | None = None,
) -> DataFrame:
    """Alerts over the error topic sent through a broker, and each taken once by its subscriber.

    `send` writes a batch of broker records, for instance with
    `records.write.format("kafka")`, and `messages` is the topic read as a stream with its
    headers.  By default a table stands in for the broker.
    """
    out = run_folder(spark, "alert_once_delivery_job", run)
    alerts_root = _error_alerts(spark, folder, out, "wait", settings.DEFAULT_BATCH_BYTES)
    send = send or delivery.append_to_table(f"{out}/topic")
    _await(
        delivery.follow_batches(
            spark, alerts_root, streams.ALERTS, lambda alerts, call: send(delivery.alert_messages(alerts), call), f"{out}/checkpoints/sender"
        )
    )
    if messages is None:
        sinks.make_folder(spark, f"{out}/topic")
        messages = spark.readStream.schema(delivery.BROKER_RECORDS).parquet(f"{out}/topic")
    _await(delivery.start_taking_alerts(messages, f"{out}/taken", f"{out}/checkpoints/subscriber"))
    return read_output(spark, f"{out}/taken", TAKEN).where("reason is null").drop("reason")


def _topology(spark: SparkSession, source: str | DataFrame, out: str, on_error: str = "quarantine", missing: str = "wait") -> str:
    routing = streams.start_routing(
        spark, source, "raw_log_records", f"{out}/routed", f"{out}/checkpoints/routing", on_error, keep_unrouted=True
    )
    _await(routing)
    is_error = F.col("topic") == settings.ERROR_LOGS_TOPIC
    errors = streams.read_counted_stream(spark, f"{out}/routed", streams.ROUTED, is_error)
    _await(streams.start_alerting(errors, f"{out}/alerts", f"{out}/state", f"{out}/checkpoints/alerts", THRESHOLD, WINDOW, missing=missing))
    return f"{out}/alerts"


def alert_pipeline(spark: SparkSession, folder: str) -> DataFrame:
    """The whole application as one batch plan: raw log records in, alerts out.

    Records are decoded, validated and routed in one pass; the error
    destination feeds the exact alert stage (per-partition zero grace, one
    alert per count from the threshold on).  Bad records are left to the
    quarantine of `log_decode_quarantine`.  The routed errors are written
    once to the session's checkpoint folder before they are counted.
    """
    routed = routed_records(read_table(spark, folder, "raw_log_records"))
    errors = destination(routed, settings.ERROR_LOGS_TOPIC).select("seq", "topic_partition", "service", "record_ts")
    # The replay reads its input in several branches; a written table of the
    # four counted columns decodes the records once and cuts the lineage.
    errors = save_table(errors, "routed-errors")
    return alerting.replay_alerts(errors, THRESHOLD, WINDOW, PARTITION_CLOCK, "each").select(*ALERT_OUTPUT)


def log_alert_topology(spark: SparkSession, folder: str, run: str | None = None, missing: str = "wait") -> DataFrame:
    """Routing chained to exact alerting through the error destination (`missing` as in `error_alerting_job`)."""
    out = run_folder(spark, "log_alert_topology", run)
    return streams.read_alerts(spark, _topology(spark, folder, out, missing=missing)).select(*ALERT_OUTPUT)


def broker_log_alert_job(
    spark: SparkSession,
    folder: str,
    run: str | None = None,
    records: DataFrame | None = None,
    sink: Callable[[DataFrame], DataStreamWriter] | None = None,
    on_error: str = "quarantine",
    missing: str = "wait",
) -> DataFrame | None:
    """The whole application from broker record to broker record: every record it sends to each topic.

    `records` is a stream of wire records, such as `kafka_topic_stream` gives;
    by default the raw log topic of the folder is read.  `sink` says where the
    records go (see `streaming.jobs.start_sending`); then nothing is returned.
    By default they go to a table, which is returned.  With `on_error="fail"`
    the first undecodable record stops the job.  A broker that has deleted its oldest
    records, or leaves out offsets, needs `missing="skip"`.
    """
    out = run_folder(spark, "broker_log_alert_job", run)
    alerts_root = _topology(spark, folder if records is None else records, out, on_error, missing)
    writer = sink or streams.parquet_sink(f"{out}/sent")
    _await(streams.start_sending(spark, f"{out}/routed", alerts_root, writer, f"{out}/checkpoints/sending"))
    if sink is not None:
        return None
    return read_output(spark, f"{out}/sent", streams.SENT).select("seq", "topic", "record_key", "value", "record_ts")


def log_archive_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The raw log topic as typed logs by date, each delivery once; a named run adds to its archive."""
    out = run_folder(spark, "log_archive_job", run)
    archive.load_archive(read_table(spark, folder, "raw_log_records"), f"{out}/archive", f"{out}/quarantine")
    logs = read_output(spark, f"{out}/archive", archive.ARCHIVED)
    return logs.select("seq", "record_date", *archive.LOG_FIELDS)


def alert_incident_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """One incident per outage of a service, merged from the exact alerts over the error topic."""
    return reports.incidents(error_alerting_job(spark, folder, run))


def alert_listener_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Notification lines of the alert topic under one subscriber name."""
    out = run_folder(spark, "alert_listener_job", run)
    _await(streams.start_listener(spark, folder, "alert_records", f"{out}/notifications", f"{out}/checkpoints", "alert-group"))
    lines = read_output(spark, f"{out}/notifications", streams.NOTIFIED).where(F.col("outcome") == "notified")
    return lines.select("seq", "line")


def log_alert_service(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The whole application: route, alert, deliver to a subscriber and notify."""
    out = run_folder(spark, "log_alert_service", run)
    alerts_root = _topology(spark, folder, out)
    _await(streams.start_batch_listener(spark, alerts_root, f"{out}/notifications", f"{out}/checkpoints", "alert-group"))
    lines = read_output(spark, f"{out}/notifications", streams.NOTIFIED).where(F.col("outcome") == "notified")
    return lines.select("service", "errorCount", "threshold", "windowSizeSeconds", "line")


def resumable_counts(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Window error counts kept in a checkpointed streaming state store, read from there; a named run adds only new logs."""
    out = run_folder(spark, "resumable_counts", run)
    logs = read_topic_stream(spark, folder, settings.TYPED_LOG, "app_logs")
    _await(streams.start_window_counts(logs, f"{out}/updates", f"{out}/checkpoint", WINDOW))
    return streams.counts_in_state(spark, f"{out}/checkpoint")


def alerts_update_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The live alert stage under a zero-second watermark, one update per micro-batch; a named run can be resumed."""
    out = run_folder(spark, "alerts_update_stream", run)
    logs = read_topic_stream(spark, folder, settings.TYPED_LOG, "app_logs")
    _await(streams.start_update_alerts(logs, f"{out}/alerts", f"{out}/checkpoint", THRESHOLD, WINDOW))
    return streams.read_alerts(spark, f"{out}/alerts").select(*ALERT_OUTPUT, "record_key")


# --- reports over the log history ---------------------------------------------------------------


def alert_windows_final(spark: SparkSession, folder: str) -> DataFrame:
    """Final count of each breached window under per-partition zero grace.

    This is the last alert a live run gives for each window when no record
    is late for it, so one row per breached (service, window).
    """
    out = alerting.replay_alerts(_counted(spark, folder), THRESHOLD, WINDOW, PARTITION_CLOCK, "final")
    return out.drop("triggeredAt")


def late_drop_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per service and partition: error rows zero grace drops, and how far behind the clock they were."""
    late = alerting.dropped_rows(_counted(spark, folder), WINDOW, PARTITION_CLOCK)
    lag = F.unix_millis(F.col("clock")) - F.unix_millis(F.col("record_ts"))
    return late.groupBy("service", "topic_partition").agg(
        F.count(F.lit(1)).alias("dropped"),
        F.max(lag).alias("max_lag_ms"),
    )


def service_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per service and hour of record time: logs, errors, and the share of errors.

    Every log of a service counts toward `logs`, whatever its level; `errors`
    counts level exactly ERROR.  The share helps choose a threshold.
    """
    logs = windows.with_window(windows.countable(app_logs(spark, folder)), 3600)
    errors = F.sum(F.when(F.col("level") == F.lit("ERROR"), 1).otherwise(0)).cast("bigint")
    counts = logs.groupBy("service", "window_start").agg(F.count(F.lit(1)).alias("logs"), errors.alias("errors"))
    return counts.select(
        "service",
        F.col("window_start").alias("hour_start"),
        "logs",
        "errors",
        (F.col("errors") / F.col("logs")).alias("error_share"),
    )


def error_pattern_report(spark: SparkSession, folder: str) -> DataFrame:
    """Errors per service and message, whatever numbers the message holds."""
    return reports.error_patterns(_counted(spark, folder))


def error_blame_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which other services each service's errors name: when many alert at once, the one at fault is named most."""
    return reports.named_services(_counted(spark, folder), app_logs(spark, folder))


def incident_evidence_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every incident the service's logs of any level, from five minutes before it to its end.

    The incidents are written first: they are few, so Spark can then send them to
    the logs instead of shuffling all messages.
    """
    found = save_table(reports.incidents(alert_windows_final(spark, folder)), "incidents")
    return reports.incident_logs(app_logs(spark, folder), found, slot_seconds=WINDOW)


def log_timeline_job(spark: SparkSession, folder: str) -> DataFrame:
    """The logs of all services on one UTC timeline, with the zone of each producer's clock."""
    return timeline.utc_timeline(app_logs(spark, folder))


def service_silence_report(spark: SparkSession, folder: str) -> DataFrame:
    """How long each service has been silent, and its longest silence: a dead service raises no alert."""
    return reports.silences(app_logs(spark, folder))


def threshold_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Breached windows and alerts per service that each threshold would have given."""
    return reports.threshold_outcomes(alerting.kept_rows(_counted(spark, folder), WINDOW, PARTITION_CLOCK))


WIRE_TOPICS = (
    (settings.RAW_LOGS_TOPIC, "raw_log_records"),
    (settings.ERROR_LOGS_TOPIC, "error_log_records"),
    (settings.ALERTS_TOPIC, "alert_records"),
)


def redelivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per wire topic: records, distinct deliveries, and redelivered copies.

    A redelivery repeats an earlier record's partition, key, broker time and
    payload under a new offset.  Delivery is at least once and nothing
    downstream removes copies, so this sizes how much the counts include
    twice.  Copies are counted with a partial aggregate, so a large group of
    copies costs one row per task.
    """
    tables = [
        read_table(spark, folder, name).select(F.lit(topic).alias("topic"), "topic_partition", "record_key", "record_ts", F.sha2("payload", 256).alias("digest"))
        for topic, name in WIRE_TOPICS
    ]
    records = tables[0].unionByName(tables[1]).unionByName(tables[2])
    copies = records.groupBy("topic", "topic_partition", "record_key", "record_ts", "digest").agg(F.count(F.lit(1)).alias("n"))
    return copies.groupBy("topic").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.sum(F.col("n") - 1).cast("bigint").alias("redelivered"),
    )
