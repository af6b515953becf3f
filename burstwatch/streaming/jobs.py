"""Checkpointed streaming jobs: landing, routing, alerting, listening, counting.

Every job reads a topic folder from its earliest file and keeps its
position in its own checkpoint, so a stop and restart continues after the
last committed micro-batch.  File-sink outputs are exactly once through
the sink's metadata log; outputs that need update semantics go through
`foreachBatch` with idempotent per-batch publishing (`sinks`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from burstwatch import settings
from burstwatch.operators.alerts import alert_notify, alert_project
from burstwatch.operators.codec import classify_alert_records, classify_log_records, encode_alerts, has_wire_level, log_payload, stop_on_bad
from burstwatch.operators.stamp import log_stamp
from burstwatch.operators.windows import counted_errors, window_counts
from burstwatch.plans.routing import routed_records
from burstwatch.sources.tables import read_topic_stream
from burstwatch.streaming import sinks
from burstwatch.streaming.alerting import alert_batch_writer, start_alerting
from burstwatch.streaming.delivery import follow_batches
from burstwatch.workspace import read_output

ROUTED = T.StructType(
    list(settings.ENVELOPE.fields)
    + [
        T.StructField("id", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
        T.StructField("raw_payload", T.BinaryType()),
        T.StructField("reason", T.StringType()),
        T.StructField("topic", T.StringType()),
    ]
)

#: The same, divided by date.
ROUTED_BY_DATE = T.StructType([*ROUTED.fields, T.StructField("record_date", T.DateType())])

DECODED = T.StructType(
    list(settings.ENVELOPE.fields)
    + [
        T.StructField("id", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("raw_payload", T.BinaryType()),
        T.StructField("reason", T.StringType()),
        T.StructField("outcome", T.StringType()),
    ]
)

COUNT_STATE = T.StructType(
    [
        T.StructField("service", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("errorCount", T.LongType()),
    ]
)


def _records(
    spark: SparkSession, source: str | DataFrame, name: str | None, schema: T.StructType, max_files_per_trigger: int | None
) -> DataFrame:
    """The stream itself, or the table of a folder read as one."""
    return source if isinstance(source, DataFrame) else read_topic_stream(spark, source, schema, name, max_files_per_trigger)


def subscriber_checkpoint(root: str, subscriber: str) -> str:
    """Checkpoint folder of one subscriber name: its own resume position."""
    return f"{root.rstrip('/')}/subscribers/{subscriber}"


def land_records(
    spark: SparkSession,
    source: str | DataFrame,
    name: str | None,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Land every wire record of a topic, untouched, in a parquet table."""
    stream = _records(spark, source, name, settings.WIRE_RECORD, max_files_per_trigger)
    writer = stream.writeStream.format("parquet").option("path", sink).outputMode("append")
    return sinks.start(writer, checkpoint, available_now, processing_time)


def start_routing(
    spark: SparkSession,
    source: str | DataFrame,
    name: str | None,
    routed_out: str,
    checkpoint: str,
    on_error: str = "quarantine",
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    keep_unrouted: bool = False,
    by_date: bool = False,
) -> StreamingQuery:
    """Route the raw log topic into `routed_out`, one folder per destination (see `plans.routing.routed_records`).

    With `by_date`, destinations are divided by `record_date`, the UTC date of the broker time.
    """
    stream = _records(spark, source, name, settings.WIRE_RECORD, max_files_per_trigger)
    routed = routed_records(stream, on_error, keep_unrouted)
    places = ["topic"]
    if by_date:
        day = F.date_from_unix_date(F.floor(F.unix_seconds("record_ts") / 86400).cast("int"))
        routed, places = routed.withColumn("record_date", day), ["topic", "record_date"]
    writer = routed.writeStream.format("parquet").option("path", routed_out).partitionBy(*places).outputMode("append")
    return sinks.start(writer, checkpoint, available_now, processing_time)


def read_routed_stream(spark: SparkSession, routed_out: str, topic: str = settings.ERROR_LOGS_TOPIC) -> DataFrame:
    """One destination of a routed table, read as a stream of typed logs."""
    stream = spark.readStream.schema(ROUTED).parquet(routed_out)
    return stream.where(F.col("topic") == F.lit(topic))


def read_counted_stream(spark: SparkSession, table: str, schema: T.StructType, counted: Column, max_bytes: int = settings.DEFAULT_BATCH_BYTES) -> DataFrame:
    """Every record of a routed or decoded table as the alert stage takes them: `service` is null unless `counted`."""
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", str(int(max_bytes))).parquet(table)
    return stream.withColumn("service", F.when(counted, F.col("service")))


def decoded_errors(records: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Error records with their typed log, or with the raw payload and the reason.

    `outcome` is `decoded`, `quarantine` or, for a null event, `empty`.  With
    `on_error="fail"` the first bad record stops the job.
    """
    c = _checked(classify_log_records(records), on_error, "log")
    outcome = F.when(F.col("reason").isNotNull(), "quarantine").when(F.col("null_event"), "empty").otherwise("decoded")
    return c.select(
        *settings.ENVELOPE_FIELDS, "id", "level", "service", "message", "timestamp",
        F.when(F.col("reason").isNotNull(), F.col("payload")).alias("raw_payload"),
        "reason",
        outcome.alias("outcome"),
    )


def _checked(classified: DataFrame, on_error: str, what: str) -> DataFrame:
    if on_error == "fail":
        return classified.where(stop_on_bad(F.col("reason"), what))
    if on_error != "quarantine":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    return classified


def start_error_decode(
    spark: SparkSession,
    source: str | DataFrame,
    name: str | None,
    out: str,
    checkpoint: str,
    on_error: str = "quarantine",
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write the error topic, decoded for the alert stage, partitioned by `outcome`."""
    stream = _records(spark, source, name, settings.WIRE_RECORD, max_files_per_trigger)
    writer = decoded_errors(stream, on_error).writeStream.format("parquet").option("path", out).partitionBy("outcome").outputMode("append")
    return sinks.start(writer, checkpoint, available_now, processing_time)


def read_alerts(spark: SparkSession, alerts_root: str) -> DataFrame:
    """Published alerts of an alerting job (typed columns, `record_key`, `payload`)."""
    return read_output(spark, alerts_root, ALERTS)


ALERTS = T.StructType(
    [
        T.StructField("service", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("errorCount", T.LongType()),
        T.StructField("threshold", T.IntegerType()),
        T.StructField("windowSizeSeconds", T.StringType()),
        T.StructField("triggeredAt", T.TimestampNTZType()),
        T.StructField("seq", T.LongType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("batch_id", T.IntegerType()),
    ]
)


ALERT_WIRE = T.StructType(
    [T.StructField("record_key", T.StringType()), T.StructField("payload", T.BinaryType()), T.StructField("batch_id", T.IntegerType())]
)


#: Columns of what a listener wrote, as far as its alerts had them.
NOTIFIED = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("service", T.StringType()),
        T.StructField("errorCount", T.LongType()),
        T.StructField("threshold", T.IntegerType()),
        T.StructField("windowSizeSeconds", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("outcome", T.StringType()),
    ]
)


def notified_alerts(records: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Alert records with their decoded fields and notification line, or with the reason they can't be read."""
    c = _checked(classify_alert_records(records), on_error, "alert").where(~F.col("empty") | F.col("reason").isNotNull())
    c = alert_notify(c).withColumn("line", F.when(F.col("reason").isNull(), F.col("line")))
    return c.select(
        *records.columns, "service", "errorCount", "threshold", "windowSizeSeconds", "triggeredAt", "line", "reason",
        F.when(F.col("reason").isNull(), F.lit("notified")).otherwise(F.lit("quarantine")).alias("outcome"),
    )


def start_listener(
    spark: SparkSession,
    source: str | DataFrame,
    name: str | None,
    out: str,
    checkpoint_root: str,
    subscriber: str,
    schema: T.StructType = settings.WIRE_RECORD,
    on_error: str = "quarantine",
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Subscribe to an alert topic and append one notification line per alert.

    Each subscriber name has its own checkpoint under `checkpoint_root`:
    the first run starts at the earliest record, a restart continues where
    that name stopped.  Output is partitioned by `outcome`: `notified` rows
    carry the decoded alert and `line`, `quarantine` rows the reason.
    """
    stream = _records(spark, source, name, schema, max_files_per_trigger)
    out_df = notified_alerts(stream, on_error)
    writer = out_df.writeStream.format("parquet").option("path", out).partitionBy("outcome").outputMode("append")
    return sinks.start(writer, subscriber_checkpoint(checkpoint_root, subscriber), available_now, processing_time)


def start_batch_listener(
    spark: SparkSession,
    alerts_root: str,
    out: str,
    checkpoint_root: str,
    subscriber: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """`start_listener` for the alerts that an alerting job published: it reads finished batches only."""

    def notify(alerts: DataFrame, call: int) -> None:
        sinks.publish_batch(notified_alerts(alerts.select("seq", "record_key", "payload")), out, call)

    checkpoint = subscriber_checkpoint(checkpoint_root, subscriber)
    return follow_batches(spark, alerts_root, ALERTS, notify, checkpoint, available_now, processing_time)


#: What the application sends: one row per record and topic.
SENT = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
    ]
)


def parquet_sink(path: str) -> Callable[[DataFrame], DataStreamWriter]:
    """A sink for `start_sending`: one table with a folder per topic."""
    return lambda sent: sent.writeStream.format("parquet").option("path", path).partitionBy("topic").outputMode("append")


def start_sending(
    spark: SparkSession,
    routed_out: str,
    alerts_root: str,
    sink: Callable[[DataFrame], DataStreamWriter],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Send every routed log, quarantined record and alert to the topic it is for.

    `sink` turns the stream of `SENT` rows into a writer, for instance
    `lambda sent: kafka_sink_columns(sent, payload="value").writeStream.format("kafka")`
    with the options of the broker.  Quarantined records keep their own
    bytes.  An alert has the `seq` of the error that raised its count and no
    record time, so the broker sets it.
    """
    routed = spark.readStream.schema(ROUTED).parquet(routed_out).where(F.col("topic") != settings.UNROUTED_TOPIC).select(
        "seq", "record_key", F.coalesce(F.encode("payload", "UTF-8"), "raw_payload").alias("value"), "record_ts", "topic"
    )
    alerts = spark.readStream.schema(ALERTS).parquet(alerts_root).select(
        "seq", "record_key", F.col("payload").alias("value"), F.lit(None).cast("timestamp").alias("record_ts"),
        F.lit(settings.ALERTS_TOPIC).alias("topic"),
    )
    return sinks.start(sink(routed.unionByName(alerts)), checkpoint, available_now, processing_time)


def count_batch_writer(counts_root: str):
    """`foreachBatch` function appending each micro-batch's changed counts."""

    def run(batch: DataFrame, batch_id: int) -> None:
        sinks.publish_batch(batch, counts_root, batch_id)

    return run


def start_window_counts(
    logs: DataFrame,
    counts_root: str,
    checkpoint: str,
    window_seconds: int = settings.DEFAULT_WINDOW_SECONDS,
    watermark: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep error counts per service and window in the query's state store.

    Counts live in the checkpoint's state store, so open windows keep their
    counts over a stop.  Each micro-batch appends the counts it changed; the
    latest update per window is its count.  With no watermark late rows are
    counted and state is kept; a watermark bounds state and drops rows older
    than it.
    """
    errors = counted_errors(logs)
    if watermark is not None:
        errors = errors.withWatermark("record_ts", watermark)
    counts = window_counts(errors, window_seconds)
    writer = counts.writeStream.outputMode("update").foreachBatch(count_batch_writer(counts_root))
    return sinks.start(writer, checkpoint, available_now, processing_time)


def counts_in_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The counts that a query of `start_window_counts` holds in its state store after its last batch."""
    if not sinks.exists(spark, f"{checkpoint}/state"):
        return spark.createDataFrame([], COUNT_STATE)
    held = spark.read.format("statestore").load(checkpoint).select("key.*", "value.*")
    service, window, count = (F.col(f"`{name}`") for name in held.columns)
    return held.select(
        service.alias("service"), window["start"].alias("window_start"), window["end"].alias("window_end"), count.alias("errorCount")
    )


def latest_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    """The newest count per (service, window) among published updates."""
    updates = spark.read.schema(COUNT_STATE).parquet(counts_root)
    return updates.groupBy("service", "window_start", "window_end").agg(F.max("errorCount").alias("errorCount"))


def start_update_alerts(
    logs: DataFrame,
    alerts_root: str,
    checkpoint: str,
    threshold: int = settings.DEFAULT_THRESHOLD,
    window_seconds: int = settings.DEFAULT_WINDOW_SECONDS,
    watermark: str = "0 seconds",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """The live alert stage: one alert per micro-batch that changes a breached count.

    The event-time watermark closes windows between micro-batches and
    evicts their state; rows behind it are dropped.
    """
    errors = counted_errors(logs).withWatermark("record_ts", watermark)
    counts = window_counts(errors, window_seconds)

    def run(batch: DataFrame, batch_id: int) -> None:
        breaches = batch.where(F.col("errorCount") >= F.lit(int(threshold)))
        alerts = encode_alerts(alert_project(breaches, threshold, window_seconds))
        sinks.publish_batch(alerts.withColumn("payload", F.encode(F.col("payload"), "UTF-8")), alerts_root, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(run)
    return sinks.start(writer, checkpoint, available_now, processing_time)


def start_publishing(
    requests: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Stamp a stream of requested log lines and append them as wire records keyed by id.

    Each line gets a new UUID and the micro-batch's local time.  Output is
    partitioned by `outcome`: `published` rows carry `record_key` and the
    wire `payload`; `quarantine` rows are lines whose level has no wire form.
    The file sink commits each micro-batch once, so a retried batch adds
    nothing.
    """
    stamped = log_stamp(requests)
    ok = has_wire_level()
    out_df = stamped.select(
        "*",
        F.when(ok, F.col("id")).alias("record_key"),
        F.when(ok, log_payload("timestamp")).alias("payload"),
        F.when(ok, F.lit("published")).otherwise(F.lit("quarantine")).alias("outcome"),
    )
    writer = out_df.writeStream.format("parquet").option("path", out).partitionBy("outcome").outputMode("append")
    return sinks.start(writer, checkpoint, available_now, processing_time)
