"""Kafka topics as sources and sinks of wire records.

Spark's Kafka source gives `key`, `value`, `topic`, `partition`, `offset`,
`timestamp` and, with `includeHeaders`, `headers`.  These map onto the
wire-record envelope.  Spark's Kafka sink sets no record time of its own
choosing, so a routed record would get a new broker time and its window
would move; the sink columns therefore carry `record_ts` in a header and
the source restores it from there when present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_TS_HEADER = "record_ts"


def _header_time(headers: Column) -> Column:
    """Record time in epoch milliseconds from the `record_ts` header, else NULL."""
    found = F.filter(headers, lambda h: h["key"] == F.lit(RECORD_TS_HEADER))
    millis = F.get(found, 0)["value"].cast("string").try_cast("bigint")
    return F.timestamp_millis(millis)


def kafka_records(kafka_df: DataFrame, seq: Column | None = None) -> DataFrame:
    """Map the columns of Spark's Kafka source to the wire-record envelope.

    The arrival order `seq` defaults to the offset, which orders records
    inside one partition; pass a column to use another total order.  The
    record time comes from the `record_ts` header when the record has one.
    """
    record_ts = F.col("timestamp")
    if "headers" in kafka_df.columns:
        record_ts = F.coalesce(_header_time(F.col("headers")), record_ts)
    return kafka_df.select(
        (seq if seq is not None else F.col("offset")).cast("bigint").alias("seq"),
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("bigint").alias("partition_offset"),
        record_ts.alias("record_ts"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").alias("payload"),
    )


def kafka_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A topic read as a stream of wire records, from the earliest offset by default.

    The query's checkpoint keeps the offsets it has committed, so a restart
    continues after them; each subscriber uses its own checkpoint.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true")
    )
    if max_offsets_per_trigger is not None:
        reader = reader.option("maxOffsetsPerTrigger", str(int(max_offsets_per_trigger)))
    return kafka_records(reader.load())


def kafka_sink_columns(records: DataFrame, topic: str | None = None, payload: str = "payload") -> DataFrame:
    """The columns Spark's Kafka sink writes: key, value, topic and a `record_ts` header.

    Without `topic`, the records' own `topic` column routes each row, so one
    query writes several destinations.  `payload` may be text or bytes.
    Records without a `record_ts`, such as alerts, get no header.
    """
    body = F.col(payload).cast("binary")
    if "raw_payload" in records.columns:  # a quarantined record keeps its own bytes
        body = F.coalesce(body, F.col("raw_payload"))
    sent_at = F.col("record_ts") if "record_ts" in records.columns else F.lit(None).cast("timestamp")
    header = F.struct(
        F.lit(RECORD_TS_HEADER).alias("key"),
        F.unix_millis(sent_at).cast("string").cast("binary").alias("value"),
    )
    cols = [
        F.col("record_key").alias("key"),
        body.alias("value"),
        F.when(sent_at.isNotNull(), F.array(header)).otherwise(F.array().cast("array<struct<key:string,value:binary>>")).alias("headers"),
    ]
    if topic is not None:
        cols.append(F.lit(topic).alias("topic"))
    elif "topic" in records.columns:
        cols.append(F.col("topic"))
    else:
        raise ValueError("records have no topic column; pass topic")
    return records.select(*cols)


def start_kafka_sink(df: DataFrame, bootstrap_servers: str, checkpoint: str, output_mode: str = "append"):
    """Start writing sink columns of a streaming DataFrame to Kafka."""
    return (
        df.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .start()
    )
