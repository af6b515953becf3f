"""A typed archive of wire logs that holds each delivery once.

Delivery is at least once: a copy repeats the partition, key, broker time and
payload of an earlier record.  The archive keeps a digest of these four for
each log, so a load can tell which records it has already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstwatch.operators.codec import classify_log_records
from burstwatch.workspace import read_output

LOG_FIELDS = ["record_ts", "record_key", "id", "level", "service", "message", "timestamp"]
ARCHIVED = (
    "seq bigint, record_ts timestamp, record_key string, id string, level string, service string, message string, "
    "timestamp timestamp_ntz, delivery string, record_date date"
)
REFUSED = "seq bigint, record_ts timestamp, record_key string, payload binary, reason string, record_date date"


def _delivery():
    """What copies of one delivery share; the key comes last, so that no two deliveries read alike."""
    parts = ("topic_partition", F.unix_micros("record_ts"), F.sha2("payload", 256), F.concat(F.lit("="), "record_key"))
    return F.sha2(F.concat_ws(" ", *parts), 256)


def load_archive(records: DataFrame, archive: str, quarantine: str) -> None:
    """Add the logs of `records` to `archive` and the undecodable ones to `quarantine`.

    Both tables are divided by `record_date`, the UTC date of the broker time.
    Records that are there already add nothing, so a load that was cut off can
    be run again.  Of the copies of a delivery the one with the lowest `seq` is
    kept; later loads must bring later records for that.
    """
    spark = records.sparkSession
    day = F.date_from_unix_date(F.floor(F.unix_seconds("record_ts") / 86400).cast("int"))
    read = classify_log_records(records).withColumn("record_date", day)

    logs = read.where("reason is null and not null_event").withColumn("delivery", _delivery())
    first = logs.groupBy("record_date", "delivery").agg(F.min_by(F.struct("seq", *LOG_FIELDS), "seq").alias("log"))
    held = read_output(spark, archive, ARCHIVED).select("record_date", "delivery")
    new = first.join(held, ["record_date", "delivery"], "left_anti").select("log.*", "delivery", "record_date")
    new.write.mode("append").partitionBy("record_date").parquet(archive)

    refused = read.where("reason is not null").select("seq", "record_ts", "record_key", "payload", "reason", "record_date")
    known = read_output(spark, quarantine, REFUSED).select("record_date", "seq")
    refused.join(known, ["record_date", "seq"], "left_anti").write.mode("append").partitionBy("record_date").parquet(quarantine)
