"""Schemas, names and defaults shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Severity names in enum order; a wire level may also be the ordinal 0, 1, 2.
LEVELS = ("INFO", "WARN", "ERROR")

# Topic names of the application: raw input, the three severity branches,
# the alert topic, and the dead-letter topic for undecodable raw records.
RAW_LOGS_TOPIC = "raw-logs"
INFO_LOGS_TOPIC = "info-logs"
WARN_LOGS_TOPIC = "warn-logs"
ERROR_LOGS_TOPIC = "error-logs"
ALERTS_TOPIC = "alerts"
QUARANTINE_TOPIC = "quarantine"
# Place of records that go nowhere: null events and logs that match no branch.
UNROUTED_TOPIC = "unrouted"

# Level of each severity branch, in the order the branches are tried.
BRANCHES = ((INFO_LOGS_TOPIC, "INFO"), (WARN_LOGS_TOPIC, "WARN"), (ERROR_LOGS_TOPIC, "ERROR"))

# Alerting settings shipped with the application.
DEFAULT_THRESHOLD = 3
DEFAULT_WINDOW_SECONDS = 60

# Field order of the two wire records.
LOG_FIELDS = ("id", "level", "service", "message", "timestamp")
ALERT_FIELDS = ("service", "errorCount", "threshold", "windowSizeSeconds", "triggeredAt")

# Rows of one ordering slice for skew-safe running computations.  A running
# value over a group is computed inside slices of this many consecutive
# `seq` values, then stitched with a small per-slice table, so no task ever
# holds more than one slice of a hot group.
DEFAULT_SLICE_ROWS = 1 << 21

# Bytes of routed or decoded files that the alert stage takes at once, so that a
# first run over a long history doesn't hold all of it.
DEFAULT_BATCH_BYTES = 1 << 30

ENVELOPE_FIELDS = ("seq", "topic_partition", "partition_offset", "record_ts", "record_key")

ENVELOPE = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("topic_partition", T.IntegerType(), False),
        T.StructField("partition_offset", T.LongType(), False),
        T.StructField("record_ts", T.TimestampType(), False),
        T.StructField("record_key", T.StringType(), True),
    ]
)

WIRE_RECORD = T.StructType(list(ENVELOPE.fields) + [T.StructField("payload", T.BinaryType(), True)])

TYPED_LOG = T.StructType(
    list(ENVELOPE.fields)
    + [
        T.StructField("id", T.StringType(), True),
        T.StructField("level", T.StringType(), True),
        T.StructField("service", T.StringType(), True),
        T.StructField("message", T.StringType(), True),
        T.StructField("event_time", T.TimestampNTZType(), True),
    ]
)

LOG_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("level", T.StringType(), True),
        T.StructField("service", T.StringType(), True),
        T.StructField("message", T.StringType(), True),
    ]
)


def window_label(window_seconds: int) -> str:
    """Alert label of a window length, the seconds followed by `s`."""
    return f"{int(window_seconds)}s"


def window_interval(window_seconds: int) -> str:
    """Spark interval text of a window length."""
    return f"{int(window_seconds)} seconds"
