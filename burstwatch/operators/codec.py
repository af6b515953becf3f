"""Jobs that turn wire records into typed tables and back.

Decoding reads each payload once into a VARIANT and takes every check and
field from it, so a table of any size is decoded in one pass of built-in
expressions.  Each decoder returns the decoded rows and a quarantine table
of the records it rejects, with a short reason; in strict mode the job
stops at the first bad record instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstwatch import settings
from burstwatch.functions.wire import (
    json_field,
    json_field_kind,
    json_object_keys_of,
    last_values,
    parse_json_text,
    single_value,
    payload_text,
    time_from_array,
    time_from_iso,
    time_to_array,
)

ENVELOPE = list(settings.ENVELOPE_FIELDS)
JSON_OPTIONS = {"ignoreNullFields": "false"}


class Decoded(NamedTuple):
    """Decoded rows and the quarantined records (None in strict mode)."""

    rows: DataFrame
    quarantine: DataFrame | None


def _absent_or_null(kind: Column) -> Column:
    return kind.isNull() | (kind == "VOID")


def stop_on_bad(reason: Column, what: str) -> Column:
    """A filter that raises on the first row with a reason."""
    message = F.concat(F.lit(f"undecodable {what} record at seq "), F.col("seq").cast("string"), F.lit(": "), reason)
    return F.when(reason.isNull(), F.lit(True)).otherwise(F.raise_error(message))


def _with(df: DataFrame, **cols: Column) -> DataFrame:
    return df.select("*", *[c.alias(n) for n, c in cols.items()])


def parsed_records(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Records with the payload text `_t`, its UTF-8 check, its value `_v` and its `_keys`, each computed once.

    A second reader takes the fields `names` from objects that repeat a key.
    """
    text = payload_text(F.col("payload"))
    d = _with(records, _t=text)
    d = _with(d, _utf8=F.is_valid_utf8(F.col("_t")), _array=parse_json_text(F.col("_t")))
    d = _with(d, _single=single_value(F.col("_array"), F.col("_t")))
    refused = F.col("_single").isNull() & F.col("_utf8") & (F.length("_t") > 0)
    d = _with(d, _last=F.when(refused, last_values(F.col("_t"), names)))
    repeated = F.col("_last").isNotNull()
    keys = F.when(repeated, F.json_object_keys("_t")).otherwise(json_object_keys_of(F.col("_single")))
    return _with(d, _v=F.when(repeated, F.col("_last")).otherwise(F.col("_single")), _keys=keys)


def _time_parts(d: DataFrame, name: str, prefix: str) -> DataFrame:
    """Kind, array and text of a wire time field, then its value, one stage each."""
    v = F.col("_v")
    d = _with(
        d,
        **{
            f"{prefix}_kind": json_field_kind(v, name),
            f"{prefix}_arr": json_field(v, name, "array<bigint>"),
            f"{prefix}_text": json_field(v, name, "string"),
        },
    )
    kind = F.col(f"{prefix}_kind")
    value = F.when(kind == "ARRAY<BIGINT>", time_from_array(F.col(f"{prefix}_arr"))).when(
        kind == "STRING", time_from_iso(F.col(f"{prefix}_text"))
    )
    d = _with(d, **{prefix: value})
    return _with(d, **{f"{prefix}_ok": _absent_or_null(kind) | F.col(prefix).isNotNull()})


def _settled(d: DataFrame, keep: list[str], fields: dict[str, Column]) -> DataFrame:
    """`keep` columns plus `fields`, computed once per row.

    The fields are produced by a one-element generator, so filters on them
    stay above it: the optimizer cannot copy the whole decoding into every
    place a filter refers to it.
    """
    packed = F.array(F.struct(*[c.alias(n) for n, c in fields.items()]))
    return d.select(*keep, F.inline(packed))


def classify_log_records(records: DataFrame) -> DataFrame:
    """Wire log records with the decoded fields, `null_event` and `reason`.

    `reason` is NULL for a record that decodes.  The JSON text `null` is a
    null event: it is not bad and holds no log.  A level may be one of the
    names or its ordinal 0, 1, 2; a time an integer array or ISO text.  A
    text field holding another JSON value keeps that value as text.  Of a
    repeated key the last value counts.  The
    payload is parsed once into a VARIANT and every check reads it.
    """
    d = parsed_records(records, settings.LOG_FIELDS)
    v = F.col("_v")
    d = _with(
        d,
        _level_kind=json_field_kind(v, "level"),
        _level_text=json_field(v, "level", "string"),
        **{f"_{n}": json_field(v, n, "string") for n in ("id", "service", "message")},
    )
    d = _time_parts(d, "timestamp", "_ts")
    ordinals = F.array(*[F.lit(x) for x in settings.LEVELS])
    level_kind, level_text = F.col("_level_kind"), F.col("_level_text")
    d = _with(
        d,
        _level=F.when((level_kind == "STRING") & level_text.isin(*settings.LEVELS), level_text).when(
            (level_kind == "BIGINT") & level_text.isin("0", "1", "2"), F.element_at(ordinals, level_text.cast("int") + 1)
        ),
    )
    level_ok = _absent_or_null(level_kind) | F.col("_level").isNotNull()
    allowed = F.array(*[F.lit(x) for x in settings.LOG_FIELDS])
    keys = F.col("_keys")
    null_event = F.coalesce(F.is_variant_null(v), F.lit(False)) & F.col("_utf8")
    reason = (
        F.when(F.col("payload").isNull(), F.lit("null payload"))
        .when(F.length(F.col("payload")) == 0, F.lit("empty payload"))
        .when(~F.col("_utf8"), F.lit("invalid utf-8"))
        .when(v.isNull(), F.lit("malformed json"))
        .when(null_event, F.lit(None).cast("string"))
        .when(keys.isNull(), F.lit("not a json object"))
        .when(F.size(F.array_except(keys, allowed)) > 0, F.lit("unknown field"))
        .when(~level_ok, F.lit("unknown level"))
        .when(~F.col("_ts_ok"), F.lit("unreadable timestamp"))
    )
    return _settled(
        d,
        list(records.columns),
        {
            "id": F.col("_id"),
            "level": F.col("_level"),
            "service": F.col("_service"),
            "message": F.col("_message"),
            "timestamp": F.col("_ts"),
            "null_event": null_event,
            "reason": reason,
        },
    )


def decode_logs(records: DataFrame, on_error: str = "quarantine") -> Decoded:
    """Decode wire log records into typed logs with their envelope.

    One row per record that decodes, redeliveries included; null events
    give no row.  With `on_error="quarantine"` bad records are returned
    apart with their reason; with `"fail"` the job raises on the first.
    """
    c = classify_log_records(records)
    fields = ENVELOPE + [x for x in ("id", "level", "service", "message", "timestamp")]
    if on_error == "fail":
        rows = c.where(stop_on_bad(F.col("reason"), "log")).where(~F.col("null_event")).select(*fields)
        return Decoded(rows, None)
    if on_error != "quarantine":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    rows = c.where(F.col("reason").isNull() & ~F.col("null_event")).select(*fields)
    bad = c.where(F.col("reason").isNotNull()).select(*ENVELOPE, "payload", "reason")
    return Decoded(rows, bad)


def log_payload(time_col: str = "event_time") -> Column:
    """Wire JSON of a typed log: id, level, service, message, time array."""
    return F.to_json(
        F.struct(
            F.col("id").alias("id"),
            F.col("level").alias("level"),
            F.col("service").alias("service"),
            F.col("message").alias("message"),
            time_to_array(F.col(time_col)).alias("timestamp"),
        ),
        JSON_OPTIONS,
    )


def has_wire_level() -> Column:
    """True when the level can be written: null or exactly one of the names."""
    return F.col("level").isNull() | F.col("level").isin(*settings.LEVELS)


def encode_logs(logs: DataFrame, time_col: str = "event_time") -> Decoded:
    """Add the wire `payload` to typed logs; levels with no wire form are quarantined.

    Returns every input column plus `payload` for the encodable rows, and
    the other rows with a `reason`.
    """
    ok = has_wire_level()
    rows = logs.where(ok).withColumn("payload", log_payload(time_col))
    bad = logs.where(~ok).withColumn("reason", F.lit("level has no wire form"))
    return Decoded(rows, bad)


def classify_alert_records(records: DataFrame) -> DataFrame:
    """Wire alert records with the decoded fields, `empty` and `reason`.

    The listener's rules: unknown fields are ignored, a missing or null
    count or threshold reads as 0, other missing fields as NULL.  A null
    payload or the text `null` holds no alert.  A field of the wrong JSON
    kind makes the record bad.
    """
    d = parsed_records(records, settings.ALERT_FIELDS)
    v = F.col("_v")
    names = ("service", "errorCount", "threshold", "windowSizeSeconds")
    d = _with(
        d,
        _service=json_field(v, "service", "string"),
        _count=json_field(v, "errorCount", "bigint"),
        _threshold=json_field(v, "threshold", "bigint"),
        _label=json_field(v, "windowSizeSeconds", "string"),
        **{f"_{n}_kind": json_field_kind(v, n) for n in names},
    )
    d = _time_parts(d, "triggeredAt", "_trig")
    kind = {n: F.col(f"_{n}_kind") for n in names}
    threshold = F.col("_threshold")
    kinds_ok = (
        (_absent_or_null(kind["service"]) | (kind["service"] == "STRING"))
        & (_absent_or_null(kind["errorCount"]) | (kind["errorCount"] == "BIGINT"))
        & (_absent_or_null(kind["threshold"]) | ((kind["threshold"] == "BIGINT") & threshold.between(-2147483648, 2147483647)))
        & (_absent_or_null(kind["windowSizeSeconds"]) | (kind["windowSizeSeconds"] == "STRING"))
        & F.col("_trig_ok")
    )
    empty = F.col("payload").isNull() | (F.coalesce(F.is_variant_null(v), F.lit(False)) & F.col("_utf8"))
    reason = (
        F.when(empty, F.lit(None).cast("string"))
        .when(F.length(F.col("payload")) == 0, F.lit("empty payload"))
        .when(~F.col("_utf8"), F.lit("invalid utf-8"))
        .when(v.isNull(), F.lit("malformed json"))
        .when(F.col("_keys").isNull(), F.lit("not a json object"))
        .when(~kinds_ok, F.lit("field of the wrong kind"))
    )
    return _settled(
        d,
        list(records.columns),
        {
            "service": F.col("_service"),
            "errorCount": F.coalesce(F.col("_count"), F.lit(0).cast("bigint")),
            "threshold": F.coalesce(threshold, F.lit(0)).try_cast("int"),
            "windowSizeSeconds": F.col("_label"),
            "triggeredAt": F.col("_trig"),
            "empty": empty,
            "reason": reason,
        },
    )


ALERT_COLUMNS = ["service", "errorCount", "threshold", "windowSizeSeconds", "triggeredAt"]


def decode_alerts(records: DataFrame, on_error: str = "quarantine") -> Decoded:
    """Decode wire alert records leniently, one row per alert, redeliveries included."""
    c = classify_alert_records(records)
    fields = [x for x in records.columns if x != "payload"] + ALERT_COLUMNS
    if on_error == "fail":
        return Decoded(c.where(stop_on_bad(F.col("reason"), "alert")).where(~F.col("empty")).select(*fields), None)
    if on_error != "quarantine":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    rows = c.where(F.col("reason").isNull() & ~F.col("empty")).select(*fields)
    bad = c.where(F.col("reason").isNotNull()).select(*records.columns, "reason")
    return Decoded(rows, bad)


def alert_payload() -> Column:
    """Wire JSON of a typed alert: exactly its five fields, time as an array."""
    return F.to_json(
        F.struct(
            F.col("service").alias("service"),
            F.col("errorCount").cast("bigint").alias("errorCount"),
            F.col("threshold").cast("int").alias("threshold"),
            F.col("windowSizeSeconds").alias("windowSizeSeconds"),
            time_to_array(F.col("triggeredAt")).alias("triggeredAt"),
        ),
        JSON_OPTIONS,
    )


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Add `record_key` (the service) and the wire `payload` to typed alerts."""
    return alerts.withColumn("record_key", F.col("service")).withColumn("payload", alert_payload())
