"""Wire codecs: decoding against a plain-Python decoder, encoding round trips and text lines."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from burstwatch import settings
from burstwatch.functions.wire import iso_local_text, time_from_array, time_to_array
from burstwatch.operators import alerts, codec
from burstwatch.sources.tables import read_table
from tests.helpers import bag, norm, wire_df

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$")


class Bad(Exception):
    pass


def _int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def py_time(v):
    if v is None:
        return None
    if isinstance(v, list):
        if not (5 <= len(v) <= 7) or not all(_int(x) for x in v):
            raise Bad("time")
        y, mo, d, h, mi = v[:5]
        s = v[5] if len(v) > 5 else 0
        n = v[6] if len(v) > 6 else 0
        if not 0 <= n <= 999_999_999:
            raise Bad("time")
        try:
            return dt.datetime(y, mo, d, h, mi, s, n // 1000)
        except (ValueError, OverflowError):
            raise Bad("time")
    if isinstance(v, str) and ISO.match(v):
        head, _, frac = v.partition(".")
        try:
            base = dt.datetime.fromisoformat(head)
        except ValueError:
            raise Bad("time")
        return base.replace(microsecond=int((frac + "000000")[:6])) if frac else base
    raise Bad("time")


def py_object(payload):
    """The decoded JSON object, None for a null event, or Bad."""
    if payload is None or len(payload) == 0:
        raise Bad("empty")
    try:
        text = bytes(payload).decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        raise Bad("json")
    if obj is None:
        return None
    if not isinstance(obj, dict):
        raise Bad("object")
    return obj


class AnyText:
    """Stands for the text of a non-text JSON value, whose spelling is not checked."""


def py_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    return AnyText()


def py_alert_text(v):
    if v is None or isinstance(v, str):
        return v
    raise Bad("kind")


def same(got: dict, want: dict) -> bool:
    """Decoded rows by seq agree, fields standing for any text excepted."""
    if set(got) != set(want):
        return False
    return all(
        all(isinstance(w, AnyText) or norm(g) == norm(w) for g, w in zip(got[k], want[k])) for k in want
    )


def py_decode_log(payload):
    obj = py_object(payload)
    if obj is None:
        return None
    if set(obj) - set(settings.LOG_FIELDS):
        raise Bad("field")
    level = obj.get("level")
    if _int(level) and 0 <= level <= 2:
        level = settings.LEVELS[level]
    elif level is not None and level not in settings.LEVELS:
        raise Bad("level")
    return (py_text(obj.get("id")), level, py_text(obj.get("service")), py_text(obj.get("message")), py_time(obj.get("timestamp")))


def py_decode_alert(payload):
    if payload is None:
        return None
    obj = py_object(payload)
    if obj is None:
        return None

    def num(name, lo=None, hi=None):
        v = obj.get(name)
        if v is None:
            return 0
        if not _int(v) or (lo is not None and not lo <= v <= hi):
            raise Bad("kind")
        return v

    return (
        py_alert_text(obj.get("service")),
        num("errorCount"),
        num("threshold", -(2**31), 2**31 - 1),
        py_alert_text(obj.get("windowSizeSeconds")),
        py_time(obj.get("triggeredAt")),
    )


def _brute(records, decode):
    good, bad, empty = [], set(), set()
    for r in records:
        try:
            d = decode(r.payload)
        except Bad:
            bad.add(r.seq)
            continue
        if d is None:
            empty.add(r.seq)
        else:
            good.append((r.seq, *d))
    return good, bad, empty


@pytest.mark.parametrize("table", ["raw_log_records", "error_log_records"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_log_decoding_matches_plain_python(spark, request, table, folder):
    records = read_table(spark, request.getfixturevalue(folder), table)
    good, bad, empty = _brute(records.collect(), py_decode_log)
    decoded = codec.decode_logs(records)
    got = decoded.rows.select("seq", "id", "level", "service", "message", "timestamp").collect()
    assert same({r[0]: tuple(r[1:]) for r in got}, {g[0]: g[1:] for g in good})
    assert len(got) == len(good)
    assert {r.seq for r in decoded.quarantine.collect()} == bad
    assert records.count() == len(good) + len(bad) + len(empty)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_alert_decoding_matches_plain_python(spark, request, folder):
    records = read_table(spark, request.getfixturevalue(folder), "alert_records")
    good, bad, empty = _brute(records.collect(), py_decode_alert)
    decoded = codec.decode_alerts(records)
    got = decoded.rows.select("seq", *codec.ALERT_COLUMNS).collect()
    assert bag(got) == bag(good)
    assert {r.seq for r in decoded.quarantine.collect()} == bad


def test_strict_decoding_stops_at_a_bad_record(spark):
    # Made-up payloads for the test; the second is truncated.
    records = wire_df(spark, ['{"id":"1","level":"INFO"}', '{"id":"2","lev'])
    with pytest.raises(Exception, match="undecodable log record at seq 1"):
        codec.decode_logs(records, on_error="fail").rows.collect()
    ok = wire_df(spark, ['{"id":"1","level":"INFO"}', " null "])
    assert [r.id for r in codec.decode_logs(ok, on_error="fail").rows.collect()] == ["1"]


def test_dirty_log_records(spark):
    # Made-up payloads covering each kind of bad input.
    payloads = [
        None, b"", b"\xff\xfe{}", "null", "{}", '{"id":"1"', "{'id':'1'}", "[1]",
        '{"id":"1","host":"h"}', '{"level":"info"}', '{"level":3}', '{"level":1}',
        '{"timestamp":"2026-03-02T10:11:12.5"}', '{"timestamp":[2026,3,2,10,11,12,999999999]}',
        '{"timestamp":[2026,3,2]}', '{"timestamp":"yesterday"}', '{\n  "message" : "a\\u00e9\\n"\n}',
    ]
    d = codec.decode_logs(wire_df(spark, payloads))
    bad = {r.seq: r.reason for r in d.quarantine.collect()}
    assert sorted(bad) == [0, 1, 2, 5, 6, 7, 8, 9, 10, 14, 15]
    rows = {r.seq: r for r in d.rows.collect()}
    assert sorted(rows) == [4, 11, 12, 13, 16]
    assert rows[11].level == "WARN"
    assert norm(rows[12].timestamp) == "2026-03-02T10:11:12.500000"
    assert norm(rows[13].timestamp) == "2026-03-02T10:11:12.999999"
    assert rows[16].message == "aé\n"


def test_time_arrays_drop_zero_tails(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 3, 2, 0, 5),), (dt.datetime(2026, 3, 2, 0, 5, 7),), (dt.datetime(2026, 3, 2, 0, 5, 0, 1),), (None,)],
        "t timestamp_ntz",
    )
    arrays = [r[0] for r in df.select(time_to_array(F.col("t"))).collect()]
    assert arrays == [[2026, 3, 2, 0, 5], [2026, 3, 2, 0, 5, 7], [2026, 3, 2, 0, 5, 0, 1000], None]
    back = df.select(F.col("t"), time_from_array(time_to_array(F.col("t"))).alias("b")).collect()
    assert all(r.t == r.b for r in back)


def test_encoded_log_example(spark):
    logs = spark.createDataFrame(
        [("e1", "ERROR", "a", None, dt.datetime(2026, 3, 2, 0, 5)), ("e2", "INFO", 'q"\\\t\x01é', "x", None)],
        "id string, level string, service string, message string, event_time timestamp_ntz",
    )
    got = [r.p for r in logs.select(codec.log_payload().alias("p")).collect()]
    assert got[0] == '{"id":"e1","level":"ERROR","service":"a","message":null,"timestamp":[2026,3,2,0,5]}'
    assert got[1] == '{"id":"e2","level":"INFO","service":"q\\"\\\\\\t\\u0001é","message":"x","timestamp":null}'


def test_log_encoding_round_trips(spark, sf001):
    logs = read_table(spark, sf001, "app_logs")
    enc = codec.encode_logs(logs)
    assert enc.rows.count() + enc.quarantine.count() == logs.count()
    assert enc.quarantine.where(F.col("level").isin(*settings.LEVELS) | F.col("level").isNull()).count() == 0
    wire = enc.rows.select("seq", "topic_partition", "partition_offset", "record_ts", "record_key", F.encode("payload", "UTF-8").alias("payload"))
    back = codec.decode_logs(wire)
    assert back.quarantine.count() == 0
    cols = ["seq", "id", "level", "service", "message"]
    assert bag(back.rows.select(*cols, "timestamp").collect()) == bag(enc.rows.select(*cols, "event_time").collect())


def test_alert_encoding_round_trips(spark, sf001):
    decoded = codec.decode_alerts(read_table(spark, sf001, "alert_records")).rows
    enc = codec.encode_alerts(decoded)
    assert all(list(json.loads(r.payload)) == list(settings.ALERT_FIELDS) for r in enc.collect())
    wire = enc.select("seq", "topic_partition", "partition_offset", "record_ts", "record_key", F.encode("payload", "UTF-8").alias("payload"))
    again = codec.decode_alerts(wire).rows.select("seq", *codec.ALERT_COLUMNS)
    assert bag(again.collect()) == bag(decoded.select("seq", *codec.ALERT_COLUMNS).collect())


def test_notification_line(spark):
    df = spark.createDataFrame(
        [("pay", 4, 3, "60s", dt.datetime(2026, 3, 2, 10, 0)), (None, 0, 0, None, dt.datetime(2026, 3, 2, 10, 0, 1, 500000)),
         ("x", 5, 3, "60s", dt.datetime(2026, 3, 2, 10, 0, 1, 123456))],
        "service string, errorCount bigint, threshold int, windowSizeSeconds string, triggeredAt timestamp_ntz",
    )
    lines = [r.line for r in alerts.alert_notify(df).collect()]
    assert lines[0] == "ALERT RECEIVED — service: 'pay' had 4 errors in a 60ss window (threshold: 3). Triggered at: 2026-03-02T10:00"
    assert lines[1] == "ALERT RECEIVED — service: 'null' had 0 errors in a nulls window (threshold: 0). Triggered at: 2026-03-02T10:00:01.500"
    assert lines[2].endswith("Triggered at: 2026-03-02T10:00:01.123456")
    iso = df.select(iso_local_text(F.col("triggeredAt")).alias("i")).collect()
    assert [r.i for r in iso] == ["2026-03-02T10:00", "2026-03-02T10:00:01.500", "2026-03-02T10:00:01.123456"]


def test_dirty_alert_records(spark):
    # Made-up alert payloads covering the listener's lenient rules and each kind of bad input.
    payloads = [
        '{"service":"pay","errorCount":4,"threshold":3,"windowSizeSeconds":"60s","triggeredAt":[2026,3,2,10,0,1,500000000]}',
        '{"service":"pay","windowStart":[2026,3,2,10,0],"triggeredAt":"2026-03-02T10:00:01.5"}',
        "null",
        None,
        "",
        '{"service":"pay","errorCount":"4"}',
        '{"service":7}',
        '{"threshold":3000000000}',
        '{"service":"pay","errorCo',
    ]
    d = codec.decode_alerts(wire_df(spark, payloads))
    rows = {r.seq: r for r in d.rows.collect()}
    assert sorted(rows) == [0, 1]
    assert (rows[0].errorCount, rows[0].threshold, rows[0].windowSizeSeconds) == (4, 3, "60s")
    assert (rows[1].errorCount, rows[1].threshold, rows[1].windowSizeSeconds) == (0, 0, None)
    assert rows[0].triggeredAt == rows[1].triggeredAt == dt.datetime(2026, 3, 2, 10, 0, 1, 500000)
    assert sorted(r.seq for r in d.quarantine.collect()) == [4, 5, 6, 7, 8]
    with pytest.raises(Exception, match="undecodable alert record at seq [45678]:"):
        codec.decode_alerts(wire_df(spark, payloads), on_error="fail").rows.collect()
