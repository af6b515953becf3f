"""Property tests: encoding matches a plain JSON writer and decoding inverts it."""

from __future__ import annotations

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings as hsettings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from burstwatch import settings
from burstwatch.operators import codec

text = st.one_of(st.none(), st.text(alphabet=st.characters(exclude_categories=("Cs",)), max_size=40))
moment = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(1970, 1, 1), max_value=dt.datetime(2100, 1, 1)),
    st.datetimes(min_value=dt.datetime(2026, 3, 2), max_value=dt.datetime(2026, 3, 3)).map(lambda t: t.replace(microsecond=0)),
    st.datetimes(min_value=dt.datetime(2026, 3, 2), max_value=dt.datetime(2026, 3, 3)).map(lambda t: t.replace(second=0, microsecond=0)),
)
level = st.sampled_from([None, "INFO", "WARN", "ERROR", "info", "WARN ", ""])
row = st.tuples(text, level, text, text, moment)


def py_array(t):
    if t is None:
        return None
    parts = [t.year, t.month, t.day, t.hour, t.minute, t.second, t.microsecond * 1000]
    if parts[6] == 0:
        parts.pop()
        if parts[5] == 0:
            parts.pop()
    return parts


# A \u escape preceded by an even number of backslashes, so it is an escape and not escaped text.
U_ESCAPE = re.compile(r"(?<!\\)((?:\\\\)*)\\u00([0-9a-f]{2})")


def py_payload(r):
    """The wire text a JSON writer with upper-case hex escapes gives."""
    obj = {"id": r[0], "level": r[1], "service": r[2], "message": r[3], "timestamp": py_array(r[4])}
    out = json.dumps(obj, ensure_ascii=False, separators=(",", ":"))
    return U_ESCAPE.sub(lambda m: m.group(1) + "\\u00" + m.group(2).upper(), out)


@hsettings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(row, min_size=1, max_size=60))
def test_encode_matches_json_writer_and_decode_inverts_it(spark, rows):
    seqd = [(i, 0, i, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), r[0], *r) for i, r in enumerate(rows)]
    logs = spark.createDataFrame(seqd, settings.TYPED_LOG)
    enc = codec.encode_logs(logs)
    got = {r.seq: r.payload for r in enc.rows.select("seq", "payload").collect()}
    want = {i: py_payload(r) for i, r in enumerate(rows) if r[1] is None or r[1] in settings.LEVELS}
    assert got == want
    assert {r.seq for r in enc.quarantine.collect()} == set(range(len(rows))) - set(want)
    wire = enc.rows.select(*settings.ENVELOPE_FIELDS, F.encode("payload", "UTF-8").alias("payload"))
    back = codec.decode_logs(wire)
    assert back.quarantine.count() == 0
    decoded = {r.seq: (r.id, r.level, r.service, r.message, r.timestamp) for r in back.rows.collect()}
    assert decoded == {i: rows[i] for i in want}


scalar = st.one_of(st.none(), st.booleans(), st.integers(-3, 5), st.integers(), st.floats(allow_nan=False, allow_infinity=False), text)
time_value = st.one_of(
    st.lists(st.integers(-1, 2100), min_size=0, max_size=8),
    st.lists(st.integers(0, 61), min_size=5, max_size=7),
    st.builds(lambda t, n: py_array(t)[:n] if n else py_array(t), st.datetimes(min_value=dt.datetime(1900, 1, 1)), st.integers(0, 7)),
    st.sampled_from(["2026-03-02T10:11", "2026-03-02T10:11:12.5", "2026-03-02 10:11", "2026-13-02T10:11", "x"]),
    scalar,
)
field_value = {
    "id": scalar,
    "level": st.one_of(st.sampled_from(["INFO", "WARN", "ERROR", "info", "", "1"]), st.integers(-1, 3), scalar),
    "service": scalar,
    "message": st.one_of(scalar, st.lists(st.integers(), max_size=2), st.dictionaries(st.text(max_size=3), st.integers(), max_size=2)),
    "timestamp": time_value,
    "host": scalar,
}


@st.composite
def payload(draw):
    names = draw(st.lists(st.sampled_from(list(field_value)), unique=True, max_size=6))
    obj = {n: draw(field_value[n]) for n in names}
    out = json.dumps(obj, ensure_ascii=draw(st.booleans()), indent=draw(st.sampled_from([None, 2])))
    cut = draw(st.one_of(st.none(), st.integers(0, max(len(out) - 1, 0))))
    form = draw(st.sampled_from(["object", "object", "object", "cut", "null", "array", "bytes"]))
    if form == "cut" and cut is not None:
        out = out[:cut]
    elif form == "null":
        out = draw(st.sampled_from(["null", " null ", "\nnull"]))
    elif form == "array":
        out = "[" + out + "]"
    data = out.encode("utf-8")
    if form == "bytes":
        data = draw(st.sampled_from([b"", b"\xff" + data, data[:1] + b"\xc3"]))
    return data


@hsettings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(payload(), min_size=1, max_size=80))
def test_decoding_random_payloads_matches_plain_python(spark, payloads):
    from tests.helpers import wire_df
    from tests.test_wire import Bad, py_decode_log, same

    good, bad = [], set()
    for i, p in enumerate(payloads):
        try:
            d = py_decode_log(p)
        except Bad:
            bad.add(i)
            continue
        if d is not None:
            good.append((i, *d))
    decoded = codec.decode_logs(wire_df(spark, payloads))
    got = decoded.rows.select("seq", "id", "level", "service", "message", "timestamp").collect()
    assert {r.seq for r in decoded.quarantine.collect()} == bad
    assert same({r[0]: tuple(r[1:]) for r in got}, {g[0]: g[1:] for g in good})


alert_value = {
    "service": scalar,
    "errorCount": st.one_of(st.integers(-5, 50), st.integers(), scalar),
    "threshold": st.one_of(st.sampled_from([3, 10]), st.integers(), scalar),
    "windowSizeSeconds": st.one_of(st.sampled_from(["60s", "300s"]), scalar),
    "triggeredAt": time_value,
    "windowStart": time_value,
}


@st.composite
def alert_payload(draw):
    names = draw(st.lists(st.sampled_from(list(alert_value)), unique=True, max_size=6))
    out = json.dumps({n: draw(alert_value[n]) for n in names}, separators=(",", ":"))
    form = draw(st.sampled_from(["object", "object", "object", "cut", "null", "none", "empty"]))
    if form == "cut":
        return out[: draw(st.integers(0, max(len(out) - 1, 0)))].encode("utf-8")
    return {"null": b"null", "none": None, "empty": b""}.get(form, out.encode("utf-8"))


@hsettings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(alert_payload(), min_size=1, max_size=80))
def test_alert_decoding_random_payloads_matches_plain_python(spark, payloads):
    from tests.helpers import bag, wire_df
    from tests.test_wire import Bad, py_decode_alert

    good, bad = [], set()
    for i, p in enumerate(payloads):
        try:
            d = py_decode_alert(p)
        except Bad:
            bad.add(i)
            continue
        if d is not None:
            good.append((i, *d))
    decoded = codec.decode_alerts(wire_df(spark, payloads))
    assert {r.seq for r in decoded.quarantine.collect()} == bad
    assert bag(decoded.rows.select("seq", *codec.ALERT_COLUMNS).collect()) == bag(good)
