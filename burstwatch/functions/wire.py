"""Column expressions for the wire format of logs and alerts.

A wire value is UTF-8 JSON.  Times travel as integer arrays
`[year, month, day, hour, minute, second, nanosecond]` of a zoneless
wall clock, where a zero nanosecond is left out and then a zero second
too; readers also accept ISO local date-time text.  Everything here is a
built-in Spark expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO local date-time text accepted for a time: date, `T`, hours and
# minutes, optional seconds, optional fraction of up to nine digits.
ISO_LOCAL_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$"


def payload_text(payload: Column) -> Column:
    """The payload bytes as a string; invalid UTF-8 is kept and flagged elsewhere."""
    return payload.cast("string")


def _mark(text: Column) -> Column:
    """An end mark that the text can't hold: its own digest."""
    return F.md5(text)


def parse_json_text(text: Column) -> Column:
    """Parse text into a VARIANT array whose first element is its JSON value; NULL when it isn't JSON.

    The parser stops after the first value of a text.  So the text is put into
    an array before an end mark: the mark is the second and last element only
    if the text holds exactly one value (see `single_value`).  Single quotes,
    truncation, empty text and repeated keys are invalid (for these, see `last_values`).
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), _mark(text), F.lit('"]')))


def single_value(parsed: Column, text: Column) -> Column:
    """The one value of a text parsed by `parse_json_text`; NULL when it holds none or several."""
    whole = (F.try_variant_get(parsed, "$[1]", "string") == _mark(text)) & F.try_variant_get(parsed, "$[2]", "string").isNull()
    return F.when(whole, F.try_variant_get(parsed, "$[0]", "variant"))


def last_values(text: Column, names: Sequence[str]) -> Column:
    """The fields `names` of a text that is one JSON object, as a VARIANT object; NULL for any other text.

    A key may be repeated; its last value counts.  Absent fields are null.  It is slower than
    `parse_json_text`, so it is for the texts that that one refuses.
    """
    whole = F.concat(F.lit('{"value":'), text, F.lit(',"end":"'), _mark(text), F.lit('"}'))
    fields = ", ".join(f"`{name}`: variant" for name in names)
    read = F.from_json(whole, f"`value` struct<{fields}>, `end` string", {"allowSingleQuotes": "false"})
    single = (F.json_object_keys(whole) == F.array(F.lit("value"), F.lit("end"))) & (read["end"] == _mark(text))
    return F.when(single & read["value"].isNotNull(), F.to_variant_object(read["value"]))


def json_field(v: Column, name: str, type_name: str = "variant") -> Column:
    """Field `name` of a parsed JSON object, as `type_name` (NULL when absent)."""
    return F.try_variant_get(v, f"$.{name}", type_name)


def json_field_kind(v: Column, name: str) -> Column:
    """JSON kind of field `name`: STRING, BIGINT, ARRAY<...>, VOID for null, NULL when absent."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def json_object_keys_of(v: Column) -> Column:
    """Keys of a parsed JSON object; NULL when the value is not an object."""
    return F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))


def _seconds_and_micros(t: Column) -> tuple[Column, Column]:
    secs = F.second(t)
    micros = (F.date_part(F.lit("SECOND"), t) * F.lit(1000000)).cast("bigint") % F.lit(1000000)
    return secs, micros


def time_to_array(t: Column) -> Column:
    """A TIMESTAMP_NTZ as its wire array; NULL stays NULL.

    The array holds year, month, day, hour, minute, second and nanosecond
    (microseconds times 1000).  A zero nanosecond is left out, and when it
    is, a zero second is left out too.
    """
    secs, micros = _seconds_and_micros(t)
    nanos = micros * F.lit(1000)
    full = F.array(
        F.year(t).cast("bigint"),
        F.month(t).cast("bigint"),
        F.dayofmonth(t).cast("bigint"),
        F.hour(t).cast("bigint"),
        F.minute(t).cast("bigint"),
        secs.cast("bigint"),
        nanos.cast("bigint"),
    )
    length = F.when(nanos != 0, F.lit(7)).when(secs != 0, F.lit(6)).otherwise(F.lit(5))
    return F.when(t.isNotNull(), F.slice(full, F.lit(1), length))


def time_from_array(a: Column) -> Column:
    """A wire time array (five to seven integers) as TIMESTAMP_NTZ.

    NULL when the array has another length or does not name a valid time.
    Nanoseconds are cut to microseconds.
    """
    n = F.size(a)
    second = F.coalesce(F.get(a, 5), F.lit(0))
    nano = F.coalesce(F.get(a, 6), F.lit(0))
    base = F.try_make_timestamp_ntz(
        F.get(a, 0).cast("int"),
        F.get(a, 1).cast("int"),
        F.get(a, 2).cast("int"),
        F.get(a, 3).cast("int"),
        F.get(a, 4).cast("int"),
        second.cast("int"),
    )
    ok = (n >= 5) & (n <= 7) & second.between(0, 59) & nano.between(0, 999999999)
    for i in range(5):
        ok = ok & F.get(a, i).between(-2147483648, 2147483647)
    return F.when(ok, F.timestamp_add("MICROSECOND", F.floor(nano / F.lit(1000)), base))


def time_from_iso(text: Column) -> Column:
    """ISO local date-time text as TIMESTAMP_NTZ; NULL when it is not one."""
    return F.when(text.rlike(ISO_LOCAL_DATE_TIME), text.try_cast("timestamp_ntz"))


def iso_local_text(t: Column) -> Column:
    """A TIMESTAMP_NTZ in ISO local form, seconds and fraction only when needed.

    `yyyy-MM-ddTHH:mm`, then `:ss` unless second and fraction are both zero,
    then the fraction in 3 or 6 digits, the shortest that is exact.
    """
    secs, micros = _seconds_and_micros(t)
    frac = (
        F.when(micros == 0, F.lit(""))
        .when(micros % 1000 == 0, F.concat(F.lit("."), F.lpad((micros / 1000).cast("bigint").cast("string"), 3, "0")))
        .otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    )
    tail = F.when((secs == 0) & (micros == 0), F.lit("")).otherwise(
        F.concat(F.lit(":"), F.lpad(secs.cast("string"), 2, "0"), frac)
    )
    return F.when(t.isNotNull(), F.concat(F.date_format(t, "yyyy-MM-dd'T'HH:mm"), tail))
