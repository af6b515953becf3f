"""Column expressions shared by the jobs: wire time arrays, JSON fields, text lines."""

from burstwatch.functions.wire import (
    iso_local_text,
    json_field,
    json_field_kind,
    json_object_keys_of,
    parse_json_text,
    single_value,
    payload_text,
    time_from_array,
    time_from_iso,
    time_to_array,
)

__all__ = [
    "iso_local_text",
    "json_field",
    "json_field_kind",
    "json_object_keys_of",
    "parse_json_text",
    "single_value",
    "payload_text",
    "time_from_array",
    "time_from_iso",
    "time_to_array",
]
