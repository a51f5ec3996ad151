"""Column expressions shared by the operators."""

from studyflow.functions.coerce import date_ok, date_shape_ok
from studyflow.functions.json import (
    PARSE_OPTIONS,
    canonical_json,
    decode_utf8,
    field,
    kind,
    number_value,
    object_size,
    string_value,
    type_name,
    with_json,
)
from studyflow.functions.keys import fresh_key

__all__ = [
    "PARSE_OPTIONS", "canonical_json", "date_ok", "date_shape_ok", "decode_utf8",
    "field", "fresh_key", "kind", "number_value", "object_size",
    "string_value", "type_name", "with_json",
]
