"""Plain-Python statement of the service's rules, used as a brute-force check.

Each function handles one record with the standard library, the way the
service itself handles one request or one message at a time.
"""

from __future__ import annotations

import json
import re

FIELDS = ("patient_id", "modality", "study_date", "slice_thickness", "device_id")
MODALITIES = ("CT", "MRI", "US")
DECIMAL = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
NON_FINITE = re.compile(r"[+-]?(?:nan|inf|infinity)", re.IGNORECASE)
TTL_US = 86_400 * 1_000_000


def loads(text):
    """json.loads, or a marker when the text is not one JSON value."""
    try:
        return json.loads(text)
    except (ValueError, RecursionError):
        return BAD


BAD = object()


def coerce_thickness(x):
    if isinstance(x, bool):
        return (1.0 if x else 0.0), None
    if isinstance(x, (int, float)):
        try:
            return float(x), None
        except OverflowError:
            return float("inf") if x > 0 else float("-inf"), None
    if isinstance(x, str):
        s = x.strip()
        if DECIMAL.fullmatch(s) or NON_FINITE.fullmatch(s):
            return float(s), None
        return None, "float_parsing"
    return None, "float_type"


def validate(body):
    """List of (field, type) errors; empty when the body is accepted."""
    if body is None or body == "":
        return [("body", "missing")]
    obj = loads(body)
    if obj is BAD:
        return [("body", "json_invalid")]
    if obj is None:
        return [("body", "missing")]
    if not isinstance(obj, dict):
        return [("body", "model_attributes_type")]
    errors = []
    for f in FIELDS:
        if f not in obj:
            errors.append((f, "missing"))
            continue
        x = obj[f]
        if f == "modality":
            if not (isinstance(x, str) and x in MODALITIES):
                errors.append((f, "literal_error"))
        elif f == "slice_thickness":
            value, err = coerce_thickness(x)
            if err:
                errors.append((f, err))
            elif value <= 0:
                errors.append((f, "value_error"))
        elif not isinstance(x, str):
            errors.append((f, "string_type"))
    return errors


def typed_event(body):
    obj = json.loads(body)
    return tuple(coerce_thickness(obj[f])[0] if f == "slice_thickness" else obj[f] for f in FIELDS)


def decode_problem(payload: bytes):
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    obj = loads(text)
    if obj is BAD:
        return "bad_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    return None, obj


def event_key(obj, fresh):
    """(key, generated, usable) for a decoded object."""
    x = obj.get("event_id")
    if x is None or x is False or x == "" or x == [] or x == {} or (
            isinstance(x, (int, float)) and not isinstance(x, bool) and x == 0):
        return fresh, True, True
    if x is True or isinstance(x, (list, dict)):
        return None, False, False
    if isinstance(x, bool):
        return None, False, False
    if isinstance(x, int):
        return str(x), False, True
    if isinstance(x, float):
        return (str(int(x)) if x.is_integer() else repr(x)), False, True
    return x, False, True


def anchored_outcomes(rows, ledger=(), ttl_us=TTL_US):
    """rows: (order_key, key, t_us, has_keys); ledger: (key, start_us, end_us or None).

    Returns {order_key: outcome}, deciding rows of each key in (t, order_key) order.
    """
    live = {}
    for key, start, end in ledger:
        live.setdefault(key, []).append((start, end))
    expires = {}
    out = {}
    for order_key, key, t, has_keys in sorted(rows, key=lambda r: (r[2], r[0])):
        covered = any(s <= t and (e is None or t < e) for s, e in live.get(key, ()))
        if covered or (key in expires and t < expires[key]):
            out[order_key] = "duplicate"
        elif not has_keys:
            out[order_key] = "failed"
        else:
            out[order_key] = "processed"
            expires[key] = t + ttl_us
    return out
