"""Coercion of ``slice_thickness`` and checks of ``study_date``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_TEXT = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
# Non-finite spellings accepted in strings, any case.
NON_FINITE_TEXT = r"^(?i)[+-]?(?:nan|inf|infinity)$"
# Surrounding white space, Unicode-aware.
EDGE_SPACE = r"(?U)^\s+|\s+$"


def _string_to_double(s: Column) -> Column:
    trimmed = F.regexp_replace(s, EDGE_SPACE, "")
    lowered = F.lower(trimmed)
    negative = trimmed.startswith("-")
    return (
        F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))
        .when(trimmed.rlike(NON_FINITE_TEXT) & lowered.contains("nan"), F.lit(float("nan")))
        .when(trimmed.rlike(NON_FINITE_TEXT) & negative, F.lit(float("-inf")))
        .when(trimmed.rlike(NON_FINITE_TEXT), F.lit(float("inf")))
    )


def thickness_from(k: Column, text: Column, number: Column, flag: Column) -> tuple[Column, Column]:
    """(value, error) of a slice_thickness from its kind and typed views.

    Numbers become doubles, booleans 1.0 / 0.0, numeric strings are parsed.
    ``error`` is ``missing`` (absent), ``float_type`` (null, array, object) or
    ``float_parsing`` (a string that is not a number); NULL when a value results.
    The sign is not checked here.
    """
    parsed = _string_to_double(text)
    value = (
        F.when(k == "number", number)
        .when(k == "boolean", F.when(flag, F.lit(1.0)).otherwise(F.lit(0.0)))
        .when(k == "string", parsed)
    )
    error = (
        F.when(k == "absent", F.lit("missing"))
        .when(k.isin("null", "array", "object", "other"), F.lit("float_type"))
        .when((k == "string") & parsed.isNull(), F.lit("float_parsing"))
    )
    return value, error


# Exactly ten ASCII characters shaped yyyy-MM-dd (\z: no trailing newline).
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def date_shape_ok(s: Column) -> Column:
    return F.coalesce(s.rlike(DATE_SHAPE), F.lit(False))


def date_ok(s: Column) -> Column:
    """True when ``s`` is written yyyy-MM-dd and names a real proleptic Gregorian date."""
    year = F.substring(s, 1, 4).try_cast("int")
    month = F.substring(s, 6, 2).try_cast("int")
    day = F.substring(s, 9, 2).try_cast("int")
    parsed = F.try_to_date(s, "yyyy-MM-dd")
    exact = (F.year(parsed) == year) & (F.month(parsed) == month) & (F.dayofmonth(parsed) == day)
    return date_shape_ok(s) & F.coalesce(exact, F.lit(False))
