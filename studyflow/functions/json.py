"""Strict JSON parsing as Spark column expressions.

Bodies and payloads are parsed into ``VARIANT`` so a value keeps its JSON
type: ``7`` stays a number and ``"7"`` a string, and ``null`` differs from an
absent key. The parse follows Python's ``json.loads`` rules, which the service
applies to what it receives:

* exactly one JSON value, with surrounding white space allowed; trailing text fails;
* bare ``NaN``, ``Infinity`` and ``-Infinity`` tokens are numbers, other
  spellings (``+Infinity``, ``INF``, ``nan``) fail;
* single quotes, comments, leading zeros and raw control characters fail;
* a repeated key keeps its last value.

Trailing text is caught by parsing ``[<text>,<h>]`` where ``h`` is a 64-bit hash
of the text: the array must have exactly two elements and the second must be
``h``. Anything the text appends would break the array or displace ``h``.
Everything runs inside the JVM; no Python code touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parser settings matching the accepted grammar (Spark's defaults allow single quotes).
PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# A JSON string literal, written so the regex engine does not recurse per character.
STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Non-finite spellings the JVM parser accepts but the JSON rules above reject.
LENIENT_TOKENS = r"\+Infinity|[+-]INF"


def _lenient_token(text: Column) -> Column:
    """True when text holds a non-finite token spelling outside of string literals."""
    suspicious = text.contains("INF") | text.contains("+Infinity")
    outside = F.regexp_replace(text, STRING_LITERAL, '""')
    return F.when(suspicious, outside.rlike(LENIENT_TOKENS)).otherwise(F.lit(False))


def _wrap(text: Column, tag: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(","), tag.cast("string"), F.lit("]"))


def _unwrap(text: Column, tag: Column, wrapped: Column) -> Column:
    intact = (F.size(wrapped) == 2) & (F.try_variant_get(wrapped[1], "$", "bigint") == tag)
    return F.when(intact & ~_lenient_token(text), wrapped[0])


# First non-blank character of a JSON text that is an object.
OBJECT_START = r"^[ \t\n\r]*\{"


def with_json(df, text_col: str, name: str = "v"):
    """Add the parsed value as column ``name`` and ``<name>_is_object``.

    The text is parsed once in a projection; the result passes through a
    generator, which keeps the optimizer from copying the parse into filters
    pushed below it. Whether the value is an object is read off the text,
    which is exact once the text is known to be valid JSON.
    """
    text = F.col(text_col)
    staged = df.withColumn("_tag", F.xxhash64(text)).withColumn(
        "_wrapped", F.from_json(_wrap(text, F.col("_tag")), "array<variant>", PARSE_OPTIONS))
    value = _unwrap(text, F.col("_tag"), F.col("_wrapped"))
    out = staged.select(*df.columns, F.explode(F.array(value)).alias(name))
    return out.withColumn(f"{name}_is_object", F.coalesce(F.col(name).isNotNull() & text.rlike(OBJECT_START),
                                                          F.lit(False)))


def barrier(df):
    """Pass ``df`` through a generator so later filters are not pushed into its projections."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def field(v: Column, name: str) -> Column:
    """The value of top-level key ``name`` as VARIANT; SQL NULL when absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def type_name(v: Column) -> Column:
    """Spark's type name of a variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, ARRAY<..>, OBJECT<..>."""
    return F.schema_of_variant(v)


def kind(v: Column, t: Column | None = None) -> Column:
    """JSON kind of a variant value: absent, null, string, number, boolean, array or object.

    ``t`` is the value's :func:`type_name` when already computed.
    """
    t = type_name(v) if t is None else t
    return (
        F.when(v.isNull(), F.lit("absent"))
        .when(t == "VOID", F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"),
              F.lit("number"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("other"))
    )


def string_value(v: Column) -> Column:
    """The text of a JSON string; NULL for every other kind."""
    return F.when(type_name(v) == "STRING", F.try_variant_get(v, "$", "string"))


def number_value(v: Column) -> Column:
    """A JSON number as a double (NaN and infinities kept); NULL for every other kind."""
    return F.when(kind(v) == "number", F.try_variant_get(v, "$", "double"))


def object_size(v: Column) -> Column:
    """Number of distinct keys of a JSON object."""
    return F.size(F.try_variant_get(v, "$", "map<string,variant>"))


def decode_utf8(payload: Column) -> Column:
    """Payload bytes as text when they are valid UTF-8; NULL otherwise."""
    return F.try_validate_utf8(payload.cast("string"))


def long_integer(text: Column, name: str) -> Column:
    """The digits of top-level ``name`` in a JSON object, where the text holds a number too long for a decimal.

    A variant keeps such an integer as a double, which would make different ones equal.
    """
    value = F.from_json(text, f"{name} string", PARSE_OPTIONS)[name]
    return F.when(text.rlike("[0-9]{39}") & value.rlike(r"^-?[0-9]+\z"), value)


# The parts of a JSON text: string literals, numbers, and what lies between them.
JSON_TOKEN = rf'({STRING_LITERAL}|-?[0-9][-+.0-9eE]*|[^"0-9-]+|-)'


def canonical_json(v: Column) -> Column:
    """Text of a value that is equal for equal contents: keys sorted, as a variant keeps them, and numbers by value at any depth."""
    def token(text: Column) -> Column:
        decimal, double = text.try_cast("decimal(38,12)"), text.try_cast("double")
        # The decimal keeps long integers apart, the double numbers with more decimals than it has.
        number = F.when(decimal.cast("double") == double, decimal.cast("string")).otherwise(double.cast("string"))
        return F.when(text.rlike("^-?[0-9]"), number).otherwise(text)

    return F.array_join(F.transform(F.regexp_extract_all(F.to_json(v), F.lit(JSON_TOKEN), 1), token), "")


def with_fields(df, v_col: str, names) -> object:
    """Add per top-level key ``k``: ``raw_k`` (VARIANT or NULL), ``type_k`` and ``kind_k``.

    Each lookup and each type name is computed once, in its own projection,
    so the many rules that test a field's kind share one evaluation.
    """
    v = F.col(v_col)
    looked_up = df.select("*", *[field(v, n).alias(f"raw_{n}") for n in names])
    typed = looked_up.select("*", *[type_name(F.col(f"raw_{n}")).alias(f"type_{n}") for n in names])
    return typed.select("*", *[kind(F.col(f"raw_{n}"), F.col(f"type_{n}")).alias(f"kind_{n}") for n in names])


def scalar_values(name: str) -> list:
    """Typed views of field ``name`` after :func:`with_fields`: str_, num_ and bool_ columns."""
    raw, k = F.col(f"raw_{name}"), F.col(f"kind_{name}")
    return [
        F.when(k == "string", F.try_variant_get(raw, "$", "string")).alias(f"str_{name}"),
        F.when(k == "number", F.try_variant_get(raw, "$", "double")).alias(f"num_{name}"),
        F.when(k == "boolean", F.try_variant_get(raw, "$", "boolean")).alias(f"bool_{name}"),
    ]
