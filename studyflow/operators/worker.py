"""The worker's view of each delivery: decoded payload, dedup key and event fields.

A payload is usable when it decodes to a JSON object. Its key comes from
``event_id``: a falsy value (absent, null, false, a zero number, "", [] or {})
gets a fresh key derived from the delivery, a string is kept as is, an integer
becomes its digits (so 7 and "7" are one key), and true or a non-empty array or
object cannot be stored as a key, which fails the delivery. Processing needs
the keys ``patient_id`` and ``modality`` to be present; their values may be
anything, null included.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyflow import schemas
from studyflow.functions.json import barrier, long_integer, scalar_values, with_fields
from studyflow.functions.keys import fresh_key
from studyflow.operators.messages import decode_payloads

WORKER_COLUMNS = [
    "problem", "id_kind", "event_id", "id_generated", "usable", "has_keys",
    "patient_id", "modality", "study_date", "slice_thickness", "device_id",
]


DECODED_FIELDS = ("event_id",) + schemas.EVENT_FIELDS


def with_event_fields(decoded: DataFrame, fresh: Column, keep_value: bool = False) -> DataFrame:
    """Add key and event columns to rows carrying ``v`` (the decoded object) and ``problem``.

    ``fresh`` is the generated key used when ``event_id`` is falsy. Every field
    is looked up and typed once (see :func:`studyflow.functions.json.with_fields`).
    """
    dropped = ("payload",) if keep_value else ("payload", "v")
    source_columns = [c for c in decoded.columns if c not in dropped]
    digits = long_integer(F.col("payload").cast("string"), "event_id")
    fields = with_fields(decoded.withColumn("_id_digits", digits).drop("payload"), "v", DECODED_FIELDS)
    raw_id, id_kind = F.col("raw_event_id"), F.col("kind_event_id")
    views = fields.select(
        "*", *scalar_values("event_id"),
        F.when(id_kind == "array", F.size(F.try_variant_get(raw_id, "$", "array<variant>"))).alias("_id_len"),
        F.when(id_kind == "object", F.size(F.try_variant_get(raw_id, "$", "map<string,variant>"))).alias("_id_keys"),
        *[F.when(F.col(f"kind_{f}") == "string", F.try_variant_get(F.col(f"raw_{f}"), "$", "string")).alias(f)
          for f in schemas.STRING_FIELDS + ("modality",)],
        F.when(F.col("kind_slice_thickness") == "number",
               F.try_variant_get(F.col("raw_slice_thickness"), "$", "double")).alias("slice_thickness"),
    )
    falsy = (
        id_kind.isin("absent", "null")
        | ((id_kind == "boolean") & ~F.col("bool_event_id"))
        | ((id_kind == "number") & (F.col("num_event_id") == 0))
        | ((id_kind == "string") & (F.col("str_event_id") == ""))
        | ((id_kind == "array") & (F.col("_id_len") == 0))
        | ((id_kind == "object") & (F.col("_id_keys") == 0))
    )
    unusable = ~falsy & (((id_kind == "boolean") & F.col("bool_event_id")) | id_kind.isin("array", "object", "other"))
    id_text = F.when((id_kind == "number") & F.col("_id_digits").isNotNull(), F.col("_id_digits")).when(
        id_kind.isin("string", "number"), F.try_variant_get(raw_id, "$", "string"))
    present = reduce(operator.and_, [F.col(f"raw_{k}").isNotNull() for k in schemas.REQUIRED_KEYS])
    ok = F.col("problem").isNull()
    generated = ok & F.coalesce(falsy, F.lit(False))
    usable = ok & ~F.coalesce(unusable, F.lit(False))
    out = views.select(
        *source_columns,
        F.when(ok, id_kind).alias("id_kind"),
        usable.alias("usable"),
        generated.alias("id_generated"),
        F.when(generated, fresh).when(usable, id_text).alias("event_id"),
        (ok & F.coalesce(present, F.lit(False))).alias("has_keys"),
        *schemas.STRING_FIELDS, "modality", "slice_thickness",
    )
    return barrier(out)


def decode_deliveries(deliveries: DataFrame, keep_value: bool = False, fresh: Column | None = None) -> DataFrame:
    """Deliveries with the worker's decoded columns (see module doc).

    The payload is dropped; the decoded object ``v`` is kept only on request.
    ``fresh`` overrides the generated key (default: derived from delivery_id and attempt).
    """
    decoded = decode_payloads(deliveries)
    if fresh is None:
        fresh = fresh_key("delivery", F.col("delivery_id"), F.col("attempt"))
    return with_event_fields(decoded, fresh, keep_value)


def assign_event_id(deliveries: DataFrame) -> DataFrame:
    """Each decodable delivery's key: delivery_id, attempt, event_id, id_generated, usable."""
    return (decode_deliveries(deliveries).where(F.col("problem").isNull())
            .select("delivery_id", "attempt", "event_id", "id_generated", "usable"))


def process_events(deliveries: DataFrame) -> DataFrame:
    """Deliveries with a usable key: their key, patient, modality and whether both keys are present."""
    return (decode_deliveries(deliveries).where("usable")
            .select("delivery_id", "attempt", "event_id", "patient_id", "modality",
                    F.col("has_keys").alias("ok")))
