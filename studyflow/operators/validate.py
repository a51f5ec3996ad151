"""Validation of landed request bodies against the event schema and its rules.

A body is accepted when it is one JSON object in which ``patient_id``,
``study_date`` and ``device_id`` are strings, ``modality`` is exactly one of
CT, MRI or US, and ``slice_thickness`` coerces to a double that is not <= 0
(NaN and +inf pass). Every failing field is reported, in declared order, with
the error names clients of the service already know:

    missing, string_type, literal_error, float_type, float_parsing, value_error,
    and for the body as a whole missing, json_invalid, model_attributes_type.

All of it is row-local: no shuffle happens here, and the body is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyflow import schemas
from studyflow.functions.coerce import date_ok, date_shape_ok, thickness_from
from studyflow.functions.json import barrier, scalar_values, with_fields, with_json

ERROR_TYPE = "array<struct<field:string,type:string>>"


def _error(name: str, err: Column) -> Column:
    return F.when(err.isNotNull(), F.struct(F.lit(name).alias("field"), err.alias("type")))


def validated(requests: DataFrame, keep_value: bool = False) -> DataFrame:
    """Requests with their validation result and typed fields.

    Adds ``accepted``, ``error_count``, ``errors`` (field, type) in declared
    order, ``schema_ok`` (types usable, rules not yet applied), ``has_thickness``,
    ``thickness_value``, ``thickness_error`` and typed
    ``patient_id``, ``modality``, ``study_date``, ``slice_thickness``,
    ``device_id`` (NULL where a field is unusable). The parsed body ``v`` is
    kept only on request.
    """
    base = ["request_id", "received_at", "body"]
    parsed = with_fields(with_json(requests.select(*base), "body", "v"), "v", schemas.EVENT_FIELDS)
    views = parsed.select(
        "*",
        F.coalesce(F.col("body").isNull() | (F.col("body") == ""), F.lit(False)).alias("empty_body"),
        F.is_variant_null(F.col("v")).alias("v_null"),
        *[c for f in schemas.EVENT_FIELDS for c in scalar_values(f)],
    )
    value, error = thickness_from(F.col("kind_slice_thickness"), F.col("str_slice_thickness"),
                                  F.col("num_slice_thickness"), F.col("bool_slice_thickness"))
    kinds = views.select("*", value.alias("thickness_value"), error.alias("thickness_error"))
    body_error = (
        F.when(F.col("empty_body"), F.lit("missing"))
        .when(F.col("v").isNull(), F.lit("json_invalid"))
        .when(F.col("v_null"), F.lit("missing"))
        .when(~F.col("v_is_object"), F.lit("model_attributes_type"))
    )

    def string_error(f: str) -> Column:
        k = F.col(f"kind_{f}")
        return F.when(k == "absent", F.lit("missing")).when(k != "string", F.lit("string_type"))

    modality_ok = F.coalesce(F.col("str_modality").isin(*schemas.MODALITIES), F.lit(False))
    modality_error = (F.when(F.col("kind_modality") == "absent", F.lit("missing"))
                      .when(~modality_ok, F.lit("literal_error")))
    thick_error = F.coalesce(
        F.col("thickness_error"),
        F.when(F.col("thickness_value") <= 0, F.lit("value_error")),
    )
    field_errors = F.array_compact(F.array(
        _error("patient_id", string_error("patient_id")),
        _error("modality", modality_error),
        _error("study_date", string_error("study_date")),
        _error("slice_thickness", thick_error),
        _error("device_id", string_error("device_id")),
    ))
    errors = F.when(body_error.isNotNull(), F.array(_error("body", body_error))).otherwise(field_errors)
    schema_ok = (
        body_error.isNull()
        & (F.col("kind_patient_id") == "string") & (F.col("kind_modality") == "string")
        & (F.col("kind_study_date") == "string") & (F.col("kind_device_id") == "string")
        & F.col("thickness_value").isNotNull()
    )
    out = kinds.select(
        *base, *(["v"] if keep_value else []),
        errors.cast(ERROR_TYPE).alias("errors"),
        F.coalesce(schema_ok, F.lit(False)).alias("schema_ok"),
        (body_error.isNull() & (F.col("kind_slice_thickness") != "absent")).alias("has_thickness"),
        "thickness_value", "thickness_error",
        F.col("str_patient_id").alias("patient_id"),
        F.col("str_modality").alias("modality"),
        F.col("str_study_date").alias("study_date"),
        F.col("thickness_value").alias("slice_thickness"),
        F.col("str_device_id").alias("device_id"),
    )
    out = out.withColumn("error_count", F.size("errors")).withColumn("accepted", F.col("error_count") == 0)
    return barrier(out)


def validate_events(requests: DataFrame) -> DataFrame:
    """Split requests into accepted and rejected: request_id, accepted, error_count."""
    return validated(requests).select("request_id", "accepted", F.col("error_count").cast("int"))


def enforce_schema(requests: DataFrame) -> DataFrame:
    """Requests whose five fields have usable JSON types, typed; rules not applied."""
    return validated(requests).where("schema_ok").select("request_id", *schemas.EVENT_FIELDS)


def coerce_thickness(requests: DataFrame) -> DataFrame:
    """Each object body's slice_thickness coerced to a double, or the coercion error."""
    return (validated(requests).where("has_thickness")
            .select("request_id", F.col("thickness_value").alias("thickness"),
                    F.col("thickness_error").alias("error")))


def filter_modality(requests: DataFrame) -> DataFrame:
    """Schema-valid requests whose modality is exactly CT, MRI or US."""
    return enforce_schema(requests).where(F.col("modality").isin(*schemas.MODALITIES))


def filter_thickness(requests: DataFrame) -> DataFrame:
    """Schema-valid requests whose thickness is not <= 0 (NaN and +inf kept)."""
    return enforce_schema(requests).where(~F.coalesce(F.col("slice_thickness") <= 0, F.lit(False)))


def project_event(requests: DataFrame) -> DataFrame:
    """Accepted requests as typed events: request_id and the five fields in declared order."""
    return validated(requests).where("accepted").select("request_id", *schemas.EVENT_FIELDS)


def reject_requests(requests: DataFrame) -> DataFrame:
    """One row per failing field of each rejected request, numbered in declared order."""
    return (validated(requests).where(~F.col("accepted"))
            .select("request_id", "body", F.posexplode("errors").alias("pos", "err"))
            .select("request_id", (F.col("pos") + 1).cast("int").alias("seq"),
                    F.col("err.field").alias("field"), F.col("err.type").alias("type"), "body"))


def check_study_date(requests: DataFrame) -> DataFrame:
    """Accepted requests with date_ok: study_date written yyyy-MM-dd and a real date."""
    return (validated(requests).where("accepted")
            .select("request_id", "study_date", date_ok(F.col("study_date")).alias("date_ok")))


def study_date_quality_label(study_date: Column) -> Column:
    return (F.when(date_ok(study_date), F.lit("valid"))
            .when(date_shape_ok(study_date), F.lit("bad_date"))
            .otherwise(F.lit("other")))
