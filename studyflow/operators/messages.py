"""Message encoding and decoding.

Accepted events travel as UTF-8 JSON objects holding exactly the five declared
fields. Delivered payloads are checked in three steps: valid UTF-8, exactly one
JSON value (see :mod:`studyflow.functions.json`), and an object at the top.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyflow.functions.json import decode_utf8, object_size, with_json


def _number_text(x: Column) -> Column:
    """A double as a JSON number token; non-finite values use the NaN / Infinity tokens."""
    return (F.when(F.isnan(x), F.lit("NaN"))
            .when(x == float("inf"), F.lit("Infinity"))
            .when(x == float("-inf"), F.lit("-Infinity"))
            .otherwise(x.cast("string")))


def encode_event(patient_id: Column, modality: Column, study_date: Column,
                 slice_thickness: Column, device_id: Column) -> Column:
    """UTF-8 bytes of ``{"patient_id":..,"modality":..,"study_date":..,"slice_thickness":..,"device_id":..}``.

    Strings are escaped by ``to_json``; the thickness is written as a number
    token so that decoding gives back the same double.
    """
    head = F.to_json(F.struct(patient_id.alias("patient_id"), modality.alias("modality"),
                              study_date.alias("study_date")), {"ignoreNullFields": "false"})
    tail = F.to_json(F.struct(device_id.alias("device_id")), {"ignoreNullFields": "false"})
    number = _number_text(slice_thickness)
    text = F.concat(head.substr(F.lit(1), F.length(head) - 1), F.lit(',"slice_thickness":'), number,
                    F.lit(","), tail.substr(F.lit(2), F.length(tail)))
    return F.encode(text, "UTF-8")


def encode_messages(events: DataFrame) -> DataFrame:
    """Typed events (request_id + five fields) to (request_id, payload)."""
    return events.select("request_id", encode_event_columns(events).alias("payload"))


def encode_event_columns(events: DataFrame) -> Column:
    return encode_event(F.col("patient_id"), F.col("modality"), F.col("study_date"),
                        F.col("slice_thickness"), F.col("device_id"))


def decode_payloads(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``v`` (the decoded object, NULL unless usable) and ``problem``.

    ``problem`` is ``bad_utf8``, ``bad_json``, ``not_object`` or NULL.
    """
    texted = df.withColumn("_text", decode_utf8(F.col(payload_col)))
    parsed = with_json(texted, "_text", "_value")
    problem = (F.when(F.col("_text").isNull(), F.lit("bad_utf8"))
               .when(F.col("_value").isNull(), F.lit("bad_json"))
               .when(~F.col("_value_is_object"), F.lit("not_object")))
    return (parsed.withColumn("problem", problem)
            .withColumn("v", F.when(F.col("problem").isNull(), F.col("_value")))
            .drop("_text", "_value", "_value_is_object"))


def decode_messages(deliveries: DataFrame) -> DataFrame:
    """Classify each delivery's payload: delivery_id, attempt, problem, key_count."""
    decoded = decode_payloads(deliveries.select("delivery_id", "attempt", "payload"))
    return decoded.select("delivery_id", "attempt", "problem",
                          F.when(F.col("problem").isNull(), object_size(F.col("v"))).cast("int").alias("key_count"))
