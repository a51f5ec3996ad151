"""Queries over landed requests: validation, publishing and data-quality reports.

Every function takes the session and the folder holding the tables, and
returns a DataFrame. Jobs that must leave tables behind write them under a new
folder of the session's shared storage.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow import schemas
from studyflow.functions.json import field, string_value
from studyflow.functions.keys import fresh_key
from studyflow.operators import dedup
from studyflow.operators import validate as V
from studyflow.operators.messages import encode_messages as encode_events
from studyflow.plans import consume as C
from studyflow.plans import ingest as I
from studyflow.plans.tables import append_new
from studyflow.session import materialize, query, scratch_path
from studyflow.sources import read_requests as scan_requests


@query
def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed request bodies, one row per request_id, exactly as stored."""
    return scan_requests(spark, data_dir).select("request_id", "received_at", "body")


@query
def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted flag and error count of every request."""
    return V.validate_events(scan_requests(spark, data_dir))


@query
def enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose body has the five fields with usable JSON types, typed."""
    return V.enforce_schema(scan_requests(spark, data_dir))


@query
def coerce_thickness(spark: SparkSession, data_dir: str) -> DataFrame:
    """slice_thickness of each object body as a double, or the coercion error."""
    return V.coerce_thickness(scan_requests(spark, data_dir))


@query
def filter_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema-valid requests with modality exactly CT, MRI or US."""
    return V.filter_modality(scan_requests(spark, data_dir))


@query
def filter_thickness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema-valid requests whose slice thickness is not at or below zero."""
    return V.filter_thickness(scan_requests(spark, data_dir))


@query
def project_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted requests as typed events with the five declared fields."""
    return V.project_event(scan_requests(spark, data_dir))


@query
def reject_requests(spark: SparkSession, data_dir: str, tables: I.IngestTables | None = None) -> DataFrame:
    """Quarantine report: one row per failing field of every rejected request, added to the quarantine table."""
    tables = tables or I.IngestTables(scratch_path(spark, "quarantine"))
    rejects = materialize(I.quarantine(V.validated(scan_requests(spark, data_dir))), "rejects")
    append_new(rejects, tables.quarantine, ["request_id", "seq"], at="received_at")
    return rejects.select("request_id", "seq", "field", "type", "body")


@query
def check_study_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted requests with the optional yyyy-MM-dd calendar-date check."""
    return V.check_study_date(scan_requests(spark, data_dir))


@query
def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTF-8 JSON payloads of the accepted events."""
    return encode_events(V.project_event(scan_requests(spark, data_dir)))


@query
def publish_events(spark: SparkSession, data_dir: str, tables: I.IngestTables | None = None) -> DataFrame:
    """Append one topic message per accepted request; returns request_id, message_id, published_at, payload."""
    tables = tables or I.IngestTables(scratch_path(spark, "ingest"))
    validated = materialize(V.validated(scan_requests(spark, data_dir)), "validated")
    topic = I.publish(spark, validated, tables.topic)
    return topic.select("request_id", "message_id", "published_at", "payload")


@query
def publish_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One receipt per request: published with its message id, or rejected with the reasons."""
    tables = I.IngestTables(scratch_path(spark, "ingest"))
    return I.run_ingest(spark, scan_requests(spark, data_dir), tables).select(
        "request_id", "status", "message_id", "message")


@query
def ingest_requests(spark: SparkSession, data_dir: str, tables: I.IngestTables | None = None) -> DataFrame:
    """The API job: validate, publish, quarantine and answer; returns the receipts."""
    tables = tables or I.IngestTables(scratch_path(spark, "ingest"))
    return I.run_ingest(spark, scan_requests(spark, data_dir), tables).select(
        "request_id", "status", "message_id", "error_count")


OUTAGE = (datetime(2026, 3, 10, tzinfo=timezone.utc), datetime(2026, 3, 11, tzinfo=timezone.utc))


@query
def recover_publish_outage(spark: SparkSession, data_dir: str, tables: I.IngestTables | None = None,
                           outage_start: datetime = OUTAGE[0], outage_end: datetime = OUTAGE[1]) -> DataFrame:
    """Ingest through an outage of the topic, then publish what it refused; each request's status after both runs."""
    tables = tables or I.IngestTables(scratch_path(spark, "outage"))
    requests = scan_requests(spark, data_dir)
    at = F.col("received_at")
    first = I.run_ingest(spark, requests, tables, refused=(at >= F.lit(outage_start)) & (at < F.lit(outage_end)))
    first = materialize(first.select("request_id", F.col("status").alias("first_status")), "first")
    I.publish_held_back(spark, requests, tables)
    final = I.current_receipts(spark, tables).select("request_id", F.col("status").alias("final_status"), "message_id")
    return first.join(final, "request_id")


@query
def requests_to_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: accepted requests published to a topic and consumed by the worker.

    Published events carry no event_id, so the worker gives each one a fresh key
    and processes it; equal bodies are processed again.
    """
    root = scratch_path(spark, "end-to-end")
    tables = I.IngestTables(root)
    I.run_ingest(spark, scan_requests(spark, data_dir), tables)
    topic = spark.read.schema(I.TOPIC_SCHEMA).parquet(tables.topic)
    deliveries = topic.select(F.col("request_id").alias("delivery_id"), F.lit(1).alias("attempt"),
                              "message_id", F.col("published_at").alias("delivered_at"), "payload")
    settled = materialize(C.settle(spark, deliveries, None), "settled")
    C.processed_events(settled).write.mode("overwrite").parquet(f"{root}/processed")
    C.ledger_rows(settled).write.mode("overwrite").parquet(f"{root}/ledger")
    return (settled.select(F.col("delivery_id").alias("request_id"), "patient_id", "modality", "event_id", "outcome"))


@query
def dedup_keep_request_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opt-in dedup of the API: an accepted request's string event_id is kept as its key.

    Resent requests with the same id are then suppressed for 24 hours after the
    last processed one; requests without one get a fresh key and always pass.
    """
    validated = V.validated(scan_requests(spark, data_dir), keep_value=True).where("accepted")
    idv = field(F.col("v"), "event_id")
    given = string_value(idv)
    keyed = validated.select(
        "request_id", "received_at",
        F.coalesce(given != "", F.lit(False)).alias("_has_id"), given.alias("_given"))
    keyed = keyed.withColumn("id_generated", ~F.col("_has_id")).withColumn(
        "event_id", F.when(F.col("_has_id"), F.col("_given")).otherwise(fresh_key("request", F.col("request_id"))))
    prepared = dedup.prepare(keyed, key="event_id", time="received_at", order=["request_id"],
                             good=F.lit(True), dedupable=F.col("_has_id"), ttl_seconds=schemas.TTL_SECONDS)
    labeled = dedup.anchored_dedup(spark, prepared)
    return labeled.select("request_id", "event_id", "id_generated", "outcome")


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.validated(scan_requests(spark, data_dir)).where("accepted").select(
        "request_id", "received_at", *schemas.EVENT_FIELDS)


@query
def acceptance_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of receipt: requests, accepted, rejected and the accepted share."""
    per = (V.validated(scan_requests(spark, data_dir))
           .groupBy(F.to_date("received_at").alias("day"))
           .agg(F.count(F.lit(1)).alias("requests"), F.sum(F.col("accepted").cast("long")).alias("accepted")))
    return per.select("day", "requests", "accepted", (F.col("requests") - F.col("accepted")).alias("rejected"),
                      (F.col("accepted") / F.col("requests")).cast("double").alias("accepted_share"))


@query
def rejects_by_reason_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of receipt, field and reason: error rows and distinct requests."""
    rej = (V.validated(scan_requests(spark, data_dir)).where(~F.col("accepted"))
           .select("request_id", F.to_date("received_at").alias("day"), F.explode("errors").alias("e")))
    return (rej.groupBy("day", F.col("e.field").alias("field"), F.col("e.type").alias("type"))
            .agg(F.count(F.lit(1)).alias("errors"), F.countDistinct("request_id").alias("requests")))


@query
def studies_per_modality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted studies and distinct patients per study_date text and modality."""
    return (_accepted(spark, data_dir).groupBy("study_date", "modality")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("patient_id").alias("patients")))


@query
def device_thickness_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: accepted studies and min / max / mean slice thickness, NaN left out."""
    acc = _accepted(spark, data_dir)
    x = F.when(~F.isnan("slice_thickness"), F.col("slice_thickness"))
    return acc.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("events"), F.min(x).alias("min_thickness"), F.max(x).alias("max_thickness"),
        F.avg(x).alias("mean_thickness"))


@query
def study_date_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per modality: accepted events whose study_date is valid, a bad date of the right shape, or other."""
    acc = _accepted(spark, data_dir)
    return (acc.select("modality", V.study_date_quality_label(F.col("study_date")).alias("quality"))
            .groupBy("modality", "quality").agg(F.count(F.lit(1)).alias("events")))


@query
def repeated_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events sent under two or more request ids, which the service processes again each time."""
    acc = _accepted(spark, data_dir)
    return (acc.groupBy(*schemas.EVENT_FIELDS)
            .agg(F.count(F.lit(1)).alias("requests"), F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"))
            .where(F.col("requests") >= 2))


@query
def approx_distinct_patients_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of receipt: accepted events and distinct patients.

    Patients are counted by a sketch of fixed size for each day, within about 1%.
    """
    acc = _accepted(spark, data_dir).select(F.to_date("received_at").alias("day"), "patient_id")
    return acc.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"), F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", F.lit(14))).alias("patients"))


@query
def approx_thickness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per modality: approximate median, p90 and p99 of accepted thicknesses (NaN left out)."""
    acc = _accepted(spark, data_dir).where(~F.isnan("slice_thickness"))
    q = F.percentile_approx("slice_thickness", [0.5, 0.9, 0.99], 10_000)
    return (acc.groupBy("modality").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("modality", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


# Reference SQL (DuckDB) of the request scan, over a view named requests.
READ_REQUESTS_SQL = """
SELECT DISTINCT request_id, received_at, body FROM requests
"""
