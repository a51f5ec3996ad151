"""The API as a batch job over landed requests.

Requests are validated; each accepted request is published once as a topic
message holding the five declared fields; rejects are quarantined with every
failing field; every request gets a receipt; audit records go to a table.
Message ids are derived from the request id, so a rerun finds what it already
published and appends nothing twice. Validation is row-local: the only
shuffles are the request-id collapse and the rerun check against the topic.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow import schemas
from studyflow.session import materialize
from studyflow.operators import validate as V
from studyflow.operators.messages import encode_event
from studyflow.plans.tables import append_new, days_of, read_days

PUBLISH_FAILED = "failed to publish event"
TOPIC_PRODUCER = "imaging-api"


@dataclass(frozen=True)
class IngestTables:
    """Where one ingest deployment keeps its tables."""

    root: str

    @property
    def topic(self) -> str:
        return f"{self.root}/topic"

    @property
    def receipts(self) -> str:
        return f"{self.root}/receipts"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def audit(self) -> str:
        return f"{self.root}/audit"


def message_id(request_id) -> Column:
    """The message id of a request's publish: its request id in decimal, unique and stable."""
    return F.col(request_id).cast("string") if isinstance(request_id, str) else request_id.cast("string")


def topic_rows(validated: DataFrame) -> DataFrame:
    """Topic messages of the accepted requests: one per request, payload of the five fields."""
    return (validated.where("accepted")
            .select(message_id("request_id").alias("message_id"), "request_id",
                    F.col("received_at").alias("published_at"),
                    F.lit(TOPIC_PRODUCER).alias("producer"),
                    encode_event(*[F.col(f) for f in schemas.EVENT_FIELDS]).alias("payload")))


def receipts(answered: DataFrame, *more: str) -> DataFrame:
    """One receipt per request: published (with message id), rejected, or error when the publish failed.

    ``answered`` holds validated requests and ``published``: their message is in
    the topic. Columns named in ``more`` are kept.
    """
    status = (F.when(~F.col("accepted"), F.lit("rejected"))
              .when(F.col("published"), F.lit("published"))
              .otherwise(F.lit("error")))
    reasons = F.concat_ws("; ", F.transform("errors", lambda e: F.concat_ws(" ", e["field"], e["type"])))
    return answered.select(
        "request_id", status.alias("status"),
        F.when(status == "published", message_id("request_id")).alias("message_id"),
        F.when(status == "rejected", F.concat(F.lit("validation failed: "), reasons))
        .when(status == "error", F.lit(PUBLISH_FAILED)).alias("message"),
        F.col("error_count").cast("int").alias("error_count"), *more)


def quarantine(validated: DataFrame) -> DataFrame:
    """Rejected requests, one row per failing field with its reason."""
    return (validated.where(~F.col("accepted"))
            .select("request_id", "received_at", "body", F.posexplode("errors").alias("pos", "err"))
            .select("request_id", "received_at", (F.col("pos") + 1).cast("int").alias("seq"),
                    F.col("err.field").alias("field"), F.col("err.type").alias("type"), "body"))


def audit_records(answered: DataFrame) -> DataFrame:
    """Two records per accepted request, logged at receipt: received_event, then published_event or failed_to_publish_event."""
    accepted = answered.where("accepted")
    received = accepted.select(
        F.lit("received_event").alias("event"), F.lit("INFO").alias("level"), "request_id",
        F.create_map(F.lit("patient_id"), F.col("patient_id"), F.lit("modality"), F.col("modality")).alias("fields"),
        "received_at")
    done = F.col("published")
    tried = accepted.select(
        F.when(done, F.lit("published_event")).otherwise(F.lit("failed_to_publish_event")).alias("event"),
        F.when(done, F.lit("INFO")).otherwise(F.lit("ERROR")).alias("level"), "request_id",
        F.when(done, F.create_map(F.lit("patient_id"), F.col("patient_id"), F.lit("message_id"), message_id("request_id")))
        .otherwise(F.create_map(F.lit("error"), F.lit(PUBLISH_FAILED))).alias("fields"), "received_at")
    return received.unionByName(tried).select(
        F.lit("request").alias("source"), F.col("request_id").alias("source_id"),
        F.lit(None).cast("int").alias("attempt"), "event", "level",
        F.col("received_at").alias("logged_at"), "fields")


TOPIC_SCHEMA = "message_id string, request_id bigint, published_at timestamp, producer string, payload binary"


def publish(spark: SparkSession, validated: DataFrame, topic_path: str) -> DataFrame:
    """Append the accepted requests' messages to the topic unless already there; returns all of them."""
    append_new(topic_rows(validated), topic_path, ["message_id"], at="published_at")
    held = read_days(spark, topic_path, f"{TOPIC_SCHEMA}, day date", days_of(validated, "received_at"))
    return held.join(topic_rows(validated).select("message_id"), "message_id", "left_semi")


def run_ingest(spark: SparkSession, requests: DataFrame, tables: IngestTables, refused: Column | None = None) -> DataFrame:
    """Validate, publish, quarantine, write receipts and audit; returns the receipts of these requests.

    ``refused`` is a condition on requests whose messages the topic doesn't take
    now; if the topic can't be written at all, it takes none. Every table keeps
    what earlier landings wrote. A rerun adds nothing, except that requests whose
    publish had failed get their new answer. What was published stays published.
    """
    validated = materialize(V.validated(requests), "validated")
    taken = F.lit(True) if refused is None else ~refused
    try:
        append_new(topic_rows(validated.where(taken)), tables.topic, ["message_id"], at="published_at")
    except Exception:
        logging.getLogger(__name__).exception("failed_to_publish_event")
        taken, refused = F.lit(False), F.lit(True)
    answered = validated.withColumn("published", F.col("accepted") & taken)
    earlier = None if refused is None else read_days(
        spark, tables.receipts, "request_id bigint, status string, day date", days_of(validated, "received_at"))
    if earlier is not None:
        earlier = earlier.where("status = 'published'").select("request_id", F.lit(True).alias("before"))
        answered = materialize(answered.join(earlier, "request_id", "left").withColumn(
            "published", F.col("published") | F.coalesce("before", F.lit(False))).drop("before"), "answered")
    append_new(receipts(answered, "received_at"), tables.receipts, ["request_id", "status"], at="received_at")
    append_new(quarantine(answered), tables.quarantine, ["request_id", "seq"], at="received_at")
    append_new(audit_records(answered), tables.audit, ["source_id", "event"], at="logged_at")
    return receipts(answered)


def current_receipts(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """The latest receipt of every request: an error stands only until the message is published."""
    found = spark.read.parquet(tables.receipts)
    published = found.where("status = 'published'").select("request_id")
    return found.where("status != 'error'").unionByName(
        found.where("status = 'error'").join(published, "request_id", "left_anti").select(*found.columns))


def publish_held_back(spark: SparkSession, requests: DataFrame, tables: IngestTables) -> DataFrame:
    """Publish the accepted requests whose receipt says error, and no others; returns their new receipts."""
    held = current_receipts(spark, tables).where("status = 'error'").select("request_id")
    return run_ingest(spark, requests.join(held, "request_id", "left_semi"), tables)
