"""The worker as a batch job over the delivery log.

Every distinct delivery (delivery_id, attempt) is settled as processed,
duplicate or failed, with 24-hour suppression seeded from the ledger. Failed
deliveries are nacked (``acked`` false); the rest are acked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow import schemas
from studyflow.operators import dedup
from studyflow.operators.worker import decode_deliveries

OUTCOME_COLUMNS = ["delivery_id", "attempt", "message_id", "event_id", "id_generated", "outcome", "acked"]
PROCESSED_COLUMNS = ["delivery_id", "attempt", "delivered_at", "event_id", "id_generated",
                     "patient_id", "modality", "study_date", "slice_thickness", "device_id"]


def prepare_deliveries(decoded: DataFrame, *, ttl_seconds: int = schemas.TTL_SECONDS,
                       seed_e=None) -> DataFrame:
    """Engine columns for decoded deliveries: keyed by event_id, ordered by (delivered_at, delivery_id, attempt)."""
    usable = F.col("usable")
    return dedup.prepare(
        decoded, key="event_id", time="delivered_at", order=["delivery_id", "attempt"],
        good=usable & F.col("has_keys"), dedupable=usable & ~F.col("id_generated"),
        ttl_seconds=ttl_seconds, seed_e=seed_e)


def settle(spark: SparkSession, deliveries: DataFrame, ledger: DataFrame | None = None, *,
           ttl_seconds: int = schemas.TTL_SECONDS,
           max_group_rows: int = dedup.DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """Decoded deliveries with ``outcome``, ``acked`` and ``expires_at`` (processed rows)."""
    prepared = prepare_deliveries(decode_deliveries(deliveries), ttl_seconds=ttl_seconds)
    labeled = dedup.anchored_dedup(spark, prepared, ttl_seconds=ttl_seconds, ledger=ledger,
                                   max_group_rows=max_group_rows)
    return finish(labeled)


def finish(labeled: DataFrame) -> DataFrame:
    return (labeled
            .withColumn("acked", F.col("outcome") != dedup.FAILED)
            .withColumn("expires_at", F.timestamp_micros(F.col("_expires_us"))))


def outcomes(settled: DataFrame) -> DataFrame:
    return settled.select(*OUTCOME_COLUMNS)


def processed_events(settled: DataFrame) -> DataFrame:
    """The processed-events table: one row per processed delivery with its event fields."""
    return settled.where(F.col("outcome") == dedup.PROCESSED).select(*PROCESSED_COLUMNS)


def marks(settled: DataFrame) -> DataFrame:
    """Ledger marks of processed deliveries: processed at delivery, expiring one TTL later."""
    return (settled.where(F.col("outcome") == dedup.PROCESSED)
            .select("delivery_id", "attempt", "event_id", F.col("delivered_at").alias("processed_at"),
                    "expires_at"))


def ledger_rows(settled: DataFrame, ttl_seconds: int = schemas.TTL_SECONDS) -> DataFrame:
    """The marks of processed rows as rows of the ledger."""
    lapses = F.timestamp_micros(F.unix_micros("delivered_at") + F.lit(ttl_seconds * 1_000_000).cast("long"))
    return settled.where(F.col("outcome") == dedup.PROCESSED).select(
        "event_id", F.col("delivered_at").alias("processed_at"), lapses.alias("expires_at"))
