"""Processed events as studies: the warehouse table, a de-identified copy, and repeat imaging."""

from __future__ import annotations

import hashlib
import secrets
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyflow.functions.coerce import date_ok
from studyflow.plans import consume as C
from studyflow.plans.tables import append_new, read_latest, write_version
from studyflow.session import materialize, query, scratch_path
from studyflow.sources import read_deliveries, read_ledger

SPLIT_AT = datetime(2026, 3, 15, tzinfo=timezone.utc)
EVENT = ["event_id", "patient_id", "modality", "study_date", "slice_thickness", "device_id"]
MAX_SHIFT_DAYS = 365


def _processed(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.processed_events(C.settle(spark, read_deliveries(spark, data_dir), read_ledger(spark, data_dir)))


def merge_studies(spark: SparkSession, processed: DataFrame, root: str) -> DataFrame:
    """Load processed events into the table of studies at ``root``; returns the table.

    Events with the same id are versions of one study; an event whose id was
    generated is a study of its own. The latest version is kept whole, whichever
    order the loads come in. ``root/versions`` remembers what was loaded and in
    which load, so events loaded again change nothing, and events that a broken
    run left there are merged by the next one. Merging reads the new events and
    one row for each study, never the older events.
    """
    try:
        stored = read_latest(spark, f"{root}/studies")
        merged = stored.agg(F.max("load")).first()[0] or 0
    except FileNotFoundError:
        stored, merged = None, 0
    own = F.concat_ws(":", F.lit("\u0000"), "delivery_id", "attempt")
    rows = processed.select(
        "delivery_id", "attempt", "delivered_at", F.when(F.col("id_generated"), own).otherwise(F.col("event_id")).alias("study"),
        F.when(~F.col("id_generated"), F.col("event_id")).alias("event_id"), *EVENT[1:], F.lit(merged + 1).cast("long").alias("load"))
    append_new(rows, f"{root}/versions", ["delivery_id", "attempt"], at="delivered_at")
    new = spark.read.schema(rows.schema).parquet(f"{root}/versions").where(F.col("load") > merged)
    parts = new.select(
        "study", F.struct("delivered_at", "delivery_id", "attempt", *EVENT).alias("latest"), F.lit(1).cast("long").alias("versions"),
        F.col("delivered_at").alias("first_processed_at"), F.col("delivered_at").alias("last_processed_at"), "load")
    if stored is not None:
        if new.isEmpty():
            return stored
        parts = parts.unionByName(stored)
    write_version(parts.groupBy("study").agg(
        F.max("latest").alias("latest"), F.sum("versions").alias("versions"), F.min("first_processed_at").alias("first_processed_at"),
        F.max("last_processed_at").alias("last_processed_at"), F.max("load").alias("load")), f"{root}/studies")
    return read_latest(spark, f"{root}/studies")


@query
def load_studies(spark: SparkSession, data_dir: str, root: str | None = None, split_at: datetime = SPLIT_AT) -> DataFrame:
    """The warehouse table: one current row per study, from events processed before ``split_at`` and then the rest."""
    root = root or scratch_path(spark, "studies")
    processed = materialize(_processed(spark, data_dir), "processed")
    merge_studies(spark, processed.where(F.col("delivered_at") < F.lit(split_at)), root)
    studies = merge_studies(spark, processed.where(F.col("delivered_at") >= F.lit(split_at)), root)
    return studies.select("latest.delivery_id", "latest.attempt", *[F.col(f"latest.{c}") for c in EVENT], "versions",
                          "first_processed_at", "last_processed_at")


def keyed_hash(value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a text under ``secret``, in hexadecimal.

    The key is part of the query plan, so plans and event logs of such jobs are
    as secret as the key.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def deidentify(events: DataFrame, secret: str) -> DataFrame:
    """Events without ids: the patient as a pseudonym, valid study dates moved back by 1 to 365 days.

    Both depend on the patient and the secret alone, so a patient's events stay
    together and the days between them stay the same. Events without a patient
    are left out, dates that aren't real ones become null.
    """
    patient = F.col("patient_id")
    days = F.conv(F.substring(keyed_hash(F.concat(F.lit("days:"), patient), secret), 1, 12), 16, 10).cast("long") % MAX_SHIFT_DAYS + 1
    moved = F.when(date_ok(F.col("study_date")), F.date_sub(F.try_to_date("study_date", "yyyy-MM-dd"), days.cast("int")))
    return events.where(patient.isNotNull()).select(
        keyed_hash(F.concat(F.lit("patient:"), patient), secret).alias("pseudonym"), "modality", moved.alias("study_date"), "slice_thickness")


@query
def deidentify_studies(spark: SparkSession, data_dir: str, secret: str | None = None, root: str | None = None) -> DataFrame:
    """Processed studies for research, without a way back to the patient; without a ``secret`` one is drawn and forgotten.

    Rows are stored by pseudonym, not in the order of the events.
    """
    path = f"{root or scratch_path(spark, 'deidentified')}/deidentified"
    table = deidentify(_processed(spark, data_dir), secret or secrets.token_hex(32))
    table.repartition("pseudonym").sortWithinPartitions("pseudonym", "study_date").write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


@query
def repeat_imaging(spark: SparkSession, data_dir: str, max_days: int = 30) -> DataFrame:
    """Study days at most ``max_days`` after the patient's previous one with the same modality, and whether a device was used on both.

    Events are first gathered by day, so the rows ordered for one patient are days, however many studies each has.
    """
    events = _processed(spark, data_dir).where(
        F.col("patient_id").isNotNull() & F.col("modality").isNotNull() & date_ok(F.col("study_date")))
    days = events.groupBy("patient_id", "modality", F.try_to_date("study_date", "yyyy-MM-dd").alias("study_date")).agg(
        F.collect_set("device_id").alias("devices"))
    order = Window.partitionBy("patient_id", "modality").orderBy("study_date")
    pairs = days.withColumns({"previous_date": F.lag("study_date").over(order), "before": F.lag("devices").over(order)})
    between = F.date_diff("study_date", "previous_date")
    return pairs.where(between <= max_days).select(
        "patient_id", "modality", "study_date", "previous_date", between.alias("days_between"),
        F.arrays_overlap("devices", "before").alias("same_device"))
