"""Redelivery of failed deliveries until they are acknowledged or reach the attempt cap.

A failed attempt claims nothing, so attempts still to come never change an
outcome, and their payload is known. They can therefore all be decided at once:
each delivery that may need them gets its remaining attempts, these are settled
among all deliveries of their key, and those after the first acknowledged one
are dropped. There is no round for each attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyflow import schemas
from studyflow.operators import dedup
from studyflow.operators.worker import decode_deliveries
from studyflow.plans import consume as C
from studyflow.plans.tables import append_new, read_if_exists
from studyflow.session import materialize, query, scratch_path
from studyflow.sources import read_deliveries, read_ledger

RETRY_DELAY_SECONDS = 600
KEY = ["delivery_id", "attempt"]


def settle_with_redeliveries(spark: SparkSession, deliveries: DataFrame, ledger: DataFrame | None, *,
                             issued_before: DataFrame | None = None, max_attempts: int = schemas.MAX_ATTEMPTS,
                             retry_delay: int = RETRY_DELAY_SECONDS) -> DataFrame:
    """Outcomes of the attempts up to the cap and of those that are still to be issued.

    ``issued`` is true for attempts issued here or given as ``issued_before``;
    ``source_attempt`` is the attempt whose payload a new one repeats, null for
    attempts that exist already.
    """
    logged = deliveries.select(*schemas.DELIVERIES.names, F.lit(False).alias("issued"))
    if issued_before is not None:
        again = issued_before.join(deliveries.select(*KEY), KEY, "left_anti")
        logged = logged.unionByName(again.select(*schemas.DELIVERIES.names, F.lit(True).alias("issued")))
    decoded = materialize(decode_deliveries(logged.where(F.col("attempt") <= max_attempts)), "decoded")
    attempts = Window.partitionBy("delivery_id")  # max_attempts rows at most
    last = decoded.withColumn("last", F.max("attempt").over(attempts)).where(
        (F.col("attempt") == F.col("last")) & (F.col("attempt") < max_attempts) & ~(F.col("usable") & F.col("has_keys")))
    later = last.withColumn("source_attempt", F.col("attempt")).withColumn(
        "attempt", F.explode(F.sequence(F.col("attempt") + 1, F.lit(max_attempts))))
    waited = (F.col("attempt") - F.col("source_attempt")) * F.lit(retry_delay * 1_000_000).cast("long")
    later = later.withColumn("delivered_at", F.timestamp_micros(F.unix_micros("delivered_at") + waited)).withColumn(
        "issued", F.lit(True))
    rows = decoded.withColumn("source_attempt", F.lit(None).cast("int")).unionByName(later.drop("last"))
    labeled = C.finish(dedup.anchored_dedup(spark, C.prepare_deliveries(rows), ledger=ledger))
    answered = F.min(F.when(F.col("acked"), F.col("attempt"))).over(attempts)
    return (labeled.withColumn("answered", answered)
            .where(F.col("source_attempt").isNull() | F.col("answered").isNull() | (F.col("attempt") <= F.col("answered")))
            .drop("answered"))


def redeliver(spark: SparkSession, deliveries: DataFrame, ledger: DataFrame | None, root: str, **settings) -> DataFrame:
    """Issue all attempts that failed deliveries still need; returns the settled attempts, logged and issued.

    New attempts are appended to the delivery log ``root/deliveries``, and
    deliveries that failed their last allowed attempt to ``root/dead_letter``.
    The log is read back, so a rerun issues no attempt twice.
    """
    before = read_if_exists(spark, f"{root}/deliveries", schemas.DELIVERIES)
    settled = materialize(settle_with_redeliveries(spark, deliveries, ledger, issued_before=before, **settings), "redelivered")
    payload = ["delivery_id", F.col("attempt").alias("source_attempt"), "payload"]
    payloads = deliveries.select(*payload)
    if before is not None:
        payloads = payloads.unionByName(before.select(*payload))
    new = settled.where("source_attempt is not null").join(payloads, ["delivery_id", "source_attempt"]).dropDuplicates(KEY)
    append_new(new.select(*schemas.DELIVERIES.names), f"{root}/deliveries", KEY, at="delivered_at")
    capped = settled.where((F.col("outcome") == dedup.FAILED) & (F.col("attempt") == settings.get("max_attempts", schemas.MAX_ATTEMPTS)))
    append_new(capped.select("delivery_id", "attempt", "message_id", "delivered_at"), f"{root}/dead_letter",
               ["delivery_id"], at="delivered_at")
    return settled


@query
def redeliver_until_settled(spark: SparkSession, data_dir: str, root: str | None = None,
                            max_attempts: int = schemas.MAX_ATTEMPTS, retry_delay: int = RETRY_DELAY_SECONDS) -> DataFrame:
    """Every attempt issued for failed deliveries, its outcome, and whether the delivery was given up."""
    settled = redeliver(spark, read_deliveries(spark, data_dir), read_ledger(spark, data_dir), root or scratch_path(spark, "redeliver"),
                        max_attempts=max_attempts, retry_delay=retry_delay)
    given_up = (F.col("outcome") == dedup.FAILED) & (F.col("attempt") == max_attempts)
    return settled.where("issued").select(*KEY, "message_id", "delivered_at", "outcome", given_up.alias("dead_lettered"))


@query
def retry_failed_deliveries(spark: SparkSession, data_dir: str, root: str | None = None,
                            max_attempts: int = schemas.MAX_ATTEMPTS) -> DataFrame:
    """Where each logged delivery stands: processed, duplicate, dead_lettered, or pending with its next attempts issued."""
    settled = redeliver(spark, read_deliveries(spark, data_dir), read_ledger(spark, data_dir), root or scratch_path(spark, "retry-loop"),
                        max_attempts=max_attempts)
    per = settled.where("not issued").groupBy("delivery_id").agg(
        F.first("message_id").alias("message_id"), F.count("*").cast("int").alias("attempts"), F.max("attempt").alias("last"),
        F.min_by(F.when(F.col("acked"), F.col("outcome")), F.when(F.col("acked"), F.col("attempt"))).alias("decided"))
    state = F.coalesce("decided", F.when(F.col("last") == max_attempts, F.lit("dead_lettered")).otherwise(F.lit("pending")))
    return per.select("delivery_id", "message_id", "attempts", state.alias("state"))
