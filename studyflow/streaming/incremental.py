"""Replay-safe state of the worker's duplicate suppression, one micro-batch after the other.

A streaming worker must give the same final outcomes as the batch job, even
when rows arrive late, when it stops and restarts, and when a micro-batch is
replayed. Its state lives in two tables:

* ``events/batch=N`` holds the decoded rows of micro-batch N;
* ``decisions``, by time bucket and batch, holds a narrow row for each outcome
  decided: that of a new row, and that of an earlier row which a late one changed.
  The outcome of a row is the one from its highest batch.

A micro-batch reads only the decisions on its own keys, from the bucket before
its earliest row on. A few very late rows don't widen that for all: buckets older
than ``OPEN_BUCKETS`` before the newest row are read for the keys of such rows
alone. Everything older can no longer match and is never read again. Each key is
decided anew from its earliest new row on, seeded with the expiry of its last
processed row before that; earlier rows can't change. A replayed batch replaces
what it wrote with the same content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyflow import schemas
from studyflow.operators import dedup
from studyflow.plans.tables import read_if_exists
from studyflow.session import materialize

OPEN_BUCKETS = 3


@dataclass(frozen=True)
class StreamTables:
    root: str

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def decisions(self) -> str:
        return f"{self.root}/decisions"

    @property
    def audit(self) -> str:
        return f"{self.root}/audit"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """All batch folders under ``path`` (with a ``batch`` column)."""
    try:
        return spark.read.option("basePath", path).parquet(f"{path}/batch=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_part(df: DataFrame, path: str, part: str, batch_id: int) -> None:
    """Write micro-batch ``batch_id``'s rows into a table by ``part`` and batch; a replay replaces them."""
    (df.withColumn("batch", F.lit(batch_id).cast("long")).hint("rebalance", part)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part, "batch").parquet(path))


def latest(decisions: DataFrame, identity: list[str]) -> DataFrame:
    """The decision of each identity from its highest batch."""
    w = Window.partitionBy(*identity).orderBy(F.col("batch").desc())
    return decisions.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")


def _decision_schema(events: DataFrame, identity: list[str]) -> str:
    types = ", ".join(f"{c} {events.schema[c].dataType.simpleString()}" for c in [*identity, "event_id"])
    return f"{types}, _t long, _good boolean, _dedupable boolean, outcome string, was string, first_batch long, _bucket long, batch long"


def _stored(spark: SparkSession, tables: StreamTables, batch_id: int, incoming: DataFrame, identity: list[str]) -> DataFrame | None:
    """Current decisions of earlier batches on the keys of ``incoming``, as far back as they can matter."""
    log = read_if_exists(spark, tables.decisions, _decision_schema(incoming, identity))
    if log is None:
        return None
    log = dedup.with_keys(log.where(F.col("batch") < batch_id), "event_id", identity)
    keys = incoming.groupBy("_jk").agg(F.min("_bucket").alias("_from"))
    lowest, newest = incoming.agg(F.min("_bucket"), F.max("_bucket")).first()
    if lowest is None:
        return None
    open_from = max(lowest, newest - OPEN_BUCKETS)
    stored = log.where(F.col("_bucket") >= open_from - 1).join(keys, "_jk")
    if lowest < open_from:
        older = log.where((F.col("_bucket") >= lowest - 1) & (F.col("_bucket") < open_from - 1))
        stored = stored.unionByName(older.join(keys.where(F.col("_from") < open_from), "_jk"))
    return materialize(latest(stored, identity).drop("_from", "batch"), "stored")


def decide_batch(spark: SparkSession, prepared: DataFrame, batch_id: int, tables: StreamTables, *,
                 identity: list[str], ledger: DataFrame | None, ttl_seconds: int = schemas.TTL_SECONDS,
                 max_group_rows: int = dedup.DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """Store batch ``batch_id``'s rows and decide them; returns its decisions.

    ``prepared`` holds the batch's rows with the engine columns of
    :func:`studyflow.operators.dedup.prepare`, ordered by ``identity`` within an
    instant; rows sharing an identity are copies, in this batch or any other.
    ``was`` is the outcome that a decision replaces, null for a new row.
    """
    ttl_us = ttl_seconds * 1_000_000
    path = f"{tables.events}/batch={batch_id}"
    rows = prepared.drop("_jk", "_rid", "_seed_e").distinct()
    rows.write.mode("overwrite").parquet(path)
    narrow = [*identity, "event_id", "_t", "_good", "_dedupable", "_bucket"]
    incoming = dedup.with_keys(spark.read.schema(rows.schema).parquet(path).select(*narrow), "event_id", identity)
    stored = _stored(spark, tables, batch_id, incoming, identity)
    new = incoming if stored is None else incoming.join(stored.select(*identity), identity, "left_anti")
    decide = new.select("*", F.lit(None).cast("string").alias("was"), F.lit(batch_id).cast("long").alias("first_batch"))
    if stored is None:
        decide = decide.withColumn("_seed_e", F.lit(None).cast("long"))
    else:
        starts = new.where("_dedupable").groupBy("_jk").agg(F.min(F.struct("_t", "_rid")).alias("_start"))
        touched = stored.join(starts, "_jk")
        later = F.struct("_t", "_rid") >= F.col("_start")
        seeds = touched.where(~later & (F.col("outcome") == dedup.PROCESSED)).groupBy("_jk").agg(
            (F.max("_t") + F.lit(ttl_us)).alias("_seed_e"))
        again = touched.where(later).withColumn("was", F.col("outcome")).select(*decide.columns)
        decide = decide.unionByName(again).join(seeds, "_jk", "left")
    labeled = dedup.anchored_dedup(spark, decide, ttl_seconds=ttl_seconds, ledger=ledger, max_group_rows=max_group_rows)
    changed = labeled.where(F.col("was").isNull() | (F.col("was") != F.col("outcome")))
    write_part(changed.select(*narrow, "outcome", "was", "first_batch"), tables.decisions, "_bucket", batch_id)
    decisions = spark.read.schema(_decision_schema(incoming, identity)).parquet(tables.decisions)
    return decisions.where(F.col("batch") == batch_id)


def with_events(spark: SparkSession, decisions: DataFrame, tables: StreamTables, identity: list[str],
                only_needed: bool = False) -> DataFrame:
    """Decisions with the decoded columns of their rows, from the batch that first held them.

    ``only_needed`` looks up which batches these are, to read no others.
    """
    path = f"{tables.events}/batch="
    paths = [f"{path}{r.first_batch}" for r in decisions.select("first_batch").distinct().collect()] if only_needed else []
    events = spark.read.option("basePath", tables.events).parquet(*(paths or [f"{path}*"])).withColumnRenamed("batch", "first_batch")
    return decisions.join(events.drop("event_id", "_t", "_good", "_dedupable", "_bucket"), [*identity, "first_batch"])


def current_decisions(spark: SparkSession, tables: StreamTables, identity: list[str]) -> DataFrame:
    """The current decision on every row seen so far."""
    return latest(spark.read.parquet(tables.decisions), identity)
