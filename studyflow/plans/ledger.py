"""Queries over the dedup ledger: expiry, compaction, liveness and lifetimes.

A ledger row makes its key live over [processed_at, expires_at), unbounded
when expires_at is NULL. Exact repeats of a row count once.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyflow import schemas
from studyflow.plans import consume as C
from studyflow.plans.tables import read_latest, write_version
from studyflow.session import materialize, query, scratch_path
from studyflow.sources import read_deliveries, read_ledger

DEFAULT_AS_OF = datetime(2026, 3, 1, tzinfo=timezone.utc)
HOUR_US = 3_600_000_000


def _distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ledger(spark, data_dir).dropDuplicates(["event_id", "processed_at", "expires_at"])


@query
def expire_ledger(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Ledger rows still running after ``as_of`` (or never expiring); the ledger is rewritten without the rest."""
    kept = _distinct_rows(spark, data_dir).where(F.col("expires_at").isNull() | (F.col("expires_at") > F.lit(as_of)))
    root = scratch_path(spark, "ledger")
    write_version(kept, root)
    return read_latest(spark, root)


@query
def compact_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per key: its latest mark (NULL expiry latest, ties by processed_at) and its distinct marks."""
    rows = read_ledger(spark, data_dir)
    rank = F.struct(F.col("expires_at").isNull().alias("unbounded"), F.col("expires_at"), F.col("processed_at"))
    per = rows.groupBy("event_id").agg(
        F.max(rank).alias("m"),
        F.countDistinct(F.struct("processed_at", "expires_at")).alias("marks"))
    return per.select("event_id", F.col("m.processed_at").alias("processed_at"),
                      F.col("m.expires_at").alias("expires_at"), "marks")


@query
def ledger_as_of(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Keys live at ``as_of`` with the latest expiry among their live rows (NULL when unbounded)."""
    cut = F.lit(as_of)
    live = read_ledger(spark, data_dir).where(
        (F.col("processed_at") <= cut) & (F.col("expires_at").isNull() | (F.col("expires_at") > cut)))
    per = live.groupBy("event_id").agg(
        F.max(F.col("expires_at").isNull().cast("int")).alias("_unbounded"), F.max("expires_at").alias("_latest"))
    return per.select("event_id", F.when(F.col("_unbounded") == 0, F.col("_latest")).alias("live_until"))


@query
def ledger_lifetime_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ledger rows whose lifetime is not exactly 24 hours, marks that never expire included."""
    rows = _distinct_rows(spark, data_dir)
    life_us = F.unix_micros("expires_at") - F.unix_micros("processed_at")
    odd = rows.where(F.col("expires_at").isNull() | (life_us != schemas.TTL_SECONDS * 1_000_000))
    return odd.select("event_id", "processed_at", "expires_at",
                      F.floor(life_us / F.lit(1_000_000)).cast("bigint").alias("lifetime_seconds"))


@query
def live_ledger_size_hourly(spark: SparkSession, data_dir: str, start: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Distinct keys live at each hour, from ``start`` to the hour of the latest delivery.

    Marks are the ledger rows and the run's new marks (generated keys included).
    """
    marks, last = _all_marks(spark, data_dir)
    return live_keys_at(spark, marks, start, last, HOUR_US).withColumnRenamed("instant", "hour_start")


DAY_US = 24 * HOUR_US


@query
def ledger_growth_daily(spark: SparkSession, data_dir: str, start: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per UTC day: marks written, marks expiring, and distinct keys still live at the day's end.

    Sizes the ledger store: how fast it grows, how much expiry frees, and what
    stays live. Days run from ``start`` to the day of the latest delivery.
    """
    marks, last = _all_marks(spark, data_dir)
    first_day = F.lit(start).cast("date")
    written = (marks.where(F.to_date("processed_at") >= first_day)
               .groupBy(F.to_date("processed_at").alias("day")).agg(F.count(F.lit(1)).alias("marks_written")))
    expiring = (marks.where(F.to_date("expires_at") >= first_day)
                .groupBy(F.to_date("expires_at").alias("day")).agg(F.count(F.lit(1)).alias("marks_expiring")))
    ends = live_keys_at(spark, marks, start + timedelta(days=1), last + timedelta(days=1), DAY_US).select(
        F.date_sub(F.to_date("instant"), 1).alias("day"), F.col("live_keys").alias("live_at_end"))
    return (ends.join(written, "day", "left").join(expiring, "day", "left")
            .fillna(0, ["marks_written", "marks_expiring"])
            .select("day", "marks_written", "marks_expiring", "live_at_end"))


def _all_marks(spark: SparkSession, data_dir: str):
    settled = materialize(C.settle(spark, read_deliveries(spark, data_dir), read_ledger(spark, data_dir)), "settled")
    # The export repeats some rows exactly; they are one mark.
    marks = (read_ledger(spark, data_dir).select("event_id", "processed_at", "expires_at").distinct()
             .unionByName(C.marks(settled).select("event_id", "processed_at", "expires_at")))
    return marks, settled.agg(F.max("delivered_at")).first()[0]


def live_keys_at(spark: SparkSession, marks: DataFrame, start: datetime, last: datetime | None,
                 unit_us: int) -> DataFrame:
    """Distinct keys live at each instant ``start + k * unit`` up to the one holding ``last``.

    Each key's marks become ranges of instant indexes, merged per key, and are
    counted with a +1 / -1 sweep over the grid of instants, so no mark is
    expanded instant by instant.
    """
    i0 = int(start.timestamp() * 1_000_000) // unit_us
    i_last = int(last.timestamp() * 1_000_000) // unit_us if last is not None else i0 - 1
    end_open = i_last + 1
    # Index i (instant i * unit) is covered by a mark [s, e) when s <= instant < e.
    first_i = F.ceil(F.unix_micros("processed_at") / F.lit(unit_us)).cast("bigint")
    stop_i = F.when(F.col("expires_at").isNull(), F.lit(end_open)).otherwise(
        F.ceil(F.unix_micros("expires_at") / F.lit(unit_us)).cast("bigint"))
    ranges = (marks.select("event_id", F.greatest(first_i, F.lit(i0)).alias("s"),
                           F.least(stop_i, F.lit(end_open)).alias("e"))
              .where(F.col("s") < F.col("e")).distinct())
    merged = _merge_ranges(ranges)
    deltas = (merged.select(F.col("s").alias("i"), F.lit(1).alias("d"))
              .unionByName(merged.select(F.col("e").alias("i"), F.lit(-1).alias("d")))
              .groupBy("i").agg(F.sum("d").alias("d")))
    grid = spark.range(i0, end_open).withColumnRenamed("id", "i")
    counted = grid.join(deltas, "i", "left").fillna(0, ["d"])
    running = Window.orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.select(F.timestamp_micros(F.col("i") * F.lit(unit_us)).alias("instant"),
                          F.sum("d").over(running).cast("bigint").alias("live_keys"))


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or touching [s, e) ranges of each key (gaps and islands)."""
    w = Window.partitionBy("event_id").orderBy("s", "e")
    reach = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("_new", F.coalesce(F.col("s") > reach, F.lit(True)).cast("int"))
    grouped = starts.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy("event_id", "_island").agg(F.min("s").alias("s"), F.max("e").alias("e"))


# Reference SQL (DuckDB) stating what the ledger queries return, over a view named ledger.
EXPIRE_LEDGER_SQL = """
SELECT DISTINCT event_id, processed_at, expires_at
FROM ledger
WHERE expires_at IS NULL OR expires_at > TIMESTAMPTZ '2026-03-01 00:00:00+00'
"""

COMPACT_LEDGER_SQL = """
WITH marks AS (SELECT DISTINCT event_id, processed_at, expires_at FROM ledger),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id
                               ORDER BY expires_at IS NULL DESC, expires_at DESC, processed_at DESC) AS pick,
         count(*) OVER (PARTITION BY event_id) AS marks
  FROM marks)
SELECT event_id, processed_at, expires_at, marks FROM ranked WHERE pick = 1
"""

LEDGER_AS_OF_SQL = """
SELECT event_id, CASE WHEN bool_or(expires_at IS NULL) THEN NULL ELSE max(expires_at) END AS live_until
FROM ledger
WHERE processed_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00'
  AND (expires_at IS NULL OR expires_at > TIMESTAMPTZ '2026-03-01 00:00:00+00')
GROUP BY event_id
"""

LEDGER_LIFETIME_ANOMALIES_SQL = """
SELECT DISTINCT event_id, processed_at, expires_at,
       CAST(floor((epoch_us(expires_at) - epoch_us(processed_at)) / 1000000.0) AS BIGINT) AS lifetime_seconds
FROM ledger
WHERE expires_at IS NULL OR epoch_us(expires_at) - epoch_us(processed_at) <> 86400000000
"""
