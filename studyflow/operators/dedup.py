"""Anchored duplicate suppression, the worker's idempotency rule, as a Spark job.

Per key, rows are decided in (time, order columns) order while carrying one
value, the expiry of the last processed row:

* a row before that expiry, or inside a given ledger mark, is a **duplicate**;
* otherwise a row lacking what processing needs is **failed** (it claims nothing);
* otherwise it is **processed**, and the key is live for ``ttl`` from its time.

Each decision depends on the previous one, so no window frame expresses it.
The job uses this structure instead: cut time into buckets of width ``ttl``.
Two processed rows of a key are at least ``ttl`` apart, so a bucket holds at
most one of them, and the processed rows form a short *chain* with one link per
bucket at most. Given the chain, every row's outcome is local: it is covered by
the link of its own bucket (rows after it) or of the previous bucket (rows
before its expiry).

1. Rows that can be processed and are not inside a ledger mark are the
   *candidates*. The ledger test is one left join with each key's marks.
2. The chain is the greedy sequence of candidates at least ``ttl`` apart.
   Keys with at most ``max_group_rows`` rows fold their candidates' sorted
   ``(time, order)`` pairs in one group; the fold only appends on a link, so it
   is linear. Keys above the bound (hot or faulty producers) never form one
   group: their candidates are written partitioned by bucket and each bucket is
   decided by a filter and a partial-aggregated ``min`` given the previous link,
   one bucket per round over all hot keys together.
3. A join on (key, bucket) with the chain labels every row.

Rows are never dropped, sampled or capped, and no group is unbounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studyflow import schemas
from studyflow.session import materialize, scratch_path

# Rows per key above which a key is hot: its chain is found bucket by bucket.
DEFAULT_MAX_GROUP_ROWS = 200_000

PROCESSED, DUPLICATE, FAILED = "processed", "duplicate", "failed"


def _null_like(c: Column) -> Column:
    return F.when(F.lit(False), c)


def with_live(rows: DataFrame, ledger: DataFrame, key: str, time_us: str, name: str) -> DataFrame:
    """Add boolean ``name``: some ledger mark of ``key`` covers the instant ``time_us`` (microseconds).

    A mark is live over [processed_at, expires_at), without end when expires_at
    is NULL. Each key's distinct marks (one per lifetime) become one array, so
    the test is a left join on the key, which adaptive execution splits when a
    key is hot.
    """
    mark = F.struct(F.unix_micros("processed_at").alias("start"), F.unix_micros("expires_at").alias("end"))
    marks = ledger.groupBy(F.col("event_id").alias("_marked")).agg(F.collect_set(mark).alias("_marks"))
    t = F.col(time_us)
    live = F.exists("_marks", lambda m: (m["start"] <= t) & (m["end"].isNull() | (t < m["end"])))
    return (rows.join(marks, F.col(key) == F.col("_marked"), "left")
            .withColumn(name, F.coalesce(live, F.lit(False))).drop("_marked", "_marks"))


def hot_keys(rows: DataFrame, max_group_rows: int) -> DataFrame | None:
    """Keys holding more than ``max_group_rows`` rows, or None when there are none.

    Counting is a partial aggregation, and at most |rows| / max_group_rows keys
    can qualify, so the list is small enough to broadcast.
    """
    counts = rows.groupBy("_jk").agg(F.count(F.lit(1)).alias("_n"))
    hot = materialize(counts.where(F.col("_n") > max_group_rows).select("_jk"), "hot-keys")
    return None if hot.isEmpty() else hot


def prepare(rows: DataFrame, *, key: str, time: str, order: list[str], good: Column,
            dedupable: Column, ttl_seconds: int, seed_e: Column | None = None) -> DataFrame:
    """Add the engine's columns to ``rows``.

    ``_jk`` is the dedup key for rows where ``dedupable`` holds; other rows get a
    key of their own that nothing else shares, so they are decided alone.
    """
    ttl_us = ttl_seconds * 1_000_000
    out = (rows
           .withColumn("_t", F.unix_micros(F.col(time)))
           .withColumn("_good", F.coalesce(good, F.lit(False)))
           .withColumn("_dedupable", F.coalesce(dedupable, F.lit(False))))
    out = with_keys(out, key, order)
    out = out.withColumn("_bucket", F.floor(F.col("_t") / F.lit(ttl_us)).cast("bigint"))
    return out.withColumn("_seed_e", seed_e if seed_e is not None else F.lit(None).cast("bigint"))


def with_keys(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Add ``_rid``, a row's place among others of its instant, and ``_jk``, the key it is decided by."""
    own = F.concat(F.lit("\u0000"), F.to_json(F.col("_rid")))
    return rows.withColumn("_rid", F.struct(*order)).withColumn("_jk", F.when(F.col("_dedupable"), F.col(key)).otherwise(own))


def anchored_dedup(spark: SparkSession, prepared: DataFrame, *, ttl_seconds: int = schemas.TTL_SECONDS,
                   ledger: DataFrame | None = None, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
                   stage: bool = True) -> DataFrame:
    """Label rows from :func:`prepare` with ``outcome`` and ``_expires_us`` (processed rows only).

    ``ledger`` marks (event_id, processed_at, expires_at) make a key live over
    [processed_at, expires_at), unbounded when expires_at is NULL. With
    ``stage`` the ledger-tested rows are written out once, since they are read
    more than once.
    """
    ttl_us = ttl_seconds * 1_000_000
    if ledger is None:
        full = prepared.withColumn("_covered", F.lit(False))
    else:
        full = with_live(prepared, ledger, "_jk", "_t", "_covered")
    if stage:
        full = materialize(full, "rows")
    keyed = full.where("_dedupable")
    hot = hot_keys(keyed, max_group_rows)
    cand = (keyed.where(F.col("_good") & ~F.col("_covered"))
            .select("_jk", "_t", "_rid", "_bucket", "_seed_e"))
    chain = find_chain(spark, cand, ttl_us=ttl_us, hot=hot)
    # A row with a key of its own meets no other, so it needs no join.
    alone = full.where("not _dedupable").withColumns({
        "outcome": F.when(F.col("_good"), F.lit(PROCESSED)).otherwise(F.lit(FAILED)),
        "_expires_us": F.when(F.col("_good"), F.col("_t") + F.lit(ttl_us))})
    return label(keyed, chain, ttl_us).unionByName(alone)


def find_chain(spark: SparkSession, cand: DataFrame, *, ttl_us: int, hot: DataFrame | None) -> DataFrame:
    """The processed links (_jk, _bucket, p=struct(_t, _rid)) of the candidates.

    Keys outside ``hot`` hold at most ``max_group_rows`` rows and fold in one
    group; hot keys are decided bucket by bucket.
    """
    if hot is None:
        return _fold_chain(cand, ttl_us)
    hot = F.broadcast(hot)
    light = _fold_chain(cand.join(hot, "_jk", "left_anti"), ttl_us)
    return light.unionByName(_bucket_rounds_chain(spark, cand.join(hot, "_jk", "left_semi"), ttl_us))


def _fold_chain(cand: DataFrame, ttl_us: int) -> DataFrame:
    items = F.sort_array(F.collect_list(F.struct("_t", "_rid")))
    grouped = cand.groupBy("_jk").agg(items.alias("items"), F.max("_seed_e").alias("seed_e"))
    init = F.struct(F.col("seed_e").alias("e"), F.slice(F.col("items"), 1, 0).alias("ps"))

    def step(acc, x):
        take = acc["e"].isNull() | (x["_t"] >= acc["e"])
        return F.when(take, F.struct((x["_t"] + F.lit(ttl_us)).alias("e"),
                                     F.concat(acc["ps"], F.array(x)).alias("ps"))).otherwise(acc)

    links = F.aggregate(F.col("items"), init, step, lambda acc: acc["ps"])
    return (grouped.select("_jk", F.explode(links).alias("p"))
            .select("_jk", F.floor(F.col("p._t") / F.lit(ttl_us)).cast("bigint").alias("_bucket"), "p"))


def _bucket_rounds_chain(spark: SparkSession, cand: DataFrame, ttl_us: int) -> DataFrame:
    """Chain of keys too large for one group, one bucket per round.

    Round k keeps each key's candidates of bucket k at or after the expiry of
    its link in bucket k-1 (and its seed), and takes the first by a partial-
    aggregated min. Only the per-key links of the previous round are broadcast.
    """
    root = scratch_path(spark, "dedup-rounds")
    cand.write.partitionBy("_bucket").parquet(f"{root}/cand")
    stored = spark.read.schema(cand.schema).parquet(f"{root}/cand")
    link_schema = T.StructType([
        T.StructField("_jk", T.StringType()),
        T.StructField("_bucket", T.LongType()),
        T.StructField("p", stored.select(F.struct("_t", "_rid").alias("p")).schema["p"].dataType),
    ])
    buckets = sorted(r[0] for r in stored.select("_bucket").distinct().collect())
    written: dict[int, str] = {}
    for b in buckets:
        rows = stored.where(F.col("_bucket") == b)
        if b - 1 in written:
            prev = spark.read.schema(link_schema).parquet(written[b - 1])
            prev = F.broadcast(prev.select("_jk", (F.col("p._t") + F.lit(ttl_us)).alias("_pe")))
            rows = rows.join(prev, "_jk", "left")
        else:
            rows = rows.withColumn("_pe", F.lit(None).cast("bigint"))
        start = F.greatest(F.col("_pe"), F.col("_seed_e"))
        first = (rows.where(start.isNull() | (F.col("_t") >= start))
                 .groupBy("_jk").agg(F.min(F.struct("_t", "_rid")).alias("p"))
                 .select("_jk", F.lit(b).cast("bigint").alias("_bucket"), "p"))
        path = f"{root}/chain/b={b}"
        first.write.parquet(path)
        written[b] = path
    if not written:
        return spark.createDataFrame([], link_schema)
    return spark.read.schema(link_schema).parquet(*written.values())


def label(full: DataFrame, chain: DataFrame, ttl_us: int) -> DataFrame:
    """Outcome of every row given the chain of processed links."""
    cur = chain.select("_jk", "_bucket", F.col("p").alias("cur"), _null_like(F.col("p")).alias("prev"))
    nxt = chain.select("_jk", (F.col("_bucket") + 1).alias("_bucket"), _null_like(F.col("p")).alias("cur"),
                       F.col("p").alias("prev"))
    links = cur.unionByName(nxt).groupBy("_jk", "_bucket").agg(F.max("cur").alias("cur"), F.max("prev").alias("prev"))
    j = full.join(links, ["_jk", "_bucket"], "left")
    is_link = F.coalesce(F.col("cur._rid") == F.col("_rid"), F.lit(False))
    after_link = F.coalesce(F.struct("_t", "_rid") > F.col("cur"), F.lit(False))
    before_expiry = F.coalesce(F.col("_t") < F.col("prev._t") + F.lit(ttl_us), F.lit(False))
    seeded = F.coalesce(F.col("_t") < F.col("_seed_e"), F.lit(False))
    outcome = (F.when(is_link, F.lit(PROCESSED))
               .when(F.col("_covered") | after_link | before_expiry | seeded, F.lit(DUPLICATE))
               .otherwise(F.lit(FAILED)))
    return (j.withColumn("outcome", outcome)
            .withColumn("_expires_us", F.when(is_link, F.col("_t") + F.lit(ttl_us)))
            .drop("cur", "prev"))
