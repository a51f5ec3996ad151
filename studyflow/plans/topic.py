"""Queries linking the topic log and the delivery log: lag, orphans and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyflow.functions.json import kind
from studyflow.operators.messages import decode_payloads
from studyflow.plans import consume as C
from studyflow.session import materialize, query
from studyflow.sources import read_deliveries, read_ledger, read_messages


# What the reports here need of a delivery; payloads are never read.
DELIVERY_COLUMNS = ["delivery_id", "attempt", "message_id", "delivered_at"]


def lag_by_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message with at least one delivery: first delivery time, lag and delivery counts."""
    d = read_deliveries(spark, data_dir, columns=DELIVERY_COLUMNS).groupBy("message_id").agg(
        F.min("delivered_at").alias("first_delivered_at"),
        F.countDistinct("delivery_id").alias("deliveries"),
        F.count(F.lit(1)).alias("attempts"))
    m = read_messages(spark, data_dir).select("message_id", "published_at", "producer")
    j = m.join(d, "message_id")
    lag = (F.unix_micros("first_delivered_at") - F.unix_micros("published_at")) / F.lit(1_000_000.0)
    return j.select("message_id", "published_at", "producer", "first_delivered_at",
                    lag.cast("double").alias("lag_seconds"), "deliveries", "attempts")


@query
def delivery_lag_by_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered message: publish time, first delivery, lag in seconds, deliveries and attempts."""
    return lag_by_message(spark, data_dir).drop("producer")


@query
def delivery_lag_hourly(spark: SparkSession, data_dir: str, slow_seconds: float = 60.0) -> DataFrame:
    """Per UTC publish hour: messages, delivered, slow (lag over a minute) and the worst lag."""
    lags = lag_by_message(spark, data_dir).select("message_id", "lag_seconds")
    m = read_messages(spark, data_dir).select("message_id", "published_at")
    j = m.join(lags, "message_id", "left")
    return j.groupBy(F.date_trunc("hour", "published_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("lag_seconds").alias("delivered"),
        F.sum((F.col("lag_seconds") > slow_seconds).cast("long")).alias("slow"),
        F.max("lag_seconds").alias("max_lag_seconds")).fillna(0, ["slow"])


@query
def orphan_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries whose message is missing from the topic log."""
    m = read_messages(spark, data_dir).select("message_id")
    return (read_deliveries(spark, data_dir, columns=DELIVERY_COLUMNS).join(m, "message_id", "left_anti")
            .select(*DELIVERY_COLUMNS))


@query
def undelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published messages the subscription never delivered."""
    d = read_deliveries(spark, data_dir, distinct=False).select("message_id")
    return (read_messages(spark, data_dir).join(d, "message_id", "left_anti")
            .select("message_id", "published_at", "producer"))


@query
def approx_delivery_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per producer: delivered messages and approximate p50 / p95 / p99 of the first-delivery lag."""
    lags = lag_by_message(spark, data_dir)
    q = F.percentile_approx("lag_seconds", [0.5, 0.95, 0.99], 10_000)
    return (lags.groupBy("producer").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("producer", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


@query
def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per producer, the top-level fields its messages really have, by JSON type, and since when: the check for schema drift."""
    decoded = decode_payloads(read_messages(spark, data_dir)).where("problem is null")
    fields = decoded.select(
        "producer", "published_at", F.explode(F.try_variant_get("v", "$", "map<string,variant>")).alias("field", "value"))
    found = F.when(F.col("value").isNull(), F.lit("null")).otherwise(kind(F.col("value")))
    per = fields.groupBy("producer", "field", found.alias("type")).agg(
        F.count("*").alias("messages"), F.min("published_at").alias("first_at"), F.max("published_at").alias("last_at"))
    totals = decoded.groupBy("producer").agg(F.count("*").alias("total"))
    return per.join(totals, "producer").select(
        "producer", "field", "type", "messages", (F.col("messages") / F.col("total")).alias("share"), "first_at", "last_at")


TICK_US = 300_000_000


@query
def subscription_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every five minutes: messages that wait, how old the oldest of them is, and messages stuck for good.

    A message waits from the first instant at or after its publishing until the
    one at or after its first acknowledgement. Messages are first summed up by
    these two instants, so what is put in order is one row for every five
    minutes (105,120 a year), however many messages there are.
    """
    settled = materialize(C.settle(spark, read_deliveries(spark, data_dir), read_ledger(spark, data_dir)).select(
        "message_id", "delivered_at", "acked"), "settled")
    answered = settled.where("acked").groupBy("message_id").agg(F.min("delivered_at").alias("acked_at"))
    published = read_messages(spark, data_dir).select("message_id", "published_at")

    def tick(at: str, rounded=F.floor):
        return rounded(F.unix_micros(at) / F.lit(TICK_US)).cast("long")

    spans = materialize(published.join(answered, "message_id", "left").groupBy(
        tick("published_at", F.ceil).alias("start"), tick("acked_at", F.ceil).alias("end")).agg(
        F.count("*").alias("messages"), F.min("published_at").alias("oldest")), "spans")
    waits, one, none = spans.where("start < end"), F.col("messages"), F.lit(0).cast("long")
    changes = (
        waits.select(F.col("start").alias("tick"), one.alias("waiting"), none.alias("stuck"), F.lit(None).cast("timestamp").alias("oldest"))
        .unionByName(waits.select(F.col("end").alias("tick"), (-one).alias("waiting"), none.alias("stuck"), "oldest"))
        .unionByName(spans.where("end is null").select(
            F.col("start").alias("tick"), none.alias("waiting"), one.alias("stuck"), F.lit(None).cast("timestamp").alias("oldest")))
        .groupBy("tick").agg(F.sum("waiting").alias("waiting"), F.sum("stuck").alias("stuck"), F.min("oldest").alias("oldest")))
    edges = published.select(tick("published_at").alias("first"), F.lit(None).cast("long").alias("last")).unionByName(
        settled.select(F.lit(None).cast("long").alias("first"), tick("delivered_at").alias("last")))
    # One instant more than is returned: the last messages are acknowledged by then.
    ticks = edges.agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first <= last").select(
        "last", F.explode(F.sequence("first", F.col("last") + 1)).alias("tick"))
    until, after = Window.orderBy("tick"), Window.orderBy("tick").rowsBetween(1, Window.unboundedFollowing)
    at = F.timestamp_micros(F.col("tick") * TICK_US)
    states = ticks.join(changes, "tick", "left").select(
        "tick", "last", at.alias("at"), F.coalesce(F.sum("waiting").over(until), none).alias("waiting"),
        F.coalesce(F.sum("stuck").over(until), none).alias("stuck"), F.min("oldest").over(after).alias("oldest"))
    # The oldest message still to be acknowledged later waits now, unless it is yet to be published.
    age = (F.unix_micros("at") - F.unix_micros("oldest")) / F.lit(1_000_000.0)
    return states.where("tick <= last").select("at", "waiting", "stuck", F.when(age >= 0, age).alias("oldest_waiting_seconds"))


# Reference SQL (DuckDB) stating what the topic and delivery-log queries return,
# over views named messages and deliveries.
DELIVERY_LAG_BY_MESSAGE_SQL = """
WITH d AS (SELECT DISTINCT delivery_id, attempt, message_id, delivered_at FROM deliveries)
SELECT m.message_id, m.published_at, min(d.delivered_at) AS first_delivered_at,
       (epoch_us(min(d.delivered_at)) - epoch_us(m.published_at)) / 1000000.0 AS lag_seconds,
       count(DISTINCT d.delivery_id) AS deliveries, count(*) AS attempts
FROM messages m JOIN d ON d.message_id = m.message_id
GROUP BY m.message_id, m.published_at
"""

DELIVERY_LAG_HOURLY_SQL = """
WITH lags AS (
  SELECT m.message_id, (epoch_us(min(d.delivered_at)) - epoch_us(m.published_at)) / 1000000.0 AS lag_seconds
  FROM messages m JOIN deliveries d ON d.message_id = m.message_id
  GROUP BY m.message_id, m.published_at)
SELECT time_bucket(INTERVAL 1 hour, m.published_at) AS hour_start, count(*) AS messages,
       count(l.lag_seconds) AS delivered, count(*) FILTER (WHERE l.lag_seconds > 60) AS slow,
       max(l.lag_seconds) AS max_lag_seconds
FROM messages m LEFT JOIN lags l ON l.message_id = m.message_id
GROUP BY 1
"""

ORPHAN_DELIVERIES_SQL = """
SELECT DISTINCT delivery_id, attempt, message_id, delivered_at
FROM deliveries d
WHERE NOT EXISTS (SELECT 1 FROM messages m WHERE m.message_id = d.message_id)
"""

UNDELIVERED_MESSAGES_SQL = """
SELECT message_id, published_at, producer
FROM messages m
WHERE NOT EXISTS (SELECT 1 FROM deliveries d WHERE d.message_id = m.message_id)
"""
