"""Scans of the landed tables.

Every reader declares its schema, so nothing is inferred from the files, and
collapses the exact copies the landing and export steps produce: a request id
or a (delivery_id, attempt) pair that repeats always carries identical values.
The collapse is a hash aggregate that removes copies on the map side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyflow import schemas
from studyflow.session import parallelism, spread


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def distinct_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for tables where rows sharing a key are exact copies.

    A whole-row distinct then keeps the same rows as a distinct on ``keys``, as
    a hash aggregate (keeping the first row of each key would sort every
    payload). A large input is collapsed on the map side before the shuffle,
    so even a row copied a billion times never gathers in one task. A small
    input (scanned in fewer partitions than there are cores) is instead hash
    partitioned on ``keys`` into one partition per core, so the parsing that
    follows uses every core.
    """
    spark = df.sparkSession
    if df.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        return df.repartition(parallelism(spark), *keys).distinct()
    return df.distinct()


def read_requests(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """Landed request bodies, one row per request_id; bodies are untouched."""
    df = read_table(spark, data_dir, "requests", schemas.REQUESTS)
    return distinct_by(df, ["request_id"]) if distinct else spread(df)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic log; message_id is unique."""
    return spread(read_table(spark, data_dir, "messages", schemas.MESSAGES))


def read_deliveries(spark: SparkSession, data_dir: str, distinct: bool = True, columns: list[str] | None = None) -> DataFrame:
    """The subscription's delivery log, one row per (delivery_id, attempt).

    Only ``columns`` are read when given; with ``distinct`` they must include both keys.
    """
    df = read_table(spark, data_dir, "deliveries", schemas.DELIVERIES)
    if columns:
        df = df.select(*columns)
    return distinct_by(df, ["delivery_id", "attempt"]) if distinct else spread(df)


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported dedup ledger as stored (repeats and re-marks included)."""
    return read_table(spark, data_dir, "ledger", schemas.LEDGER)
