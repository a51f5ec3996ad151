"""Landing of bare JSON Lines request bodies into the request table.

Lines are read as plain text, never as inferred JSON: a line is a body exactly
as sent. Each line gets a request id that stays the same when the same files
are landed again: a hash of the file, the line's text and its occurrence
number among equal lines of that file. Equal lines are interchangeable, so the
numbering only has to hand out 1..n once per distinct line; it is computed
from per-partition counts and offsets, so even a line repeated millions of
times never gathers into one task or one array. Landing appends only ids the
table does not hold yet, so landing the same files twice adds nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyflow import schemas


def number_lines(spark: SparkSession, text_dir: str) -> DataFrame:
    """Lines of the text files in ``text_dir`` as (request_id, received_at, body)."""
    lines = spark.read.format("text").load(text_dir).select(
        F.col("value").alias("body"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("received_at"))
    parts = (lines.withColumn("part", F.spark_partition_id())
             .groupBy("file", "received_at", "body", "part").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("file", "body").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranged = parts.withColumn("offset", F.coalesce(F.sum("n").over(w), F.lit(0)))
    numbered = ranged.select("file", "received_at", "body",
                             F.explode(F.sequence(F.col("offset") + 1, F.col("offset") + F.col("n"))).alias("k"))
    return numbered.select(F.xxhash64("file", "body", "k").alias("request_id"),
                           F.col("received_at").cast("timestamp").alias("received_at"), "body")


def land_lines(spark: SparkSession, text_dir: str, table_path: str) -> DataFrame:
    """Append the lines of ``text_dir`` not yet landed to the request table at ``table_path``."""
    lines = number_lines(spark, text_dir)
    try:
        existing = spark.read.schema(schemas.REQUESTS).parquet(table_path)
        lines = lines.join(existing.select("request_id"), "request_id", "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    lines.write.mode("append").parquet(table_path)
    return spark.read.schema(schemas.REQUESTS).parquet(table_path)
