"""The corpus pipeline: from raw documents to packed training sequences.

Every stage works on all rows that the one before it kept. All but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyflow.llm import language, neardup, packing, quality, repeats
from studyflow.session import apply_settings, materialize
from studyflow.sources.tables import table_path


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass rules learned from the labelled ones."""
    return quality.keep_good(docs, quality.fit(docs, spark.read.parquet(table_path(data_dir, "labels"))))


def drop_unknown_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents near enough to a known language."""
    return language.keep_known(docs, language.fit(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies (five-word shingles, similarity 0.8)."""
    return neardup.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of 13 words or more that an earlier one holds."""
    return repeats.drop_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids packed into sequences of 1,024."""
    return packing.pack_documents(docs, keep_ids=True)


STAGES = [
    ("quality rules", drop_poor),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing each stage's result before the next."""
    apply_settings(spark)
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
