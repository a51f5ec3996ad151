"""Erasure of patients from every stored table, as privacy requests demand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow import schemas
from studyflow.functions.json import field, string_value
from studyflow.operators.messages import decode_payloads
from studyflow.plans.tables import read_if_exists
from studyflow.session import query, scratch_path
from studyflow.sources import read_table

TEST_PATIENT = "PHANTOM-QA-01"
# The tables with raw bodies: schema, the column with the body, and what identifies a row.
RAW_TABLES = {
    "requests": (schemas.REQUESTS, "body", ["request_id"]),
    "messages": (schemas.MESSAGES, "payload", ["message_id"]),
    "deliveries": (schemas.DELIVERIES, "payload", ["delivery_id", "attempt"]),
}


def mentions(content: Column, ids: Sequence[str]) -> Column:
    """True if binary ``content`` holds one of the texts in UTF-8 or in UTF-16 of either byte order."""
    patterns = {i.encode(encoding, "surrogatepass") for i in ids for encoding in ("utf-8", "utf-16-le", "utf-16-be")}
    return F.exists(F.array(*[F.lit(p) for p in sorted(patterns)]), lambda p: F.contains(content, p))


def concerning(rows: DataFrame, body: str, patient_ids: Sequence[str]) -> DataFrame:
    """Rows with ``erase``: true if their body is about one of the patients.

    In a JSON object that is what its patient_id says. Anything else, which
    nobody can take apart for sure, counts when it holds the id anywhere. A null
    body is about nobody.
    """
    ids = list(dict.fromkeys(patient_ids))
    if not ids:
        return rows.withColumn("erase", F.lit(False))
    decoded = decode_payloads(rows.withColumn("_content", F.col(body).cast("binary")), "_content")
    named = string_value(field(F.col("v"), "patient_id")).isin(ids)
    erase = F.when(F.col("problem").isNull(), named).otherwise(mentions(F.col("_content"), ids))
    return decoded.select(*rows.columns, F.coalesce(erase, F.lit(False)).alias("erase"))


def erase_derived(spark: SparkSession, source: str, target: str, patient_ids: Sequence[str]) -> None:
    """Copy a job's processed events, quarantine and audit records from ``source`` to ``target`` without the patients; missing tables are skipped."""
    ids = list(patient_ids)
    of_patient = {
        "processed": lambda rows: rows.withColumn("erase", F.col("patient_id").isin(ids)),
        "audit": lambda rows: rows.withColumn("erase", F.col("fields")["patient_id"].isin(ids)),
        "quarantine": lambda rows: concerning(rows, "body", ids),
        "topic": lambda rows: concerning(rows, "payload", ids),
    }
    for name, mark in of_patient.items():
        rows = read_if_exists(spark, f"{source}/{name}")
        if rows is not None:
            kept = mark(rows).where(~F.coalesce("erase", F.lit(False))).drop("erase")
            kept.write.partitionBy(*(["day"] if "day" in rows.columns else [])).parquet(f"{target}/{name}")


@query
def erase_patients(spark: SparkSession, data_dir: str, patient_ids: Sequence[str] = (TEST_PATIENT,), root: str | None = None,
                   jobs: Sequence[str] = ()) -> DataFrame:
    """Write all tables anew without the given patients; how many rows of each raw table went and stayed.

    ``jobs`` are folders in which the API or worker job keeps its tables; their
    cleaned copies go to ``root/jobs/0`` and so on. Nothing but kept rows is ever
    written, and the ids appear in no log record.
    """
    root = root or scratch_path(spark, "erasure")
    counts = None
    for name, (schema, body, key) in RAW_TABLES.items():
        marked = concerning(read_table(spark, data_dir, name, schema), body, patient_ids)
        marked.where("not erase").drop("erase").write.parquet(f"{root}/{name}.parquet")
        row = F.struct(*key)
        count = marked.agg(F.countDistinct(F.when(F.col("erase"), row)).alias("removed"),
                           F.countDistinct(F.when(~F.col("erase"), row)).alias("kept")).select(F.lit(name).alias("table_name"), "removed", "kept")
        counts = count if counts is None else counts.unionByName(count)
    for number, job in enumerate(jobs):
        erase_derived(spark, job, f"{root}/jobs/{number}", patient_ids)
    return counts
