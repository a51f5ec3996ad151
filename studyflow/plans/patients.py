"""Patients written in more than one way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.functions.text import loose_form
from studyflow.operators import validate as V
from studyflow.plans import consume as C
from studyflow.session import materialize, query
from studyflow.sources import read_deliveries, read_ledger, read_requests


def lookalikes(patients: DataFrame) -> DataFrame:
    """Ids that differ from another only in case, accents, white space or invisible characters.

    ``patients`` holds one patient_id per event. Events are counted first, so
    only distinct ids are compared. Among ids that look alike, the main one has
    the most events; the first in code-point order wins ties.
    """
    counted = patients.where("patient_id is not null").groupBy("patient_id").agg(F.count("*").alias("events"))
    ids = materialize(counted.withColumn("form", loose_form(F.col("patient_id"))), "patients").where("form != ''")
    main = ids.groupBy("form").agg(
        F.min(F.struct(-F.col("events"), F.col("patient_id").alias("id"))).alias("main"), F.count("*").alias("ids"))
    return ids.join(main.where("ids > 1"), "form").select("patient_id", "events", F.col("main.id").alias("main_patient_id"))


@query
def patient_id_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient ids of accepted and processed events that look like others, each with its main spelling, to join up split histories."""
    accepted = V.project_event(read_requests(spark, data_dir)).select("patient_id")
    processed = C.processed_events(C.settle(spark, read_deliveries(spark, data_dir), read_ledger(spark, data_dir)))
    return lookalikes(accepted.unionByName(processed.select("patient_id")))
