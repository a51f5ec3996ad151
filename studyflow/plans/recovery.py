"""Getting back what went wrong: lost studies, rejects that can be mended, and a worker that forgot its marks."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow import schemas
from studyflow.functions.coerce import EDGE_SPACE
from studyflow.functions.json import field, string_value
from studyflow.functions.keys import fresh_key
from studyflow.functions.text import compatible_form
from studyflow.operators import dedup
from studyflow.operators import validate as V
from studyflow.operators.worker import decode_deliveries
from studyflow.plans import consume as C
from studyflow.plans import ingest as I
from studyflow.plans.tables import append_new
from studyflow.plans.worker import SETTLED_SCHEMA, store_ledger
from studyflow.session import materialize, query, scratch_path
from studyflow.sources import read_deliveries, read_ledger, read_messages, read_requests

KEY = ["delivery_id", "attempt"]


@query
def lost_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published messages whose study was never processed, and why: the list to have sent again.

    A study is not lost if another delivery or an earlier run processed its key.
    Only payloads of messages that were never acknowledged are decoded.
    """
    ledger = read_ledger(spark, data_dir)
    settled = materialize(C.settle(spark, read_deliveries(spark, data_dir), ledger).select(
        "message_id", "event_id", "id_generated", "outcome", "acked"), "settled")
    answers = settled.groupBy("message_id").agg(F.count("*").alias("attempts"), F.max("acked").alias("answered"))
    open_messages = read_messages(spark, data_dir).join(answers, "message_id", "left").where("answered is null or not answered")
    decoded = decode_deliveries(open_messages, fresh=fresh_key("message", F.col("message_id")))
    known = settled.where((F.col("outcome") == dedup.PROCESSED) & ~F.col("id_generated")).select("event_id").unionByName(
        ledger.select("event_id")).distinct()
    reason = (F.when(F.col("attempts").isNull(), "undelivered").when(F.col("problem").isNotNull(), "bad_payload")
              .when(~F.col("usable"), "bad_event_id").otherwise("missing_key"))
    return decoded.join(known, "event_id", "left_anti").select(
        "message_id", "producer", "published_at", "patient_id", F.coalesce("attempts", F.lit(0)).alias("attempts"), reason.alias("reason"))


# A decimal number whose point may be written as a comma.
COMMA_DECIMAL = r"^[+-]?(?:[0-9]+[.,]?[0-9]*|[.,][0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def millimetres(text: Column) -> Column:
    """The number in texts such as ``1,5 mm``; null for others."""
    bare = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, EDGE_SPACE, ""), r"(?i)mm\z", ""), EDGE_SPACE, "")
    return F.when(bare.rlike(COMMA_DECIMAL), F.translate(bare, ",", ".").try_cast("double"))


def mend(requests: DataFrame) -> DataFrame:
    """Rejected requests that pass once modality and slice thickness are written as they should be.

    They are returned as validated, accepted requests; ``mended`` names the
    fields that changed. Requests with any further fault are left out.
    """
    def only(e: Column) -> Column:
        return ((e["field"] == "modality") & (e["type"] == "literal_error")) | (
            (e["field"] == "slice_thickness") & (e["type"] == "float_parsing"))

    rejected = V.validated(requests, keep_value=True).where(~F.col("accepted") & F.forall("errors", only))
    code = F.upper(F.regexp_replace(compatible_form(F.col("modality")), EDGE_SPACE, ""))
    read = rejected.withColumns({
        "modality": code, "mended": F.col("errors.field"),
        "slice_thickness": F.coalesce("slice_thickness", millimetres(string_value(field(F.col("v"), "slice_thickness"))))})
    return read.where(F.col("modality").isin(*schemas.MODALITIES) & (F.col("slice_thickness") > 0)).withColumn("accepted", F.lit(True))


@query
def repair_rejects(spark: SparkSession, data_dir: str, tables: I.IngestTables | None = None) -> DataFrame:
    """Mended requests as typed events; each is published to the topic once, under its request's message id."""
    tables = tables or I.IngestTables(scratch_path(spark, "repair"))
    mended = materialize(mend(read_requests(spark, data_dir)).drop("v"), "mended")
    append_new(I.topic_rows(mended), tables.topic, ["message_id"], at="published_at")
    return mended.select("request_id", *schemas.EVENT_FIELDS, "mended")


def correct_after_ledger_loss(spark: SparkSession, deliveries: DataFrame, ledger: DataFrame, root: str, target: str,
                              lost_at: datetime, ttl_seconds: int = schemas.TTL_SECONDS) -> DataFrame:
    """Correct what a worker job decided after its ledger lost all marks at ``lost_at``; returns the wrong decisions.

    Only keys with a mark that was live at that instant can have gone wrong, so
    only their later deliveries are settled again, however long ago the loss
    was. ``root`` holds the job's tables and stays as it is. The corrected
    outcomes, processed events and ledger go to the new folder ``target``, from
    which the job can go on; a second recovery there finds nothing. The audit
    log, a record of what was done, isn't copied.
    """
    cut, day = F.lit(lost_at), lost_at.astimezone(timezone.utc).date()
    outcomes = spark.read.schema(SETTLED_SCHEMA).parquet(f"{root}/outcomes")
    life = timedelta(seconds=ttl_seconds) + timedelta(days=1)
    own = C.ledger_rows(outcomes.where((F.col("day") >= F.lit(day - life)) & (F.col("delivered_at") < cut)), ttl_seconds)
    marks = ledger.select(*schemas.LEDGER.names).unionByName(own)
    forgotten = marks.where((F.col("processed_at") < cut) & (F.col("expires_at").isNull() | (F.col("expires_at") > cut)))
    doubtful = materialize(
        outcomes.where((F.col("day") >= F.lit(day)) & (F.col("delivered_at") >= cut))
        .join(forgotten.select("event_id").distinct(), "event_id", "left_semi")
        .select(*KEY, F.col("outcome").alias("live_outcome")), "doubtful")
    again = deliveries.where(F.col("delivered_at") >= cut).join(doubtful.select(*KEY), KEY, "left_semi").select(*deliveries.columns)
    settled = C.settle(spark, again, marks, ttl_seconds=ttl_seconds)
    wrong = materialize(settled.join(doubtful, KEY).where("outcome != live_outcome"), "wrong")

    dated = F.to_date("delivered_at").alias("day")
    processed = C.processed_events(wrong).select("*", dated)
    kept = spark.read.schema(processed.schema).parquet(f"{root}/processed").join(wrong.select(*KEY), KEY, "left_anti")
    corrected = outcomes.join(wrong.select(*KEY), KEY, "left_anti").unionByName(
        wrong.select(*C.OUTCOME_COLUMNS, "delivered_at", dated))
    for name, table in (("processed", kept.unionByName(processed)), ("outcomes", corrected)):
        table.hint("rebalance", "day").write.partitionBy("day").parquet(f"{target}/{name}")
    newest = outcomes.agg(F.max("day")).first()[0]
    if newest is not None:
        store_ledger(spark, ledger, target, newest, ttl_seconds=ttl_seconds)
    return wrong.select(*KEY, "event_id", "delivered_at", "live_outcome", F.col("outcome").alias("true_outcome"))
