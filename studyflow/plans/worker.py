"""Queries over the delivery log: the worker's steps, its jobs and their reports.

Outcomes always come from :func:`studyflow.plans.consume.settle`, the batch
worker seeded from the ledger, so every report agrees with the job.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyflow import schemas
from studyflow.functions.json import canonical_json, field, type_name
from studyflow.operators import dedup
from studyflow.operators.messages import decode_messages as classify_payloads
from studyflow.operators.ordering import previous_in_key
from studyflow.operators.worker import assign_event_id as keys_of
from studyflow.operators.worker import decode_deliveries
from studyflow.operators.worker import process_events as keyed_events
from studyflow.plans import consume as C
from studyflow.plans.tables import append_new, days_of, read_days, read_if_exists, read_latest, write_version
from studyflow.session import materialize, query, scratch_path
from studyflow.sources import read_deliveries, read_ledger, read_messages

TTL_US = schemas.TTL_SECONDS * 1_000_000
RANGE_CUTOFF = datetime(2026, 3, 15, tzinfo=timezone.utc)


def _settled(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return C.settle(spark, read_deliveries(spark, data_dir), read_ledger(spark, data_dir), **kw)


@query
def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery's payload: usable object, or bad_utf8 / bad_json / not_object; key count."""
    return classify_payloads(read_deliveries(spark, data_dir))


@query
def assign_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dedup key of each decodable delivery, fresh when event_id is falsy."""
    return keys_of(read_deliveries(spark, data_dir))


@query
def process_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, patient and modality of deliveries with a usable key; ok when both keys are present."""
    return keyed_events(read_deliveries(spark, data_dir))


@query
def lookup_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries with a usable key and whether the given ledger holds it live at delivery time."""
    d = decode_deliveries(read_deliveries(spark, data_dir)).where("usable")
    d = d.select("delivery_id", "attempt", F.col("event_id").alias("key"), "id_generated", F.unix_micros("delivered_at").alias("t"))
    tested = dedup.with_live(d, read_ledger(spark, data_dir), "key", "t", "live")
    return tested.select("delivery_id", "attempt", F.col("key").alias("event_id"), (~F.col("id_generated") & F.col("live")).alias("live"))


@query
def dedup_events(spark: SparkSession, data_dir: str, max_group_rows: int = dedup.DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """Anchored 24-hour suppression over the delivery log alone (no ledger), payload keys only."""
    d = decode_deliveries(read_deliveries(spark, data_dir)).where(F.col("usable") & ~F.col("id_generated"))
    labeled = dedup.anchored_dedup(spark, C.prepare_deliveries(d), max_group_rows=max_group_rows)
    return labeled.select("delivery_id", "attempt", "event_id", "outcome",
                          F.timestamp_micros("_expires_us").alias("expires_at"))


# The outcomes table of the worker job, which also keeps when each delivery came.
SETTLED_SCHEMA = f"{schemas.OUTCOME_SCHEMA}, delivered_at timestamp, day date"
# How much older than the newest delivery a later one may be and still find its key's marks in the written ledger.
LATENESS = timedelta(days=3)


def marks_with_own(spark: SparkSession, ledger: DataFrame | None, root: str, live_on: date, ttl_seconds: int) -> DataFrame | None:
    """The ledger's marks and those of the deliveries processed under ``root`` that may be live on the day ``live_on`` or later."""
    marks = None if ledger is None else ledger.select(*schemas.LEDGER.names).distinct()
    outcomes = read_if_exists(spark, f"{root}/outcomes", SETTLED_SCHEMA)
    if outcomes is None:
        return marks
    since = live_on - timedelta(seconds=ttl_seconds) - timedelta(days=1)
    own = C.ledger_rows(outcomes.where(F.col("day") >= F.lit(since)), ttl_seconds)
    return own if marks is None else marks.unionByName(own).distinct()


def store_run(settled: DataFrame, root: str) -> None:
    """Append a run's processed events, audit records and, last, outcomes to the tables under ``root``."""
    key = ["delivery_id", "attempt"]
    append_new(C.processed_events(settled), f"{root}/processed", key, at="delivered_at")
    append_new(delivery_audit(settled), f"{root}/audit", ["source_id", "attempt"], at="logged_at")
    append_new(settled.select(*C.OUTCOME_COLUMNS, "delivered_at"), f"{root}/outcomes", key, at="delivered_at")


def store_ledger(spark: SparkSession, ledger: DataFrame | None, root: str, newest: date, *,
                 ttl_seconds: int = schemas.TTL_SECONDS, lateness: timedelta = LATENESS) -> None:
    """Write the ledger that the outcomes under ``root`` leave, without marks that lapsed ``lateness`` before the day ``newest``."""
    horizon = newest - lateness
    write_version(marks_with_own(spark, ledger, root, horizon, ttl_seconds).where(
        F.col("expires_at").isNull() | (F.col("expires_at") > F.lit(horizon))), f"{root}/ledger")


def consume_job(spark: SparkSession, deliveries: DataFrame, ledger: DataFrame | None, root: str, *,
                ttl_seconds: int = schemas.TTL_SECONDS, lateness: timedelta = LATENESS, **kw) -> DataFrame:
    """Settle the deliveries that ``root`` has no outcome for; returns the outcomes of all given ones.

    Appends processed events, audit records and outcomes to those of earlier
    runs, whose processed deliveries also seed this one. Last, the ledger is
    written as a new version, without the marks that lapsed more than
    ``lateness`` before the newest delivery. A rerun settles nothing again and
    gives the same ledger; a run that broke off anywhere can be repeated, with
    any ledger that an earlier run left.
    """
    key, stored = ["delivery_id", "attempt"], f"{root}/outcomes"
    days = days_of(deliveries, "delivered_at")
    done = read_days(spark, stored, SETTLED_SCHEMA, days)
    new = deliveries if done is None else deliveries.join(done.select(*key), key, "left_anti").select(*deliveries.columns)
    seed = marks_with_own(spark, ledger, root, min(days, default=date.max), ttl_seconds)
    store_run(materialize(C.settle(spark, new, seed, ttl_seconds=ttl_seconds, **kw), "settled"), root)
    if days:
        store_ledger(spark, ledger, root, max(days), ttl_seconds=ttl_seconds, lateness=lateness)
    outcomes = read_days(spark, stored, SETTLED_SCHEMA, days)
    return outcomes.join(deliveries.select(*key), key, "left_semi").select(*C.OUTCOME_COLUMNS)


@query
def consume_deliveries(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The worker as a batch job: every delivery settled, seeded from the ledger."""
    root = root or scratch_path(spark, "consume")
    return consume_job(spark, read_deliveries(spark, data_dir), read_ledger(spark, data_dir), root)


@query
def consume_deliveries_range(spark: SparkSession, data_dir: str, cutoff: datetime = RANGE_CUTOFF) -> DataFrame:
    """Two incremental runs split at ``cutoff``; the second is seeded only by the ledger the first wrote."""
    root = scratch_path(spark, "consume-range")
    deliveries = read_deliveries(spark, data_dir)
    before = deliveries.where(F.col("delivered_at") < F.lit(cutoff))
    after = deliveries.where(F.col("delivered_at") >= F.lit(cutoff))
    consume_job(spark, before, read_ledger(spark, data_dir), f"{root}/first")
    left_ledger = read_latest(spark, f"{root}/first/ledger")
    return consume_job(spark, after, left_ledger, f"{root}/second")


@query
def mark_processed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ledger marks of a worker run, appended to the ledger table ``root/ledger`` unless already there."""
    marks = materialize(C.marks(_settled(spark, data_dir)), "marks")
    append_new(marks, f"{root or scratch_path(spark, 'marks')}/ledger", ["delivery_id", "attempt"], at="processed_at")
    return marks


@query
def write_processed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The processed-events table ``root/processed``, replaced on every run."""
    table = f"{root or scratch_path(spark, 'processed')}/processed"
    write_version(_processed(spark, data_dir), table)
    return read_latest(spark, table)


def _processed(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.processed_events(_settled(spark, data_dir))


@query
def rebuild_ledger(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """The ledger after consuming the log: per live key at ``as_of``, its latest mark.

    ``as_of`` defaults to the latest delivery time. The table is written as a
    new version that readers switch to at once.
    """
    settled = materialize(_settled(spark, data_dir), "settled")
    ledger = read_ledger(spark, data_dir).select("event_id", "processed_at", "expires_at")
    new = (settled.where((F.col("outcome") == dedup.PROCESSED) & ~F.col("id_generated"))
           .select("event_id", F.col("delivered_at").alias("processed_at"), "expires_at"))
    marks = ledger.unionByName(new)
    if as_of is None:
        as_of = settled.agg(F.max("delivered_at")).first()[0]
    cut = F.lit(as_of)
    current = marks.where(F.col("processed_at") <= cut)
    rank = F.struct(F.col("expires_at").isNull().alias("unbounded"), F.col("expires_at"), F.col("processed_at"))
    latest = current.groupBy("event_id").agg(F.max(rank).alias("m"))
    live = latest.where(F.col("m.unbounded") | (F.col("m.expires_at") > cut))
    out = live.select("event_id", F.col("m.processed_at").alias("processed_at"),
                      F.col("m.expires_at").alias("expires_at"))
    root = scratch_path(spark, "ledger")
    write_version(out, root)
    return read_latest(spark, root)


@query
def settle_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message: deliveries, acks, nacks and the outcome of its last delivery."""
    s = _settled(spark, data_dir)
    order = F.struct("delivered_at", "delivery_id", "attempt")
    return s.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum(F.col("acked").cast("long")).alias("acks"),
        F.sum((~F.col("acked")).cast("long")).alias("nacks"),
        F.max_by("outcome", order).alias("final_outcome"))


@query
def retry_failed(spark: SparkSession, data_dir: str, max_attempts: int = schemas.MAX_ATTEMPTS) -> DataFrame:
    """Next attempt for each delivery whose highest attempt failed below the cap; appended to a retry table."""
    s = _settled(spark, data_dir)
    last = s.groupBy("delivery_id").agg(F.max_by(F.struct("attempt", "outcome", "delivered_at"), "attempt").alias("l"))
    due = last.where((F.col("l.outcome") == dedup.FAILED) & (F.col("l.attempt") < max_attempts))
    src = read_deliveries(spark, data_dir).select("delivery_id", "attempt", "message_id", "payload", "delivered_at")
    nxt = (due.select("delivery_id", F.col("l.attempt").alias("attempt"))
           .join(src, ["delivery_id", "attempt"])
           .select("delivery_id", (F.col("attempt") + 1).cast("int").alias("attempt"), "message_id", "payload",
                   backoff(F.col("delivered_at"), F.col("attempt")).alias("delivered_at")))
    root = scratch_path(spark, "retry")
    nxt.write.mode("append").parquet(f"{root}/next_round")
    return spark.read.parquet(f"{root}/next_round")


def backoff(delivered_at, attempt):
    """When a nacked attempt is delivered again: 2^attempt minutes later."""
    return F.timestamp_micros(F.unix_micros(delivered_at) + F.lit(60_000_000) * F.pow(F.lit(2), attempt).cast("long"))


def _dead_letters(settled: DataFrame, max_attempts: int) -> DataFrame:
    per = settled.groupBy("delivery_id").agg(
        F.first("message_id").alias("message_id"),
        F.countDistinct(F.when(F.col("outcome") == dedup.FAILED, F.col("attempt"))).cast("int").alias("failed_attempts"),
        F.max(F.when((F.col("outcome") == dedup.FAILED) & (F.col("attempt") >= max_attempts), F.lit(1))).alias("_capped"),
        F.min("delivered_at").alias("first_at"), F.max("delivered_at").alias("last_at"))
    return per.where(F.col("_capped") == 1).drop("_capped")


@query
def dead_letter_deliveries(spark: SparkSession, data_dir: str, max_attempts: int = schemas.MAX_ATTEMPTS) -> DataFrame:
    """Deliveries that failed at or beyond the attempt cap, written to the dead-letter table."""
    root = scratch_path(spark, "dead-letter")
    _dead_letters(_settled(spark, data_dir), max_attempts).write.mode("overwrite").parquet(f"{root}/dead_letter")
    return spark.read.parquet(f"{root}/dead_letter")


@query
def dedup_by_message_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opt-in dedup keyed on the broker's message id: redeliveries suppressed for 24 hours."""
    d = decode_deliveries(read_deliveries(spark, data_dir))
    ok = F.col("problem").isNull()
    prepared = dedup.prepare(d, key="message_id", time="delivered_at", order=["delivery_id", "attempt"],
                             good=ok & F.col("has_keys"), dedupable=ok, ttl_seconds=schemas.TTL_SECONDS)
    return dedup.anchored_dedup(spark, prepared).select("delivery_id", "attempt", "message_id", "outcome")


def _keyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries with a usable payload key (generated keys left out), with time in microseconds."""
    d = decode_deliveries(read_deliveries(spark, data_dir)).where(F.col("usable") & ~F.col("id_generated"))
    return d.withColumn("_t", F.unix_micros("delivered_at")).withColumn("_rid", F.struct("delivery_id", "attempt"))


@query
def dedup_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept by the anchored rule versus first-only, 24-hour gap and calendar-day dedup."""
    rows = materialize(_keyed_rows(spark, data_dir).where("has_keys"), "rows")
    prepared = C.prepare_deliveries(rows.drop("_t", "_rid"))
    anchored = dedup.anchored_dedup(spark, prepared).where(F.col("outcome") == dedup.PROCESSED)
    gaps = previous_in_key(rows, "event_id", "_t", "_rid")
    kept_gap = gaps.where(F.col("_prev_t").isNull() | (F.col("_t") - F.col("_prev_t") >= TTL_US))
    counts = [
        anchored.select(F.lit("anchored").alias("method"), F.count(F.lit(1)).alias("kept")),
        rows.select(F.lit("first_only").alias("method"), F.countDistinct("event_id").alias("kept")),
        kept_gap.select(F.lit("gap_24h").alias("method"), F.count(F.lit(1)).alias("kept")),
        rows.select(F.lit("calendar_day").alias("method"),
                    F.countDistinct("event_id", F.to_date("delivered_at")).alias("kept")),
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


@query
def resend_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between consecutive deliveries of a key, bucketed around the 24-hour window."""
    gaps = previous_in_key(_keyed_rows(spark, data_dir), "event_id", "_t", "_rid").where(F.col("_prev_t").isNotNull())
    g = F.col("_t") - F.col("_prev_t")
    bucket = (F.when(g < 60_000_000, F.lit("under_1m")).when(g < 3_600_000_000, F.lit("under_1h"))
              .when(g < TTL_US, F.lit("under_24h")).otherwise(F.lit("at_least_24h")))
    return gaps.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("gaps"))


@query
def hot_event_ids(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most delivered payload keys with their processed count and first / last delivery."""
    s = _settled(spark, data_dir).where(F.col("usable") & ~F.col("id_generated"))
    per = s.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum((F.col("outcome") == dedup.PROCESSED).cast("long")).alias("processed"),
        F.min("delivered_at").alias("first_at"), F.max("delivered_at").alias("last_at"))
    top = per.orderBy(F.col("deliveries").desc(), F.col("event_id").asc()).limit(k)
    w = Window.orderBy(F.col("deliveries").desc(), F.col("event_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "event_id", "deliveries", "processed",
                      "first_at", "last_at")


@query
def outcomes_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per UTC hour and outcome."""
    s = _settled(spark, data_dir)
    return (s.groupBy(F.date_trunc("hour", "delivered_at").alias("hour_start"), "outcome")
            .agg(F.count(F.lit(1)).alias("deliveries")))


@query
def redelivery_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and failures per attempt number."""
    s = _settled(spark, data_dir)
    return s.groupBy("attempt").agg(F.count(F.lit(1)).alias("deliveries"),
                                    F.sum((~F.col("acked")).cast("long")).alias("failed"))


@query
def producer_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per publishing client and outcome (NULL producer: message not in the topic log)."""
    s = _settled(spark, data_dir).select("message_id", "outcome")
    m = read_messages(spark, data_dir).select("message_id", "producer")
    return (s.join(m, "message_id", "left").groupBy("producer", "outcome")
            .agg(F.count(F.lit(1)).alias("deliveries")))


@query
def failures_by_reason_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed deliveries per UTC day and reason: bad_payload, bad_event_id or missing_key."""
    s = _settled(spark, data_dir).where(F.col("outcome") == dedup.FAILED)
    reason = (F.when(F.col("problem").isNotNull(), F.lit("bad_payload"))
              .when(~F.col("usable"), F.lit("bad_event_id")).otherwise(F.lit("missing_key")))
    return (s.groupBy(F.to_date("delivered_at").alias("day"), reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("failures"), F.countDistinct("message_id").alias("messages")))


@query
def distinct_patients_per_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed events and distinct patients per modality value on the worker side."""
    return (_processed(spark, data_dir).groupBy("modality")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("patient_id").alias("patients")))


@query
def patient_study_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient: processed studies, distinct dates, modalities and first / last processing time."""
    p = _processed(spark, data_dir).where(F.col("patient_id").isNotNull())
    return p.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("study_date").alias("study_dates"),
        F.array_sort(F.collect_set("modality")).alias("modalities"),
        F.min("delivered_at").alias("first_at"), F.max("delivered_at").alias("last_at"))


@query
def event_id_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census of event_id values: deliveries per kind, undecodable payloads included."""
    d = decode_deliveries(read_deliveries(spark, data_dir), keep_value=True)
    idv = field(F.col("v"), "event_id")
    t = type_name(idv)
    num = F.try_variant_get(idv, "$", "double")
    # A variant keeps an integer of more than 38 digits as a double, but its key has them all.
    is_int = (t == "BIGINT") | t.rlike(r"^DECIMAL\(\d+,0\)$") | F.col("event_id").rlike(r"^-?[0-9]{39,}\z")
    k = F.col("id_kind")
    kind = (F.when(F.col("problem").isNotNull(), F.lit("undecodable"))
            .when(k == "absent", F.lit("absent")).when(k == "null", F.lit("null"))
            .when(k == "boolean", F.when(F.try_variant_get(idv, "$", "boolean"), F.lit("true")).otherwise(F.lit("false")))
            .when((k == "number") & (num == 0), F.lit("zero"))
            .when((k == "number") & is_int, F.lit("integer"))
            .when(k == "number", F.lit("other_number"))
            .when((k == "string") & (F.try_variant_get(idv, "$", "string") == ""), F.lit("empty_string"))
            .when(k == "string", F.lit("string"))
            .when((k == "array") & (F.size(F.try_variant_get(idv, "$", "array<variant>")) == 0), F.lit("empty_array"))
            .when(k == "array", F.lit("array"))
            .when((k == "object") & (F.size(F.try_variant_get(idv, "$", "map<string,variant>")) == 0),
                  F.lit("empty_object"))
            .otherwise(F.lit("object")))
    return d.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("deliveries"))


@query
def id_payload_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload keys delivered with differing contents (compared as parsed JSON)."""
    d = decode_deliveries(read_deliveries(spark, data_dir), keep_value=True).where(
        F.col("usable") & ~F.col("id_generated"))
    c = d.select("event_id", F.sha2(canonical_json(F.col("v")), 256).alias("content"))
    per = c.groupBy("event_id").agg(F.countDistinct("content").alias("contents"),
                                    F.count(F.lit(1)).alias("deliveries"))
    return per.where(F.col("contents") >= 2)


@query
def approx_top_devices(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Devices sending at least ``share`` of processed events, with their counts."""
    p = materialize(_processed(spark, data_dir).where(F.col("device_id").isNotNull()).select("device_id"), "p")
    n = p.count()
    per = p.groupBy("device_id").agg(F.count(F.lit(1)).alias("events"))
    return per.where(F.col("events") >= F.lit(share * n))


@query
def approx_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate suppression with bounded memory per task.

    The anchored engine already bounds every group (hot keys are decided bucket
    by bucket), so this answer is exact: it never reports a false duplicate.
    """
    return dedup_events(spark, data_dir).select("delivery_id", "attempt", "event_id", "outcome")


@query
def approx_distinct_event_ids_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: deliveries with a payload key and the distinct keys among them.

    Keys are counted by a sketch of fixed size for each hour, within about 1%.
    """
    k = decode_deliveries(read_deliveries(spark, data_dir)).where(F.col("usable") & ~F.col("id_generated"))
    return k.groupBy(F.date_trunc("hour", "delivered_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.hll_sketch_estimate(F.hll_sketch_agg("event_id", F.lit(14))).alias("keys"))


def delivery_audit(settled: DataFrame, source: str = "delivery", source_id: str = "delivery_id") -> DataFrame:
    """One audit record per settled delivery."""
    out = F.col("outcome")
    event = (F.when(out == dedup.PROCESSED, F.lit("processing_event"))
             .when(out == dedup.DUPLICATE, F.lit("duplicate_event_skipped")).otherwise(F.lit("failed_to_process")))
    level = (F.when(out == dedup.PROCESSED, F.lit("INFO"))
             .when(out == dedup.DUPLICATE, F.lit("WARNING")).otherwise(F.lit("ERROR")))
    error = (F.when(F.col("problem").isNotNull(), F.concat(F.lit("undecodable payload: "), F.col("problem")))
             .when(~F.col("usable"), F.lit("unusable event_id"))
             .otherwise(F.lit("missing key patient_id or modality")))
    fields = (F.when(out == dedup.PROCESSED, F.create_map(
                F.lit("event_id"), F.col("event_id"), F.lit("patient_id"), F.col("patient_id"),
                F.lit("modality"), F.col("modality")))
              .when(out == dedup.DUPLICATE, F.create_map(F.lit("event_id"), F.col("event_id")))
              .otherwise(F.create_map(F.lit("error"), error)))
    return settled.select(F.lit(source).alias("source"), F.col(source_id).alias("source_id"),
                          "attempt", event.alias("event"), level.alias("level"),
                          F.col("delivered_at").alias("logged_at"), fields.alias("fields"))


@query
def audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit trail of the API and the worker, written to an audit table."""
    from studyflow.operators import validate as V
    from studyflow.plans.ingest import audit_records
    from studyflow.sources import read_requests

    api = audit_records(V.validated(read_requests(spark, data_dir)).withColumn("published", F.col("accepted")))
    worker = delivery_audit(_settled(spark, data_dir))
    root = scratch_path(spark, "audit")
    api.unionByName(worker).write.mode("overwrite").parquet(f"{root}/audit")
    return spark.read.parquet(f"{root}/audit")


# Robust z-scores above this are flagged as unusual thicknesses.
OUTLIER_SCORE = 3.5
# Scale that turns a median absolute deviation into a standard deviation for normal data.
MAD_SCALE = 1.4826


@query
def score_events_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-event analysis run on every processed event: how unusual is its slice thickness?

    The model is fitted on the processed events themselves: per modality, the
    median and the median absolute deviation (MAD) of finite thicknesses, both
    as approximate quantiles, so fitting is one bounded-memory aggregation per
    group. An event's score is its robust z-score |x - median| / (1.4826 MAD);
    scores above 3.5 are flagged. Events without a finite thickness get no score.
    """
    processed = materialize(_processed(spark, data_dir), "processed")
    x = F.col("slice_thickness")
    finite = processed.where(x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    centre = finite.groupBy(F.col("modality").alias("m")).agg(F.percentile_approx(x, 0.5, 10_000).alias("median"))
    deviations = finite.join(centre, F.col("modality").eqNullSafe(F.col("m")))
    model = deviations.groupBy("m", "median").agg(
        F.percentile_approx(F.abs(x - F.col("median")), 0.5, 10_000).alias("mad"))
    scored = processed.join(model, F.col("modality").eqNullSafe(F.col("m")), "left")
    finite_x = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    score = F.when(finite_x & (F.col("mad") > 0), F.abs(x - F.col("median")) / (F.lit(MAD_SCALE) * F.col("mad")))
    return scored.select("delivery_id", "attempt", "delivered_at", "event_id", "modality", "device_id",
                         "slice_thickness", score.alias("score"),
                         F.coalesce(score > OUTLIER_SCORE, F.lit(False)).alias("flagged"))


@query
def thickness_outliers_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and device: processed studies, how many the per-event model flags, and the worst score.

    A scanner whose share of flagged studies jumps is likely miscalibrated.
    """
    scored = score_events_model(spark, data_dir)
    return (scored.groupBy(F.to_date("delivered_at").alias("day"), "device_id")
            .agg(F.count(F.lit(1)).alias("events"), F.sum(F.col("flagged").cast("long")).alias("flagged"),
                 F.max("score").alias("max_score")))
