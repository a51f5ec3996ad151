"""The service's jobs driven by Structured Streaming.

Sources are file streams with declared schemas; each micro-batch goes through
``foreachBatch`` into per-batch folders that a replay overwrites with the same
content, and progress is kept in a checkpoint folder per job, so a job can be
stopped and restarted at any point. With ``available_now`` a run consumes what
is there and stops; without it the query keeps running until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from studyflow import schemas
from studyflow.functions.keys import fresh_key
from studyflow.operators import dedup
from studyflow.operators import validate as V
from studyflow.operators.worker import decode_deliveries
from studyflow.plans import consume as C
from studyflow.plans import ingest as I
from studyflow.plans.tables import days_of, read_days, write_version
from studyflow.plans.worker import delivery_audit
from studyflow.session import apply_settings, materialize, scratch_path, spread
from studyflow.sources import read_ledger, read_table, table_path
from studyflow.sources.tables import distinct_by
from studyflow.streaming.incremental import (
    StreamTables,
    current_decisions,
    decide_batch,
    read_batches,
    with_events,
    write_part,
)

DELIVERY_ID = ["delivery_id", "attempt"]
# What a micro-batch reads of a table of many files: each one has fixed costs, which small files would multiply.
TABLE_BATCH = 128 * 1024 * 1024


def stream_source(spark: SparkSession, folder: str, schema, name: str | None = None,
                  max_files: int = 1, max_bytes: int | None = None) -> DataFrame:
    """A file stream of the Parquet files in ``folder`` with a declared schema, ``max_files`` per micro-batch.

    ``name`` limits the stream to the files with that name (a table stored as one file).
    With ``max_bytes`` a micro-batch takes files of up to that many bytes in all instead, and one at least.
    """
    limit = ("maxBytesPerTrigger", max_bytes) if max_bytes else ("maxFilesPerTrigger", max_files)
    reader = spark.readStream.schema(schema).option(*limit)
    if name:
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def table_source(spark: SparkSession, data_dir: str, table: str, schema, source: str | None) -> DataFrame:
    """The stream of ``source`` (a folder of Parquet files) or else of the table in ``data_dir``, a file or a folder of files."""
    if source:
        return stream_source(spark, source, schema)
    path = table_path(data_dir, table)
    stored = spark._jvm.org.apache.hadoop.fs.Path(path)
    if stored.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(stored).isDirectory():
        return stream_source(spark, path, schema, max_bytes=TABLE_BATCH)
    return stream_source(spark, data_dir, schema, name=f"{table}.parquet")


def run(stream: DataFrame, handle, checkpoint: str, available_now: bool = True,
        pause: str = "1 minute", wait: bool = True) -> StreamingQuery:
    """Start ``handle(batch_df, batch_id)`` over the stream.

    With ``available_now`` the stream ends at the end of what is there, and
    ``wait`` waits for that; otherwise it looks for new input every ``pause``.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=pause)).start()
    if available_now and wait:
        query.awaitTermination()
    return query


# ---- the worker over the delivery log -------------------------------------------------------

def decide_deliveries(batch: DataFrame, batch_id: int, ledger: DataFrame | None, root: str,
                      payload_keys_only: bool = False, audited: bool = True) -> DataFrame:
    """Settle one micro-batch of deliveries and, if ``audited``, log what it decided; returns its decisions."""
    session, tables = batch.sparkSession, StreamTables(root)
    apply_settings(session)
    decoded = decode_deliveries(spread(batch))
    if payload_keys_only:
        decoded = decoded.where(F.col("usable") & ~F.col("id_generated"))
    decisions = decide_batch(session, C.prepare_deliveries(decoded), batch_id, tables, identity=DELIVERY_ID, ledger=ledger)
    if audited:
        audit = delivery_audit(with_events(session, decisions, tables, DELIVERY_ID, only_needed=True))
        audit.write.mode("overwrite").parquet(f"{tables.audit}/batch={batch_id}")
    return decisions


def consume_deliveries_stream_job(spark: SparkSession, stream: DataFrame, ledger: DataFrame | None, root: str,
                                  available_now: bool = True, payload_keys_only: bool = False,
                                  on_decided=None) -> StreamingQuery:
    """Run the delivery-log ``stream`` through the worker, with tables under ``root``.

    ``on_decided(decisions, batch_id)`` is called after each micro-batch.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        decisions = decide_deliveries(batch, batch_id, ledger, root, payload_keys_only)
        if on_decided is not None:
            on_decided(decisions, batch_id)

    return run(stream, handle, StreamTables(root).checkpoint, available_now)


def final_outcomes(spark: SparkSession, root: str, identity: list[str] = DELIVERY_ID) -> DataFrame:
    """Every row that a streaming worker has seen, decoded, with its current outcome."""
    tables = StreamTables(root)
    labeled = with_events(spark, current_decisions(spark, tables, identity), tables, identity)
    processed = F.col("outcome") == dedup.PROCESSED
    return C.finish(labeled.withColumn("_expires_us", F.when(processed, F.col("_t") + F.lit(schemas.TTL_SECONDS * 1_000_000))))


def current_processed(spark: SparkSession, root: str) -> DataFrame:
    """The processed-events table of a streaming worker."""
    return C.processed_events(final_outcomes(spark, root))


def current_ledger(spark: SparkSession, root: str, ledger: DataFrame | None, identity: list[str] = DELIVERY_ID) -> DataFrame:
    """The ledger of a streaming worker, also while it runs: its starting ledger and the marks of what is processed now."""
    processed = current_decisions(spark, StreamTables(root), identity).where(F.col("outcome") == dedup.PROCESSED)
    marks = C.ledger_rows(processed.withColumn("delivered_at", F.timestamp_micros("_t")))
    return marks if ledger is None else ledger.select(*marks.columns).unionByName(marks)


def save_ledger(spark: SparkSession, root: str, ledger: DataFrame | None, identity: list[str] = DELIVERY_ID) -> None:
    """Write the worker's ledger as a new version of ``root/ledger``, for the next run to start from."""
    write_version(current_ledger(spark, root, ledger, identity).distinct(), f"{root}/ledger")


def consume_deliveries_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                              source: str | None = None) -> DataFrame:
    """The worker as a stream over the delivery log, seeded by the ledger; final outcomes."""
    apply_settings(spark)
    root, ledger = root or scratch_path(spark, "consume-stream"), read_ledger(spark, data_dir)
    consume_deliveries_stream_job(spark, table_source(spark, data_dir, "deliveries", schemas.DELIVERIES, source), ledger, root)
    save_ledger(spark, root, ledger)
    return final_outcomes(spark, root).select(*C.OUTCOME_COLUMNS)


def dedup_stream(spark: SparkSession, data_dir: str, root: str | None = None, source: str | None = None) -> DataFrame:
    """Anchored suppression of the delivery log read as a stream (payload keys, no ledger)."""
    apply_settings(spark)
    root = root or scratch_path(spark, "dedup-stream")
    consume_deliveries_stream_job(spark, table_source(spark, data_dir, "deliveries", schemas.DELIVERIES, source), None, root,
                                  payload_keys_only=True)
    current = current_decisions(spark, StreamTables(root), DELIVERY_ID)
    expires = F.when(F.col("outcome") == dedup.PROCESSED, F.timestamp_micros(F.col("_t") + F.lit(schemas.TTL_SECONDS * 1_000_000)))
    return current.select(*DELIVERY_ID, "event_id", "outcome", expires.alias("expires_at"))


def windowed_outcome_counts_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                                   source: str | None = None) -> DataFrame:
    """Streaming monitor: outcomes in one-hour windows sliding every 15 minutes.

    Each micro-batch writes count changes: +1 for a row's new outcome and -1 for
    the outcome it replaces, so late rows and revised outcomes land in the
    right windows and a replay rewrites the same changes.
    """
    apply_settings(spark)
    root = root or scratch_path(spark, "outcome-windows")
    counts = f"{root}/window_counts"

    def count_changes(decisions: DataFrame, batch_id: int) -> None:
        changes = F.array(F.struct("outcome", F.lit(1).alias("d")), F.struct(F.col("was").alias("outcome"), F.lit(-1).alias("d")))
        windows = F.window(F.timestamp_micros("_t"), "1 hour", "15 minutes")
        (decisions.select(windows.alias("w"), F.inline(changes)).where("outcome is not null")
         .groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "outcome")
         .agg(F.sum("d").alias("deliveries"))
         .write.mode("overwrite").parquet(f"{counts}/batch={batch_id}"))

    consume_deliveries_stream_job(spark, table_source(spark, data_dir, "deliveries", schemas.DELIVERIES, source),
                                  read_ledger(spark, data_dir), root, on_decided=count_changes)
    total = read_batches(spark, counts).groupBy("window_start", "window_end", "outcome").agg(
        F.sum("deliveries").alias("deliveries"))
    return total.where(F.col("deliveries") > 0)


# ---- late deliveries ------------------------------------------------------------------------

def late_revisions_stream(spark: SparkSession, data_dir: str, root: str | None = None, source: str | None = None) -> DataFrame:
    """Per UTC day of arrival: deliveries, late ones, and how many earlier outcomes they changed.

    A delivery arrives when the export first wrote it. The stream stores what it
    reads by day of arrival, whatever its micro-batches and the order of the files;
    the days are decided in order once the input is used up. What turns up in a
    later run, after its day was decided, counts in the next one.
    """
    apply_settings(spark)
    root, ledger = root or scratch_path(spark, "revisions"), read_ledger(spark, data_dir)
    first = read_table(spark, data_dir, "landings", schemas.LANDINGS).groupBy(*DELIVERY_ID).agg(F.min("landed_at").alias("landed_at"))
    arrivals, reports = f"{root}/arrivals", f"{root}/reports"
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schemas.DELIVERIES)}, day int, batch long"

    def last_decided() -> int:
        done = read_batches(spark, reports)
        return -1 if done is None else done.agg(F.max("batch")).first()[0]

    def close_days() -> None:
        """Decide the days that have arrived and aren't decided yet, in order."""
        stored = spark.read.schema(schema).parquet(arrivals)
        days = [r.day for r in stored.where(F.col("day") > last_decided()).select("day").distinct().collect()]
        for day in sorted(days):
            rows = stored.where(F.col("day") == day).drop("day", "batch")
            decisions = decide_deliveries(rows, day, ledger, f"{root}/worker", audited=False)
            seen = read_batches(spark, reports)
            latest_before = None if seen is None else seen.where(F.col("batch") < day).agg(F.max("newest")).first()[0]
            new = F.col("was").isNull()
            late = F.coalesce(F.timestamp_micros("_t") < F.lit(latest_before).cast("timestamp"), F.lit(False))
            (decisions.agg(
                F.count(F.when(new, 1)).alias("deliveries"), F.count(F.when(new & late, 1)).alias("late"),
                F.count(F.when(~new, 1)).alias("revised"), F.min(F.when(~new, F.timestamp_micros("_t"))).alias("oldest_revised_at"),
                F.max(F.when(new, F.timestamp_micros("_t"))).alias("newest"))
             .write.mode("overwrite").parquet(f"{reports}/batch={day}"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_settings(batch.sparkSession)
        day = F.greatest(F.unix_date(F.to_date("landed_at")), F.lit(last_decided() + 1))
        write_part(batch.distinct().join(first, DELIVERY_ID).withColumn("day", day).drop("landed_at"), arrivals, "day", batch_id)

    run(table_source(spark, data_dir, "deliveries", schemas.DELIVERIES, source), handle, f"{root}/_checkpoint")
    close_days()
    return read_batches(spark, reports).select(
        F.date_from_unix_date("batch").cast("timestamp").alias("batch_start"), "deliveries", "late", "revised", "oldest_revised_at")


# ---- the worker subscribed to the topic -----------------------------------------------------

MESSAGE_ID = ["message_id"]


def decide_messages(batch: DataFrame, batch_id: int, ledger: DataFrame | None, root: str, identity: list[str] = MESSAGE_ID) -> DataFrame:
    """Settle one micro-batch of topic messages, each one delivery at its publish time; returns its decisions."""
    session = batch.sparkSession
    apply_settings(session)
    decoded = decode_deliveries(spread(batch), fresh=fresh_key("message", *[F.col(c) for c in identity]))
    usable = F.col("usable")
    prepared = dedup.prepare(decoded, key="event_id", time="published_at", order=identity,
                             good=usable & F.col("has_keys"), dedupable=usable & ~F.col("id_generated"),
                             ttl_seconds=schemas.TTL_SECONDS)
    tables = StreamTables(root)
    decisions = decide_batch(session, prepared, batch_id, tables, identity=identity, ledger=ledger)
    settled = with_events(session, decisions, tables, identity, only_needed=True).withColumnsRenamed({"published_at": "delivered_at"})
    audit = delivery_audit(settled.withColumn("attempt", F.lit(1)), "message", identity[-1])
    audit.write.mode("overwrite").parquet(f"{tables.audit}/batch={batch_id}")
    return decisions


def subscribe(spark: SparkSession, stream: DataFrame, ledger: DataFrame | None, root: str, available_now: bool = True,
              identity: list[str] = MESSAGE_ID, pause: str = "1 minute") -> StreamingQuery:
    """Settle every message of the topic ``stream`` once; runs until stopped, or to the end of what is there.

    The position is checkpointed under ``root``, one for each subscription.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        decide_messages(batch, batch_id, ledger, root, identity)

    return run(stream, handle, StreamTables(root).checkpoint, available_now, pause)


def consume_topic_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                         source: str | None = None) -> DataFrame:
    """Subscribe to the topic: each message is one delivery at its publish time, settled once."""
    apply_settings(spark)
    root, ledger = root or scratch_path(spark, "topic-stream"), read_ledger(spark, data_dir)
    subscribe(spark, table_source(spark, data_dir, "messages", schemas.MESSAGES, source), ledger, root)
    save_ledger(spark, root, ledger, MESSAGE_ID)
    return final_outcomes(spark, root, MESSAGE_ID).select("message_id", "producer", "event_id", "id_generated", "outcome")


def read_topic(spark: SparkSession, data_dir: str, root: str | None = None, source: str | None = None) -> DataFrame:
    """Consume the topic as a stream into a table; the file sink's log keeps every message exactly once."""
    apply_settings(spark)
    root = root or scratch_path(spark, "read-topic")
    stream = table_source(spark, data_dir, "messages", schemas.MESSAGES, source)
    query = (stream.writeStream.format("parquet").option("path", f"{root}/consumed")
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(schemas.MESSAGES).parquet(f"{root}/consumed")


# ---- the API over landed requests ------------------------------------------------------------

def _new_requests(batch: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """The batch's requests that no earlier batch has seen, one row each; their ids are kept by day of receipt in ``seen``.

    Copies of a request share their time of receipt, so only the batch's own days are read.
    """
    session = batch.sparkSession
    batch = distinct_by(batch, ["request_id"]).withColumn("day", F.to_date("received_at"))
    earlier = read_days(session, seen, "request_id long, day date, batch long", days_of(batch, "received_at"))
    if earlier is not None:
        batch = batch.join(earlier.where(F.col("batch") < batch_id).select("request_id"), "request_id", "left_anti")
    batch = materialize(batch, "new-requests")
    write_part(batch.select("request_id", "day"), seen, "day", batch_id)
    return batch.drop("day")


def answer_requests(batch: DataFrame, batch_id: int, tables: I.IngestTables) -> DataFrame:
    """Validate one micro-batch of requests, write receipts, rejects and audit records; returns the messages to publish."""
    apply_settings(batch.sparkSession)
    new = _new_requests(batch, f"{tables.root}/seen", batch_id)
    validated = materialize(V.validated(new).withColumn("published", F.col("accepted")), "validated")
    I.receipts(validated).write.mode("overwrite").parquet(f"{tables.receipts}/batch={batch_id}")
    I.quarantine(validated).write.mode("overwrite").parquet(f"{tables.quarantine}/batch={batch_id}")
    I.audit_records(validated).write.mode("overwrite").parquet(f"{tables.audit}/batch={batch_id}")
    return I.topic_rows(validated)


def ingest_requests_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                           source: str | None = None) -> DataFrame:
    """The API as a stream: each request id answered and published once across batches and restarts."""
    apply_settings(spark)
    root = root or scratch_path(spark, "ingest-stream")
    tables = I.IngestTables(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        answer_requests(batch, batch_id, tables).write.mode("overwrite").parquet(f"{tables.topic}/batch={batch_id}")

    run(table_source(spark, data_dir, "requests", schemas.REQUESTS, source), handle,
        f"{root}/_checkpoint")
    return read_batches(spark, tables.receipts).select("request_id", "status", "message_id", "error_count")


def windowed_rejects_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                            source: str | None = None) -> DataFrame:
    """Streaming monitor: requests and rejects per ten-minute window of receipt time."""
    apply_settings(spark)
    root = root or scratch_path(spark, "reject-windows")
    seen, counts = f"{root}/seen", f"{root}/window_counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        apply_settings(session)
        new = _new_requests(batch, seen, batch_id)
        checked = V.validate_events(new).join(new.select("request_id", "received_at"), "request_id")
        checked = materialize(checked, "checked")
        (checked.groupBy(F.window("received_at", "10 minutes").start.alias("window_start"))
         .agg(F.count(F.lit(1)).alias("requests"), F.sum((~F.col("accepted")).cast("long")).alias("rejected"))
         .write.mode("overwrite").parquet(f"{counts}/batch={batch_id}"))

    run(table_source(spark, data_dir, "requests", schemas.REQUESTS, source), handle,
        f"{root}/_checkpoint")
    return read_batches(spark, counts).groupBy("window_start").agg(
        F.sum("requests").alias("requests"), F.sum("rejected").alias("rejected"))
