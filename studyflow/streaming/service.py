"""The whole service live: the validating API and a subscribed worker at work on one topic.

Three streams run at once, each with its own checkpoint. The API validates
requests and publishes the accepted ones; a feed brings the messages of other
producers into the same topic; the worker settles whatever appears there. The
topic is a folder of Parquet files, so a message counts as published once its
file is complete. A publisher that repeats a micro-batch after a failure writes
new files with the same messages, and the worker settles each message once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from studyflow import schemas
from studyflow.plans import ingest as I
from studyflow.session import query, scratch_path
from studyflow.sources import read_ledger
from studyflow.streaming import jobs

TOPIC_ID = ["origin", "source_id"]
TOPIC_SCHEMA = "origin string, source_id string, published_at timestamp, producer string, payload binary"


@dataclass(frozen=True)
class Service:
    """The running streams of one service; ``root`` holds its tables, the worker's under ``root/worker``."""

    spark: SparkSession
    root: str
    ledger: DataFrame | None
    publishers: list[StreamingQuery]
    worker: StreamingQuery

    def finish(self) -> None:
        """Wait until publishers that read a bounded input are done and the worker has settled all they published."""
        try:
            for publisher in self.publishers:
                publisher.awaitTermination()
            self.worker.processAllAvailable()
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all streams where they are and save the worker's ledger; a service started on the same root goes on from there."""
        for stream in (*self.publishers, self.worker):
            stream.stop()
        jobs.save_ledger(self.spark, f"{self.root}/worker", self.ledger, TOPIC_ID)


def start_service(spark: SparkSession, requests: DataFrame, messages: DataFrame, ledger: DataFrame | None, root: str,
                  available_now: bool = False, pause: str = "1 second") -> Service:
    """Start the API over the ``requests`` stream, the feed of ``messages`` and the worker, which is subscribed first.

    With ``available_now`` the publishers end at the end of their input; the
    worker always runs until it is stopped.
    """
    topic, tables = f"{root}/topic", I.IngestTables(f"{root}/api")
    folder = spark._jvm.org.apache.hadoop.fs.Path(topic)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    published = (spark.readStream.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true")
                 .option("maxFilesPerTrigger", 1000).parquet(topic))
    worker = jobs.subscribe(spark, published, ledger, f"{root}/worker", available_now=False, identity=TOPIC_ID, pause=pause)

    def append(rows: DataFrame, origin: str, source_id: str, batch_id: int) -> None:
        rows.select(F.lit(origin).alias("origin"), F.col(source_id).cast("string").alias("source_id"), "published_at", "producer",
                    "payload").write.mode("overwrite").parquet(f"{topic}/{origin}-{batch_id}")

    def publish(batch: DataFrame, batch_id: int) -> None:
        append(jobs.answer_requests(batch, batch_id, tables), "request", "request_id", batch_id)

    def feed(batch: DataFrame, batch_id: int) -> None:
        append(batch, "message", "message_id", batch_id)

    publishers = [
        jobs.run(stream, handle, f"{root}/{name}/_checkpoint", available_now, pause, wait=False)
        for stream, handle, name in ((requests, publish, "api"), (messages, feed, "feed"))]
    return Service(spark, root, ledger, publishers, worker)


@query
def run_service_stream(spark: SparkSession, data_dir: str, root: str | None = None, request_source: str | None = None,
                       message_source: str | None = None) -> DataFrame:
    """Requests and other producers' messages published to one topic while the worker settles them: each message's outcome."""
    root = root or scratch_path(spark, "service")
    service = start_service(
        spark, jobs.table_source(spark, data_dir, "requests", schemas.REQUESTS, request_source),
        jobs.table_source(spark, data_dir, "messages", schemas.MESSAGES, message_source), read_ledger(spark, data_dir), root,
        available_now=True)
    service.finish()
    return jobs.final_outcomes(spark, f"{root}/worker", TOPIC_ID).select(*TOPIC_ID, "id_generated", "outcome")
