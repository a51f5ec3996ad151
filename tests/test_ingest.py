"""The API job: one message per accepted request, reruns publish nothing twice, failed publishes."""

from datetime import timezone

from pyspark.sql import functions as F

import rules
from studyflow.plans import api
from studyflow.plans import ingest as I


def topic(spark, tables):
    return spark.read.schema(I.TOPIC_SCHEMA).parquet(tables.topic)


def test_rerun_publishes_nothing_twice(spark, odd_dir, tmp_path):
    tables = I.IngestTables(str(tmp_path / "api"))
    first = sorted(api.ingest_requests(spark, odd_dir, tables=tables).collect())
    published = topic(spark, tables).count()
    second = sorted(api.ingest_requests(spark, odd_dir, tables=tables).collect())
    assert first == second
    assert topic(spark, tables).count() == published
    accepted = api.project_event(spark, odd_dir).count()
    assert published == accepted == sum(1 for r in first if r.status == "published")
    assert topic(spark, tables).select("message_id").distinct().count() == published


def test_quarantine_holds_every_failing_field(spark, odd_dir, tmp_path):
    tables = I.IngestTables(str(tmp_path / "api"))
    receipts = api.ingest_requests(spark, odd_dir, tables=tables)
    quarantined = spark.read.parquet(tables.quarantine)
    per_request = quarantined.groupBy("request_id").agg(F.count(F.lit(1)).alias("n"))
    rejected = receipts.where("status = 'rejected'").select("request_id", "error_count")
    joined = rejected.join(per_request, "request_id", "full")
    assert joined.where(F.col("n").isNull() | F.col("error_count").isNull() | (F.col("n") != F.col("error_count"))).count() == 0


def test_failed_publish_answers_error(spark, odd_dir, tmp_path):
    tables = I.IngestTables(str(tmp_path / "api"))
    (tmp_path / "api").mkdir()
    # A plain file where the topic folder should be makes the topic write fail.
    (tmp_path / "api" / "topic").write_text("not a table")
    receipts = I.run_ingest(spark, api.read_requests(spark, odd_dir), tables)
    statuses = {r.status for r in receipts.collect()}
    assert statuses == {"error", "rejected"}
    errors = receipts.where("status = 'error'")
    assert errors.where(F.col("message_id").isNotNull()).count() == 0
    assert {r.message for r in errors.select("message").distinct().collect()} == {I.PUBLISH_FAILED}


def test_second_landing_keeps_the_first(spark, odd_dir, tmp_path):
    tables = I.IngestTables(str(tmp_path / "api"))
    requests = api.read_requests(spark, odd_dir)
    halves = [requests.where(F.abs(F.hash("request_id")) % 2 == part) for part in (0, 1)]
    answered = [I.run_ingest(spark, half, tables).count() for half in halves]
    assert spark.read.parquet(tables.receipts).count() == sum(answered) == requests.count()
    whole = I.IngestTables(str(tmp_path / "whole"))
    I.run_ingest(spark, requests, whole)
    for name in ("quarantine", "audit"):
        assert spark.read.parquet(getattr(tables, name)).count() == spark.read.parquet(getattr(whole, name)).count()


def test_outage_marks_only_unpublished_requests(spark, odd_dir, tmp_path):
    """The first half is published before the topic fails."""
    tables = I.IngestTables(str(tmp_path / "api"))
    requests = api.read_requests(spark, odd_dir)
    early = {r.request_id for r in I.run_ingest(spark, requests.where("hash(request_id) % 2 = 0"), tables).where("message_id is not null").collect()}
    (tmp_path / "api" / "topic").rename(tmp_path / "topic")
    (tmp_path / "api" / "topic").write_text("not a table")
    during = {r.request_id: r.status for r in I.run_ingest(spark, requests, tables).collect()}
    assert {i for i, status in during.items() if status == "published"} == early
    assert set(during.values()) == {"published", "error", "rejected"}
    (tmp_path / "api" / "topic").unlink()
    (tmp_path / "topic").rename(tmp_path / "api" / "topic")
    held = I.publish_held_back(spark, requests, tables).collect()
    assert {r.request_id for r in held} == {i for i, status in during.items() if status == "error"}
    receipts = I.current_receipts(spark, tables).collect()
    assert len(receipts) == len(during) and {r.status for r in receipts} == {"published", "rejected"}


def test_recovery_after_an_outage(spark, odd_dir, tmp_path):
    tables = I.IngestTables(str(tmp_path / "api"))
    rows = api.recover_publish_outage(spark, odd_dir, tables=tables).collect()
    requests = {r.request_id: r for r in api.read_requests(spark, odd_dir).collect()}
    assert len(rows) == len(requests)
    refused = set()
    for r in rows:
        request = requests[r.request_id]
        accepted = not rules.validate(request.body)
        out = api.OUTAGE[0] <= request.received_at.replace(tzinfo=timezone.utc) < api.OUTAGE[1]
        assert r.first_status == ("rejected" if not accepted else "error" if out else "published")
        assert r.final_status == ("published" if accepted else "rejected") and (r.message_id is not None) == accepted
        if accepted and out:
            refused.add(r.request_id)
    assert refused
    messages = [r.request_id for r in topic(spark, tables).collect()]
    assert sorted(messages) == sorted(r.request_id for r in rows if r.message_id)
    audit = spark.read.parquet(tables.audit).groupBy("event").agg(F.collect_list("source_id").alias("ids")).collect()
    logged = {r.event: sorted(r.ids) for r in audit}
    assert logged["failed_to_publish_event"] == sorted(refused) and logged["published_event"] == sorted(messages)


def test_rejects_enter_the_quarantine_once(spark, odd_dir, tmp_path):
    tables = I.IngestTables(str(tmp_path / "api"))
    for _ in range(2):
        report = api.reject_requests(spark, odd_dir, tables=tables)
        stored = spark.read.parquet(tables.quarantine).select(*report.columns)
        assert sorted(map(str, stored.collect())) == sorted(map(str, report.collect()))
