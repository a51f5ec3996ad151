"""Streaming jobs read a table stored as a folder of files whole, whatever the size of their micro-batches.

All requests, messages and deliveries here are made up for the tests.
"""

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from studyflow import schemas
from studyflow.streaming import jobs, service

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def hours(n):
    return START + timedelta(hours=n)


def event(event_id):
    return bytearray(json.dumps({"event_id": event_id, "patient_id": "p", "modality": "CT"}).encode())


def body(modality):
    return json.dumps({"patient_id": "p", "modality": modality, "study_date": "2026-03-01", "slice_thickness": 1.0, "device_id": "d"})


# "b" is live in the ledger until hour 2; "a" comes again after 1 hour and after 30.
EVENTS = [("a", 0), ("a", 1), ("b", 1), ("a", 30)]
OUTCOMES = ["processed", "duplicate", "duplicate", "processed"]
TABLES = {
    "requests": (schemas.REQUESTS, [(1, hours(0), body("CT")), (2, hours(0), body("XX")), (3, hours(5), body("US")), (1, hours(0), body("CT"))]),
    "messages": (schemas.MESSAGES, [(f"m{k}", hours(h), "client", event(e)) for k, (e, h) in enumerate(EVENTS)]),
    "deliveries": (schemas.DELIVERIES, [(k, 1, f"m{k}", hours(h), event(e)) for k, (e, h) in enumerate(EVENTS)]),
    "ledger": (schemas.LEDGER, [("b", hours(-22), hours(2))]),
}


def write_folders(spark, root, tables):
    """Write tables as folders that hold one file for each row, in the order given."""
    for name, (schema, rows) in tables.items():
        for row in rows:
            spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    return write_folders(spark, tmp_path_factory.mktemp("folders"), TABLES)


@pytest.fixture(params=[1, jobs.TABLE_BATCH], ids=["file by file", "at once"], autouse=True)
def batch_bytes(request, monkeypatch):
    monkeypatch.setattr(jobs, "TABLE_BATCH", request.param)


def rows(frame, *columns):
    return sorted(tuple(row) for row in frame.select(*columns).collect())


def test_consume_deliveries(spark, folders):
    got = jobs.consume_deliveries_stream(spark, folders)
    assert rows(got, "delivery_id", "event_id", "outcome") == [(k, e, o) for k, ((e, _), o) in enumerate(zip(EVENTS, OUTCOMES))]


def test_consume_topic(spark, folders):
    assert rows(jobs.read_topic(spark, folders), "message_id") == [("m0",), ("m1",), ("m2",), ("m3",)]
    assert rows(jobs.consume_topic_stream(spark, folders), "message_id", "outcome") == [(f"m{k}", o) for k, o in enumerate(OUTCOMES)]


def test_dedup(spark, folders):
    """Without the ledger, "b" is new."""
    assert rows(jobs.dedup_stream(spark, folders), "delivery_id", "outcome") == [
        (0, "processed"), (1, "duplicate"), (2, "processed"), (3, "processed")]


def test_ingest_requests(spark, folders):
    assert rows(jobs.ingest_requests_stream(spark, folders), "request_id", "status") == [
        (1, "published"), (2, "rejected"), (3, "published")]


def test_run_service(spark, folders):
    got = service.run_service_stream(spark, folders)
    assert rows(got, "origin", "source_id", "outcome") == [
        *(("message", f"m{k}", o) for k, o in enumerate(OUTCOMES)), ("request", "1", "processed"), ("request", "3", "processed")]


def test_outcome_windows(spark, folders):
    """A delivery on the hour falls in the four windows that start at most 45 minutes before."""
    got = rows(jobs.windowed_outcome_counts_stream(spark, folders), F.unix_timestamp("window_start"), "outcome", "deliveries")
    start = int(START.timestamp())
    assert got == sorted((start + h * 3600 - quarter * 900, outcome, n) for h, outcome, n in
                         ((0, "processed", 1), (1, "duplicate", 2), (30, "processed", 1)) for quarter in range(4))


def test_reject_windows(spark, folders):
    got = rows(jobs.windowed_rejects_stream(spark, folders), F.unix_timestamp("window_start"), "requests", "rejected")
    assert got == [(int(START.timestamp()), 2, 1), (int(hours(5).timestamp()), 1, 0)]


def test_late_revisions_in_any_order_of_files(spark, tmp_path):
    """The second day brings an earlier "a", which makes that of the first day a duplicate; the first day's file comes last."""
    arrived = [(1, "b", 25, 25), (2, "a", 5, 26), (3, "c", 50, 50), (0, "a", 10, 10)]
    data = write_folders(spark, tmp_path / "data", {
        "deliveries": (schemas.DELIVERIES, [(k, 1, f"m{k}", hours(h), event(e)) for k, e, h, _ in arrived]),
        "landings": (schemas.LANDINGS, [(k, 1, hours(landed)) for k, _, _, landed in arrived]),
        "ledger": TABLES["ledger"]})
    got = jobs.late_revisions_stream(spark, data)
    day = int(START.timestamp()) // 86400
    columns = [F.unix_date(F.to_date("batch_start")), "deliveries", "late", "revised", F.unix_timestamp("oldest_revised_at")]
    assert rows(got, *columns) == [(day, 1, 0, 0, None), (day + 1, 2, 1, 1, int(hours(10).timestamp())), (day + 2, 1, 0, 0, None)]
