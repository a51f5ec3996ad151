"""What the validator's and the worker's queries return, row by row, against the rules in plain Python."""

import json
import math
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

import rules
from studyflow import schemas
from studyflow.plans import api, worker
from studyflow.plans import ingest as I
from studyflow.sources import read_deliveries, read_ledger, read_messages, read_requests
from studyflow.streaming import jobs
from test_service import micros, settle


def same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))


def equal_rows(frame, want, keys=1):
    """``want``: {key: other columns}; every row once."""
    rows = frame.collect()
    assert len(rows) == len(want) and {r[:keys] for r in rows} == set(want)
    for r in rows:
        assert all(map(same, r[keys:], want[r[:keys]])), (r, want[r[:keys]])


@pytest.fixture(scope="module")
def requests(spark, odd_dir):
    return {r.request_id: r for r in read_requests(spark, odd_dir).collect()}


@pytest.fixture(scope="module")
def events(requests):
    """Bodies that pass the schema, typed, by request id."""
    out = {}
    for i, r in requests.items():
        errors = {kind for _, kind in rules.validate(r.body)}
        obj = rules.loads(r.body) if r.body else None
        if isinstance(obj, dict) and errors <= {"literal_error", "value_error"} and isinstance(obj["modality"], str):
            out[i,] = rules.typed_event(r.body)
    return out


def test_schema_and_filters(spark, odd_dir, events):
    equal_rows(api.enforce_schema(spark, odd_dir), events)
    allowed = {i: e for i, e in events.items() if e[1] in ("CT", "MRI", "US")}
    assert len(allowed) < len(events)
    equal_rows(api.filter_modality(spark, odd_dir), allowed)
    equal_rows(api.filter_thickness(spark, odd_dir), {i: e for i, e in events.items() if not e[3] <= 0})


def test_coerced_thickness(spark, odd_dir, requests):
    bodies = {i: rules.loads(r.body) if r.body else None for i, r in requests.items()}
    equal_rows(api.coerce_thickness(spark, odd_dir), {
        (i,): rules.coerce_thickness(b["slice_thickness"]) for i, b in bodies.items() if isinstance(b, dict) and "slice_thickness" in b})


def test_published_events_and_receipts(spark, odd_dir, tmp_path, requests):
    accepted = {i for i, r in requests.items() if not rules.validate(r.body)}
    tables = I.IngestTables(str(tmp_path / "api"))
    for _ in range(2):
        published = api.publish_events(spark, odd_dir, tables=tables).collect()
        assert {r.request_id for r in published} == accepted and len({r.message_id for r in published}) == len(accepted) == len(published)
        for r in published:
            assert all(map(same, json.loads(bytes(r.payload)).values(), rules.typed_event(requests[r.request_id].body)))
    receipts = api.publish_receipts(spark, odd_dir).collect()
    assert len(receipts) == len(requests)
    for r in receipts:
        ok = r.request_id in accepted
        assert (r.status, r.message_id is None, r.message is None) == ("published" if ok else "rejected", not ok, ok)


@pytest.fixture(scope="module")
def deliveries(spark, odd_dir):
    return {(r.delivery_id, r.attempt): r for r in read_deliveries(spark, odd_dir).collect()}


@pytest.fixture(scope="module")
def outcomes(spark, odd_dir, deliveries):
    ledger = [(r.event_id, micros(r.processed_at), micros(r.expires_at)) for r in read_ledger(spark, odd_dir).collect()]
    return settle([(key, micros(r.delivered_at), r.payload) for key, r in deliveries.items()], ledger)


def payload_event(r):
    obj = rules.decode_problem(bytes(r.payload))[1]
    key, generated, _ = rules.event_key(obj, None)
    text = {f: obj.get(f) if isinstance(obj.get(f), str) else None for f in schemas.EVENT_FIELDS}
    x = obj.get("slice_thickness")
    text["slice_thickness"] = float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None
    return key, generated, tuple(text.values())


def test_processed_events(spark, odd_dir, tmp_path, deliveries, outcomes):
    want = {key: payload_event(deliveries[key]) for key, outcome in outcomes.items() if outcome == "processed"}
    for _ in range(2):
        rows = worker.write_processed(spark, odd_dir, root=str(tmp_path)).collect()
        assert len(rows) == len(want)
    for r in rows:
        key, generated, fields = want[r.delivery_id, r.attempt]
        assert (r.delivered_at, r.id_generated) == (deliveries[r.delivery_id, r.attempt].delivered_at, generated)
        assert generated or r.event_id == key
        assert all(map(same, r[5:], fields))
    assert len({r.event_id for r in rows if r.id_generated}) == sum(r.id_generated for r in rows)


def test_marks_enter_the_ledger_once(spark, odd_dir, tmp_path, deliveries, outcomes):
    want = {key for key, outcome in outcomes.items() if outcome == "processed"}
    for _ in range(2):
        rows = worker.mark_processed(spark, odd_dir, root=str(tmp_path)).collect()
        assert {(r.delivery_id, r.attempt) for r in rows} == want and len(rows) == len(want)
        assert spark.read.parquet(f"{tmp_path}/ledger").count() == len(want)
    assert all(r.processed_at == deliveries[r.delivery_id, r.attempt].delivered_at for r in rows)
    assert all(r.expires_at - r.processed_at == timedelta(days=1) for r in rows)


def test_event_fields_of_deliveries(spark, odd_dir, deliveries):
    got = {(r.delivery_id, r.attempt): r for r in worker.process_events(spark, odd_dir).collect()}
    usable = 0
    for key, r in deliveries.items():
        problem, obj = rules.decode_problem(bytes(r.payload))
        if problem or not rules.event_key(obj, "")[2]:
            assert key not in got
            continue
        usable += 1
        _, generated, fields = payload_event(r)
        assert (got[key].patient_id, got[key].modality) == fields[:2]
        assert got[key].ok == ("patient_id" in obj and "modality" in obj)
    assert usable == len(got)


def test_outcome_reports(spark, odd_dir, deliveries, outcomes):
    hours = Counter((deliveries[key].delivered_at.replace(minute=0, second=0, microsecond=0), outcome) for key, outcome in outcomes.items())
    equal_rows(worker.outcomes_hourly(spark, odd_dir), {key: (n,) for key, n in hours.items()}, keys=2)
    attempts, failed = Counter(a for _, a in outcomes), Counter(a for (_, a), outcome in outcomes.items() if outcome == "failed")
    equal_rows(worker.redelivery_attempts(spark, odd_dir), {(a,): (n, failed[a]) for a, n in attempts.items()})


def test_suppression_without_ledger(spark, odd_dir, deliveries):
    want = settle([(key, micros(r.delivered_at), r.payload) for key, r in deliveries.items()], [])
    rows = worker.approx_dedup_events(spark, odd_dir).collect()
    assert rows and all(r.outcome == want[r.delivery_id, r.attempt] for r in rows)


def test_requests_end_to_end(spark, odd_dir, requests):
    accepted = {i: rules.typed_event(r.body) for i, r in requests.items() if not rules.validate(r.body)}
    rows = api.requests_to_processed(spark, odd_dir).collect()
    assert {r.request_id: (r.patient_id, r.modality) for r in rows} == {i: e[:2] for i, e in accepted.items()}
    assert {r.outcome for r in rows} == {"processed"} and len({r.event_id for r in rows}) == len(rows) == len(accepted)


def test_audit_records(spark, odd_dir, requests, deliveries, outcomes):
    events = {"processed": ("processing_event", "INFO"), "duplicate": ("duplicate_event_skipped", "WARNING"),
              "failed": ("failed_to_process", "ERROR")}
    want = Counter({("delivery", *key, *events[outcome]): 1 for key, outcome in outcomes.items()})
    for i, r in requests.items():
        if not rules.validate(r.body):
            want.update([("request", i, None, "received_event", "INFO"), ("request", i, None, "published_event", "INFO")])
    rows = worker.audit_log(spark, odd_dir).collect()
    assert Counter((r.source, r.source_id, r.attempt, r.event, r.level) for r in rows) == want
    names = {"received_event": {"patient_id", "modality"}, "published_event": {"patient_id", "message_id"},
             "processing_event": {"event_id", "patient_id", "modality"}, "duplicate_event_skipped": {"event_id"}, "failed_to_process": {"error"}}
    assert all(set(r.fields) == names[r.event] for r in rows)


def test_topic_is_read_once_across_stops(spark, odd_dir, tmp_path):
    want = sorted(map(str, read_messages(spark, odd_dir).collect()))
    for _ in range(2):
        assert sorted(map(str, jobs.read_topic(spark, odd_dir, root=str(tmp_path)).collect())) == want


# The payloads below are made up for the test.
def test_kinds_and_conflicts_of_long_and_nested_numbers(spark, tmp_path):
    texts = ['{"event_id": %s}' % ("9" * 45), '{"event_id": 7.5}', '{"event_id": "A", "x": {"n": [1, 20]}}', '{"event_id": "A", "x": {"n": [1e0, 2E1]}}',
             '{"event_id": "B", "x": {"n": "1"}}', '{"event_id": "B", "x": {"n": 1}}']
    start = datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = [(i, 1, "m", start, text.encode()) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, schemas.DELIVERIES).write.parquet(f"{tmp_path}/deliveries.parquet")
    assert {r.kind: r.deliveries for r in worker.event_id_kinds(spark, str(tmp_path)).collect()} == {"integer": 1, "other_number": 1, "string": 4}
    assert [tuple(r) for r in worker.id_payload_conflicts(spark, str(tmp_path)).collect()] == [("B", 2, 2)]


def test_a_table_of_many_files(spark, odd_dir, tmp_path, requests):
    spark.read.parquet(f"{odd_dir}/requests.parquet").repartition(24).write.parquet(f"{tmp_path}/requests.parquet")
    rows = api.validate_events(spark, str(tmp_path)).collect()
    assert {r.request_id: r.accepted for r in rows} == {i: not rules.validate(r.body) for i, r in requests.items()}
    assert len(rows) == len(requests)
