"""The live service and the report on late deliveries, against plain-Python results, across files, stops and restarts."""

import os
import time
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

import rules
from studyflow import schemas
from studyflow.plans.tables import read_latest
from studyflow.sources import read_deliveries, read_ledger, read_messages, read_requests, table_path
from studyflow.streaming import jobs, service
from test_streaming import split_by_time


def micros(ts):
    return None if ts is None else round(ts.timestamp() * 1_000_000)


def marks(spark, data_dir):
    return [(r.event_id, micros(r.processed_at), micros(r.expires_at)) for r in read_ledger(spark, data_dir).collect()]


def settle(rows, ledger):
    """rows: (id, time in microseconds, payload)."""
    keyed, out = [], {}
    for rid, t, payload in rows:
        problem, obj = rules.decode_problem(bytes(payload))
        key, _, usable = (None, None, False) if problem else rules.event_key(obj, ("fresh", rid))
        if usable:
            keyed.append((rid, key, t, "patient_id" in obj and "modality" in obj))
        else:
            out[rid] = "failed"
    return out | rules.anchored_outcomes(keyed, ledger)


@pytest.fixture(scope="module")
def expected(spark, odd_dir):
    messages = [(r.message_id, micros(r.published_at), r.payload) for r in read_messages(spark, odd_dir).collect()]
    want = {("message", i): outcome for i, outcome in settle(messages, marks(spark, odd_dir)).items()}
    accepted = [r.request_id for r in read_requests(spark, odd_dir).collect() if not rules.validate(r.body)]
    return want | {("request", str(i)): "processed" for i in accepted}


def outcomes(frame):
    rows = frame.collect()
    found = {(r.origin, r.source_id): r.outcome for r in rows}
    assert len(found) == len(rows)
    return found


def test_service_over_whole_tables(spark, odd_dir, tmp_path, expected):
    root = str(tmp_path / "service")
    assert outcomes(service.run_service_stream(spark, odd_dir, root)) == expected
    ledger = read_latest(spark, f"{root}/worker/ledger")
    given = read_ledger(spark, odd_dir).distinct().count()
    assert ledger.count() == given + sum(outcome == "processed" for outcome in expected.values())
    # Run again, it finds nothing new to publish or to settle.
    assert outcomes(service.run_service_stream(spark, odd_dir, root)) == expected


def test_service_stopped_and_started_again(spark, odd_dir, tmp_path, expected):
    """Half of the files arrive before the stop, the others while the service runs again."""
    files, sources = {}, {}
    for table, column in (("requests", "received_at"), ("messages", "published_at")):
        files[table] = split_by_time(table_path(odd_dir, table), column, tmp_path / "all" / table)
        sources[table] = tmp_path / table
        sources[table].mkdir()

    def arrive(part):
        for table, paths in files.items():
            for path in paths[part]:
                os.link(path, sources[table] / path.name)

    def start():
        return service.start_service(
            spark, jobs.stream_source(spark, str(sources["requests"]), schemas.REQUESTS),
            jobs.stream_source(spark, str(sources["messages"]), schemas.MESSAGES), read_ledger(spark, odd_dir), root, pause="0 seconds")

    root = str(tmp_path / "service")
    arrive(slice(0, 2))
    running = start()
    running.publishers[0].processAllAvailable()
    running.stop()
    running = start()
    arrive(slice(2, None))
    time.sleep(1)
    for stream in (*running.publishers, running.worker):
        stream.processAllAvailable()
    running.stop()
    assert outcomes(jobs.final_outcomes(spark, f"{root}/worker", service.TOPIC_ID)) == expected


def test_late_revisions(spark, odd_dir, tmp_path):
    landed = {}
    for r in pq.read_table(table_path(odd_dir, "landings")).to_pylist():
        key = (r["delivery_id"], r["attempt"])
        landed[key] = min(landed.get(key, r["landed_at"]), r["landed_at"])
    days = defaultdict(list)
    for r in read_deliveries(spark, odd_dir).collect():
        if (r.delivery_id, r.attempt) in landed:
            days[landed[r.delivery_id, r.attempt].date()].append(((r.delivery_id, r.attempt), micros(r.delivered_at), r.payload))
    want, seen, before = [], [], {}
    for day in sorted(days):
        newest = max((t for _, t, _ in seen), default=None)
        seen += days[day]
        now = settle(seen, marks(spark, odd_dir))
        times = {rid: t for rid, t, _ in seen}
        revised = [times[rid] for rid, outcome in before.items() if now[rid] != outcome]
        start = micros(datetime(day.year, day.month, day.day, tzinfo=timezone.utc))
        want.append((start, len(days[day]), sum(newest is not None and t < newest for _, t, _ in days[day]), len(revised),
                     min(revised, default=None)))
        before = now
    assert any(row[3] for row in want)
    root = str(tmp_path / "state")
    for _ in range(2):
        got = jobs.late_revisions_stream(spark, odd_dir, root=root).collect()
        assert sorted((micros(r.batch_start), r.deliveries, r.late, r.revised, micros(r.oldest_revised_at)) for r in got) == want
