"""Redelivery against a simulation that delivers one failed attempt after the other."""

import json
from datetime import datetime, timedelta, timezone

import pytest

import rules
from studyflow import schemas
from studyflow.plans import redelivery
from studyflow.sources import read_deliveries, read_ledger

DELAY_US = redelivery.RETRY_DELAY_SECONDS * 1_000_000


def micros(ts):
    return None if ts is None else round(ts.timestamp() * 1_000_000)


def simulate(deliveries, ledger, max_attempts=5):
    """Outcomes of logged attempts, then those of attempts issued round by round: {(delivery_id, attempt): (time, outcome)}."""
    marks = [(r.event_id, micros(r.processed_at), micros(r.expires_at)) for r in ledger]
    rows, payloads, failed = [], {}, {}

    def add(rid, t, payload):
        problem, obj = rules.decode_problem(bytes(payload))
        key, _, usable = rules.event_key(obj, ("fresh", rid)) if not problem else (None, None, False)
        payloads[rid] = payload
        if usable:
            rows.append((rid, key, t, "patient_id" in obj and "modality" in obj))
        else:
            failed[rid] = "failed"

    times = {}
    for d in deliveries:
        if d.attempt <= max_attempts:
            times[d.delivery_id, d.attempt] = micros(d.delivered_at)
            add((d.delivery_id, d.attempt), micros(d.delivered_at), d.payload)
    logged = set(times)
    while True:
        outcomes = rules.anchored_outcomes(rows, marks) | failed
        last = {}
        for delivery, attempt in outcomes:
            last[delivery] = max(attempt, last.get(delivery, 0))
        settled = {delivery for (delivery, _), outcome in outcomes.items() if outcome != "failed"}
        due = [(d, a) for d, a in last.items() if d not in settled and a < max_attempts]
        if not due:
            return {rid: (times[rid], outcome) for rid, outcome in outcomes.items() if rid not in logged}, outcomes
        for delivery, attempt in due:
            times[delivery, attempt + 1] = times[delivery, attempt] + DELAY_US
            add((delivery, attempt + 1), times[delivery, attempt + 1], payloads[delivery, attempt])


def test_equals_simulation_and_reruns_issue_nothing(spark, odd_dir, tmp_path):
    deliveries, ledger = read_deliveries(spark, odd_dir), read_ledger(spark, odd_dir)
    want, outcomes = simulate(deliveries.collect(), ledger.collect())
    assert {outcome for _, outcome in want.values()} == {"failed", "duplicate"}
    root = str(tmp_path / "redelivery")
    for _ in range(2):
        rows = redelivery.redeliver_until_settled(spark, odd_dir, root).collect()
        assert len(rows) == len(want)
        assert {(r.delivery_id, r.attempt): (micros(r.delivered_at), r.outcome) for r in rows} == want
        assert all(r.dead_lettered == (r.attempt == 5 and r.outcome == "failed") for r in rows)
        log = spark.read.schema(schemas.DELIVERIES).parquet(f"{root}/deliveries").collect()
        assert sorted((r.delivery_id, r.attempt) for r in log) == sorted(want)
        dead = [r.delivery_id for r in spark.read.parquet(f"{root}/dead_letter").collect()]
        assert sorted(dead) == sorted(d for (d, a), outcome in outcomes.items() if a == 5 and outcome == "failed")
    source = {(r.delivery_id, r.attempt): r for r in deliveries.collect()}
    for r in log:
        first = max(a for d, a in source if d == r.delivery_id and a < 5)
        assert (r.payload, r.message_id) == (source[r.delivery_id, first].payload, source[r.delivery_id, first].message_id)


# The payloads below are made up for the test.
@pytest.mark.parametrize("gap, want", [(1500, ["failed", "failed", "duplicate"]), (0, ["duplicate"]), (10**6, ["failed"] * 4)])
def test_failed_until_its_key_is_live(spark, tmp_path, gap, want):
    start = datetime(2026, 3, 1, tzinfo=timezone.utc)
    broken, whole = ({"event_id": "A", "patient_id": "P"}, {"event_id": "A", "patient_id": "P", "modality": "CT"})
    rows = [(1, 1, "m", start, json.dumps(broken).encode()), (2, 1, "n", start + timedelta(seconds=gap), json.dumps(whole).encode())]
    settled = redelivery.redeliver(spark, spark.createDataFrame(rows, schemas.DELIVERIES), None, str(tmp_path / "log"))
    assert [r.outcome for r in settled.where("issued").orderBy("attempt").collect()] == want
