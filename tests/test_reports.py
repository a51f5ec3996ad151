"""Reports and jobs built on the worker, checked against plain-Python computations."""

import json
import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

import rules
from studyflow import schemas
from studyflow.operators.messages import encode_messages
from studyflow.operators import validate as V
from studyflow.plans import consume as C
from studyflow.plans import ledger as L
from studyflow.plans import redelivery
from studyflow.plans import worker as W
from studyflow.sources import read_deliveries, read_ledger, read_messages, read_requests
from studyflow.streaming import jobs

US = 1_000_000


def micros(ts):
    return int(ts.timestamp() * US)


@pytest.fixture(scope="module")
def settled(spark, odd_dir):
    s = C.settle(spark, read_deliveries(spark, odd_dir), read_ledger(spark, odd_dir))
    return s.collect()


def test_encode_round_trip(spark, odd_dir):
    events = V.project_event(read_requests(spark, odd_dir))
    rows = events.join(encode_messages(events), "request_id").collect()
    assert rows
    for r in rows:
        obj = json.loads(bytes(r.payload).decode("utf-8"))
        assert list(obj) == list(schemas.EVENT_FIELDS)
        for f in schemas.EVENT_FIELDS:
            a, b = obj[f], getattr(r, f)
            assert a == b or (isinstance(b, float) and math.isnan(b) and math.isnan(a))


def test_range_run_equals_one_run(spark, odd_dir):
    whole = {(r.delivery_id, r.attempt): r for r in W.consume_deliveries(spark, odd_dir).collect()}
    times = {(r.delivery_id, r.attempt): r.delivered_at for r in read_deliveries(spark, odd_dir).collect()}
    split = W.consume_deliveries_range(spark, odd_dir).collect()
    cutoff = micros(W.RANGE_CUTOFF)
    assert len(split) == sum(1 for t in times.values() if micros(t) >= cutoff)
    for r in split:
        w = whole[(r.delivery_id, r.attempt)]
        assert (r.outcome, r.acked, r.message_id, r.id_generated) == (w.outcome, w.acked, w.message_id, w.id_generated)
        if not r.id_generated:
            assert r.event_id == w.event_id


def test_dedup_by_message_id(spark, odd_dir):
    rows, fixed = [], {}
    for r in read_deliveries(spark, odd_dir).collect():
        rid = (r.delivery_id, r.attempt)
        problem, obj = rules.decode_problem(bytes(r.payload))
        if problem:
            fixed[rid] = "failed"
        else:
            rows.append((rid, r.message_id, micros(r.delivered_at), "patient_id" in obj and "modality" in obj))
    expected = rules.anchored_outcomes(rows)
    expected.update(fixed)
    got = {(r.delivery_id, r.attempt): r.outcome for r in W.dedup_by_message_id(spark, odd_dir).collect()}
    assert got == expected


def test_topic_subscription(spark, odd_dir, tmp_path):
    led = [(r.event_id, micros(r.processed_at), None if r.expires_at is None else micros(r.expires_at))
           for r in read_ledger(spark, odd_dir).collect()]
    rows, fixed = [], {}
    for m in read_messages(spark, odd_dir).collect():
        problem, obj = rules.decode_problem(bytes(m.payload))
        if problem:
            fixed[m.message_id] = "failed"
            continue
        key, generated, usable = rules.event_key(obj, None)
        has = "patient_id" in obj and "modality" in obj
        if not usable:
            fixed[m.message_id] = "failed"
        elif generated:
            fixed[m.message_id] = "processed" if has else "failed"
        else:
            rows.append((m.message_id, key, micros(m.published_at), has))
    expected = rules.anchored_outcomes(rows, led)
    expected.update(fixed)
    got = jobs.consume_topic_stream(spark, odd_dir, root=str(tmp_path / "state")).collect()
    assert {r.message_id: r.outcome for r in got} == expected


def test_live_ledger_size_hourly(spark, odd_dir, settled):
    marks = [(r.event_id, micros(r.processed_at), None if r.expires_at is None else micros(r.expires_at))
             for r in read_ledger(spark, odd_dir).collect()]
    marks += [(r.event_id, micros(r.delivered_at), micros(r.delivered_at) + 86_400 * US)
              for r in settled if r.outcome == "processed"]
    start = micros(L.DEFAULT_AS_OF)
    last = max(micros(r.delivered_at) for r in settled)
    by_key = defaultdict(list)
    for k, s, e in marks:
        by_key[k].append((s, e))
    got = {micros(r.hour_start): r.live_keys for r in L.live_ledger_size_hourly(spark, odd_dir).collect()}
    hours = list(range(start, last // (3600 * US) * 3600 * US + 1, 3600 * US))
    assert sorted(got) == hours
    for h in hours[::7]:
        live = sum(1 for spans in by_key.values() if any(s <= h and (e is None or h < e) for s, e in spans))
        assert got[h] == live, datetime.fromtimestamp(h / US, timezone.utc)


def test_settle_deliveries(spark, odd_dir, settled):
    per = defaultdict(list)
    for r in settled:
        per[r.message_id].append(r)
    got = {r.message_id: r for r in W.settle_deliveries(spark, odd_dir).collect()}
    assert set(got) == set(per)
    for mid, rs in per.items():
        last = max(rs, key=lambda r: (r.delivered_at, r.delivery_id, r.attempt))
        g = got[mid]
        assert (g.deliveries, g.acks, g.nacks, g.final_outcome) == (
            len(rs), sum(r.acked for r in rs), sum(not r.acked for r in rs), last.outcome)


def test_hot_event_ids(spark, odd_dir, settled):
    per = defaultdict(list)
    for r in settled:
        if r.usable and not r.id_generated:
            per[r.event_id].append(r)
    ranked = sorted(per, key=lambda k: (-len(per[k]), k.encode("utf-8")))[:20]
    got = W.hot_event_ids(spark, odd_dir).orderBy("rank").collect()
    assert [r.event_id for r in got] == ranked
    for r in got:
        rs = per[r.event_id]
        assert r.deliveries == len(rs) and r.processed == sum(x.outcome == "processed" for x in rs)


def test_gap_reports(spark, odd_dir, settled):
    per = defaultdict(list)
    for r in settled:
        if r.usable and not r.id_generated:
            per[r.event_id].append((micros(r.delivered_at), r.delivery_id, r.attempt, r.has_keys, r.delivered_at))
    buckets, gap_kept, days, firsts = Counter(), 0, set(), 0
    for key, rs in per.items():
        rs.sort()
        for prev, cur in zip(rs, rs[1:]):
            g = cur[0] - prev[0]
            buckets["under_1m" if g < 60 * US else "under_1h" if g < 3600 * US else
                    "under_24h" if g < 86_400 * US else "at_least_24h"] += 1
        with_keys = [r for r in rs if r[3]]
        if with_keys:
            firsts += 1
            gap_kept += 1 + sum(1 for p, c in zip(with_keys, with_keys[1:]) if c[0] - p[0] >= 86_400 * US)
            days |= {(key, datetime.fromtimestamp(r[0] / US, timezone.utc).date()) for r in with_keys}
    got = {r.bucket: r.gaps for r in W.resend_gap_distribution(spark, odd_dir).collect()}
    assert got == dict(buckets)
    methods = {r.method: r.kept for r in W.dedup_method_comparison(spark, odd_dir).collect()}
    assert methods["first_only"] == firsts
    assert methods["gap_24h"] == gap_kept
    assert methods["calendar_day"] == len(days)
    assert methods["anchored"] >= firsts


def test_event_id_kinds(spark, odd_dir):
    counts = Counter()
    for r in read_deliveries(spark, odd_dir).collect():
        problem, obj = rules.decode_problem(bytes(r.payload))
        if problem:
            counts["undecodable"] += 1
            continue
        if "event_id" not in obj:
            counts["absent"] += 1
            continue
        x = obj["event_id"]
        if x is None:
            counts["null"] += 1
        elif x is True or x is False:
            counts[str(x).lower()] += 1
        elif isinstance(x, (int, float)):
            counts["zero" if x == 0 else "integer" if isinstance(x, int) else "other_number"] += 1
        elif isinstance(x, str):
            counts["empty_string" if x == "" else "string"] += 1
        elif isinstance(x, list):
            counts["empty_array" if not x else "array"] += 1
        else:
            counts["empty_object" if not x else "object"] += 1
    got = {r.kind: r.deliveries for r in W.event_id_kinds(spark, odd_dir).collect()}
    assert got == dict(counts)


def test_retry_and_dead_letters(spark, odd_dir, settled):
    per = defaultdict(list)
    for r in settled:
        per[r.delivery_id].append(r)
    dead = {r.delivery_id: r for r in W.dead_letter_deliveries(spark, odd_dir).collect()}
    want_dead = {d for d, rs in per.items() if any(r.outcome == "failed" and r.attempt >= 5 for r in rs)}
    assert set(dead) == want_dead
    for d in want_dead:
        rs = per[d]
        assert dead[d].failed_attempts == len({r.attempt for r in rs if r.outcome == "failed"})
        assert (dead[d].first_at, dead[d].last_at) == (min(r.delivered_at for r in rs), max(r.delivered_at for r in rs))
    retries = {r.delivery_id: r.attempt for r in W.retry_failed(spark, odd_dir).collect()}
    want_retry = {}
    for d, rs in per.items():
        top = max(rs, key=lambda r: r.attempt)
        if top.outcome == "failed" and top.attempt < 5:
            want_retry[d] = top.attempt + 1
    assert retries == want_retry


def test_ledger_growth_daily(spark, odd_dir, settled):
    marks = list({(r.event_id, r.processed_at, r.expires_at) for r in read_ledger(spark, odd_dir).collect()})
    marks += [(r.event_id, r.delivered_at, r.expires_at) for r in settled if r.outcome == "processed"]
    rows = {r.day: r for r in L.ledger_growth_daily(spark, odd_dir).collect()}
    start = L.DEFAULT_AS_OF.date()
    last = max(r.delivered_at for r in settled).date()
    assert sorted(rows) == [start + timedelta(days=k) for k in range((last - start).days + 1)]
    for day, r in rows.items():
        end = micros(datetime(day.year, day.month, day.day, tzinfo=timezone.utc)) + 86_400 * US
        assert r.marks_written == sum(1 for _, p, _ in marks if datetime.fromtimestamp(micros(p) / US, timezone.utc).date() == day)
        assert r.marks_expiring == sum(1 for _, _, e in marks
                                       if e is not None and datetime.fromtimestamp(micros(e) / US, timezone.utc).date() == day)
        live = {k for k, p, e in marks if micros(p) <= end and (e is None or end < micros(e))}
        assert r.live_at_end == len(live)


def test_outliers_agree_with_scores(spark, odd_dir):
    scores = W.score_events_model(spark, odd_dir).collect()
    assert scores and all(r.score is None or r.score >= 0 for r in scores)
    per = Counter((datetime.fromtimestamp(micros(r.delivered_at) / US, timezone.utc).date(), r.device_id)
                  for r in scores if r.flagged)
    got = {(r.day, r.device_id): r.flagged for r in W.thickness_outliers_by_device(spark, odd_dir).collect()}
    assert {k: v for k, v in got.items() if v} == dict(per)


def test_rebuild_ledger(spark, odd_dir, settled):
    marks = [(r.event_id, micros(r.processed_at), None if r.expires_at is None else micros(r.expires_at))
             for r in read_ledger(spark, odd_dir).collect()]
    marks += [(r.event_id, micros(r.delivered_at), micros(r.delivered_at) + 86_400 * US)
              for r in settled if r.outcome == "processed" and not r.id_generated]
    as_of = max(micros(r.delivered_at) for r in settled)
    best = {}
    for k, p, e in marks:
        if p <= as_of:
            rank = (e is None, e or 0, p)
            if k not in best or rank > best[k][0]:
                best[k] = (rank, p, e)
    want = {k: (p, e) for k, (_, p, e) in best.items() if e is None or e > as_of}
    got = {r.event_id: (micros(r.processed_at), None if r.expires_at is None else micros(r.expires_at))
           for r in W.rebuild_ledger(spark, odd_dir).collect()}
    assert got == want


def test_capped_retry_loop(spark, odd_dir):
    capped = read_deliveries(spark, odd_dir).where("attempt <= 5")
    rows = C.settle(spark, capped, read_ledger(spark, odd_dir)).collect()
    per = defaultdict(list)
    for r in rows:
        per[r.delivery_id].append(r)
    got = {r.delivery_id: r for r in redelivery.retry_failed_deliveries(spark, odd_dir).collect()}
    assert set(got) == set(per)
    for d, rs in per.items():
        decided = sorted((r.attempt, r.outcome) for r in rs if r.outcome != "failed")
        if decided:
            state = decided[0][1]
        elif any(r.attempt == 5 for r in rs):
            state = "dead_lettered"
        else:
            state = "pending"
        assert (got[d].attempts, got[d].state) == (len({r.attempt for r in rs}), state)


def test_worker_breakdowns(spark, odd_dir, settled):
    failed = Counter()
    failed_messages = defaultdict(set)
    for r in settled:
        if r.outcome == "failed":
            reason = "bad_payload" if r.problem else "bad_event_id" if not r.usable else "missing_key"
            key = (datetime.fromtimestamp(micros(r.delivered_at) / US, timezone.utc).date(), reason)
            failed[key] += 1
            failed_messages[key].add(r.message_id)
    got = {(r.day, r.reason): (r.failures, r.messages) for r in W.failures_by_reason_daily(spark, odd_dir).collect()}
    assert got == {k: (v, len(failed_messages[k])) for k, v in failed.items()}

    producers = {m.message_id: m.producer for m in read_messages(spark, odd_dir).collect()}
    want = Counter((producers.get(r.message_id), r.outcome) for r in settled)
    got = {(r.producer, r.outcome): r.deliveries for r in W.producer_outcomes(spark, odd_dir).collect()}
    assert got == dict(want)

    processed = [r for r in settled if r.outcome == "processed"]
    by_modality = defaultdict(list)
    for r in processed:
        by_modality[r.modality].append(r.patient_id)
    got = {r.modality: (r.events, r.patients) for r in W.distinct_patients_per_modality(spark, odd_dir).collect()}
    assert got == {m: (len(v), len({p for p in v if p is not None})) for m, v in by_modality.items()}

    history = defaultdict(list)
    for r in processed:
        if r.patient_id is not None:
            history[r.patient_id].append(r)
    for r in W.patient_study_history(spark, odd_dir).collect():
        rs = history[r.patient_id]
        assert r.events == len(rs)
        assert r.study_dates == len({x.study_date for x in rs if x.study_date is not None})
        assert r.modalities == sorted({x.modality for x in rs if x.modality is not None})
    assert W.patient_study_history(spark, odd_dir).count() == len(history)

    devices = Counter(r.device_id for r in processed if r.device_id is not None)
    n = sum(devices.values())
    got = {r.device_id: r.events for r in W.approx_top_devices(spark, odd_dir).collect()}
    assert all(devices[d] >= 0.005 * n and abs(c - devices[d]) <= 0.005 * n for d, c in got.items())
    assert {d for d, c in devices.items() if c >= 0.01 * n} <= set(got)


def test_lookup_and_audit(spark, odd_dir, settled):
    led = defaultdict(list)
    for r in read_ledger(spark, odd_dir).collect():
        led[r.event_id].append((micros(r.processed_at), None if r.expires_at is None else micros(r.expires_at)))
    got = {(r.delivery_id, r.attempt): r.live for r in W.lookup_processed(spark, odd_dir).collect()}
    for r in settled:
        if not r.usable:
            assert (r.delivery_id, r.attempt) not in got
            continue
        t = micros(r.delivered_at)
        live = not r.id_generated and any(s <= t and (e is None or t < e) for s, e in led[r.event_id])
        assert got[(r.delivery_id, r.attempt)] == live

    audit = W.audit_log(spark, odd_dir)
    worker_events = Counter(r.event for r in audit.where("source = 'delivery'").collect())
    outcomes = Counter(r.outcome for r in settled)
    assert worker_events == Counter({"processing_event": outcomes["processed"],
                                     "duplicate_event_skipped": outcomes["duplicate"],
                                     "failed_to_process": outcomes["failed"]})
    accepted = sum(1 for r in V.validate_events(read_requests(spark, odd_dir)).collect() if r.accepted)
    api_events = Counter(r.event for r in audit.where("source = 'request'").collect())
    assert api_events == Counter({"received_event": accepted, "published_event": accepted})


def test_payload_conflicts_and_hourly_keys(spark, odd_dir, settled):
    contents = defaultdict(set)
    deliveries = Counter()
    hours = defaultdict(set)
    hour_count = Counter()
    for r in read_deliveries(spark, odd_dir).collect():
        problem, obj = rules.decode_problem(bytes(r.payload))
        if problem:
            continue
        key, generated, usable = rules.event_key(obj, None)
        if generated or not usable:
            continue
        by_value = {k: float(v) if type(v) is int else v for k, v in obj.items()}
        contents[key].add(json.dumps(by_value, sort_keys=True))
        deliveries[key] += 1
        h = micros(r.delivered_at) // (3600 * US)
        hours[h].add(key)
        hour_count[h] += 1
    want = {k: (len(v), deliveries[k]) for k, v in contents.items() if len(v) >= 2}
    got = {r.event_id: (r.contents, r.deliveries) for r in W.id_payload_conflicts(spark, odd_dir).collect()}
    assert got == want
    for r in W.approx_distinct_event_ids_hourly(spark, odd_dir).collect():
        h = micros(r.hour_start) // (3600 * US)
        assert r.deliveries == hour_count[h]
        assert abs(r.keys - len(hours[h])) <= 0.05 * len(hours[h])


def test_numbers_are_compared_by_value(spark):
    from studyflow.functions import canonical_json, with_json

    groups = [["0.3", "3e-1", "0.30"], ["0.30000000000000004"], ["1e-13", "0.0000000000001"], ["2e-13"], ["7", "7.0", "7e0"],
              ["12345678901234567890"], ["12345678901234567891"]]
    rows = spark.createDataFrame([(i, f'{{"n": {n}}}') for i, group in enumerate(groups) for n in group], "i int, text string")
    found = {(r.i, r.c) for r in with_json(rows, "text").select("i", canonical_json(F.col("v")).alias("c")).collect()}
    assert len(found) == len({c for _, c in found}) == len(groups)


def test_lag_quantiles_within_rank_bounds(spark, odd_dir):
    from studyflow.plans import topic

    first = {}
    for r in read_deliveries(spark, odd_dir).collect():
        t = micros(r.delivered_at)
        first[r.message_id] = min(first.get(r.message_id, t), t)
    lags = defaultdict(list)
    for m in read_messages(spark, odd_dir).collect():
        if m.message_id in first:
            lags[m.producer].append((first[m.message_id] - micros(m.published_at)) / US)
    rows = topic.approx_delivery_lag_quantiles(spark, odd_dir).collect()
    assert {r.producer for r in rows} == set(lags)
    for r in rows:
        xs = sorted(lags[r.producer])
        assert r.n == len(xs)
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * len(xs))
            ranks = [i + 1 for i, x in enumerate(xs) if abs(x - got) < 1e-6]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(xs)
