"""The worker: decoding, keys, and anchored 24-hour suppression."""

import json
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

import rules
from studyflow import schemas
from studyflow.functions import canonical_json
from studyflow.operators import dedup
from studyflow.operators.messages import decode_messages
from studyflow.operators.worker import assign_event_id, decode_deliveries
from studyflow.plans import consume as C
from studyflow.sources import read_deliveries, read_ledger

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def payload(event_id=..., **fields):
    obj = {} if event_id is ... else {"event_id": event_id}
    obj.update({"patient_id": "P1", "modality": "CT"})
    for k, v in fields.items():
        if v is ...:
            obj.pop(k)
        else:
            obj[k] = v
    return json.dumps(obj).encode()


def deliveries(spark, items):
    """items: (seconds after T0, payload bytes); delivery ids follow the list order."""
    rows = [(i + 1, 1, f"M{i + 1}", T0 + timedelta(seconds=s), bytearray(p)) for i, (s, p) in enumerate(items)]
    return spark.createDataFrame(rows, schemas.DELIVERIES)


def outcomes(spark, items, ledger=None, max_group_rows=dedup.DEFAULT_MAX_GROUP_ROWS):
    settled = C.settle(spark, deliveries(spark, items), ledger, max_group_rows=max_group_rows)
    rows = settled.select("delivery_id", "outcome", "event_id", "id_generated").collect()
    return [r.outcome for r in sorted(rows, key=lambda r: r.delivery_id)], rows


H = 3600


# Payloads below are made up for the test.
@pytest.mark.parametrize("max_group_rows", [dedup.DEFAULT_MAX_GROUP_ROWS, 0])
def test_anchored_rule_keeps_0_25_50(spark, max_group_rows):
    items = [(h * H, payload("A")) for h in (0, 20, 25, 40, 50)]
    got, _ = outcomes(spark, items, max_group_rows=max_group_rows)
    assert got == ["processed", "duplicate", "processed", "duplicate", "processed"]


def test_not_a_calendar_day(spark):
    got, _ = outcomes(spark, [(23 * H, payload("A")), (25 * H, payload("A"))])
    assert got == ["processed", "duplicate"]


def test_expiry_boundary(spark):
    got, _ = outcomes(spark, [(0, payload("A")), (86_399, payload("A")), (86_400, payload("A"))])
    assert got == ["processed", "duplicate", "processed"]


def test_same_instant_lower_delivery_wins(spark):
    got, _ = outcomes(spark, [(0, payload("A")), (0, payload("A"))])
    assert got == ["processed", "duplicate"]


def test_first_payload_wins(spark):
    got, _ = outcomes(spark, [(0, payload("A")), (10, payload("A", patient_id="P2"))])
    assert got == ["processed", "duplicate"]


def test_failed_delivery_claims_nothing(spark):
    got, _ = outcomes(spark, [(0, payload("A", patient_id=...)), (10, payload("A"))])
    assert got == ["failed", "processed"]


def test_duplicate_check_precedes_key_check(spark):
    got, _ = outcomes(spark, [(0, payload("A")), (10, payload("A", patient_id=...))])
    assert got == ["processed", "duplicate"]


@pytest.mark.parametrize("falsy", [..., None, "", 0, False, [], {}])
def test_falsy_ids_get_fresh_keys(spark, falsy):
    got, rows = outcomes(spark, [(0, payload(falsy)), (10, payload(falsy))])
    assert got == ["processed", "processed"]
    keys = {r.event_id for r in rows}
    assert len(keys) == 2 and all(r.id_generated for r in rows)


def test_integer_and_string_ids_are_one_key(spark):
    got, _ = outcomes(spark, [(0, payload(7)), (10, payload("7"))])
    assert got == ["processed", "duplicate"]


def test_long_integer_ids_stay_distinct(spark):
    first, second = int("1" * 45), int("1" * 44 + "2")
    got, rows = outcomes(spark, [(0, payload(first)), (1, payload(second)), (2, payload(str(first)))])
    assert got == ["processed", "processed", "duplicate"]
    assert Counter(r.event_id for r in rows) == {str(first): 2, str(second): 1}


def test_equal_numbers_are_equal_contents(spark):
    texts = ['{"a": 100, "b": "x"}', '{"b": "x", "a": 100.0}', '{"a": 1e2, "b": "x"}', '{"a": "100", "b": "x"}', '{"a": true, "b": "x"}']
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    same = [r[0] for r in rows.select(canonical_json(F.parse_json("text"))).collect()]
    assert same[0] == same[1] == same[2] and len(set(same)) == 3


@pytest.mark.parametrize("bad", [True, ["A"], {"a": 1}])
def test_unusable_ids_fail(spark, bad):
    got, rows = outcomes(spark, [(0, payload(bad))])
    assert got == ["failed"] and rows[0].event_id is None


def test_presence_only(spark):
    got, _ = outcomes(spark, [(0, payload("A", patient_id=None)), (0, payload("B", modality="XR"))])
    assert got == ["processed", "processed"]


@pytest.mark.parametrize("raw", [b"\xff\xfe", b'{"event_id": ', b"[1, 2]", b"null", b"", b"\xef\xbb\xbf{}"])
def test_undecodable_payloads_fail(spark, raw):
    got, rows = outcomes(spark, [(0, raw)])
    assert got == ["failed"] and rows[0].event_id is None


def test_decode_classes(spark):
    items = [(0, b"\xff\xfe{}"), (0, b"{\"a\": 1"), (0, b"[1]"), (0, b'{"a": 1, "a": 2, "b": NaN}'), (0, b" {} ")]
    got = {r.delivery_id: (r.problem, r.key_count) for r in decode_messages(deliveries(spark, items)).collect()}
    assert got == {1: ("bad_utf8", None), 2: ("bad_json", None), 3: ("not_object", None), 4: (None, 2), 5: (None, 0)}


def test_keys_stable_on_rerun(spark):
    items = [(0, payload(None)), (5, payload("x"))]
    a = {r.delivery_id: r.event_id for r in assign_event_id(deliveries(spark, items)).collect()}
    b = {r.delivery_id: r.event_id for r in assign_event_id(deliveries(spark, items)).collect()}
    assert a == b and a[2] == "x"


def test_ledger_marks_are_live_intervals(spark):
    ledger = spark.createDataFrame(
        [("A", T0, T0 + timedelta(hours=24)), ("B", T0, None), ("C", T0 + timedelta(hours=5), T0 + timedelta(hours=6))],
        schemas.LEDGER)
    items = [(H, payload("A")), (25 * H, payload("A")), (100 * H, payload("B")), (H, payload("C")),
             (5 * H, payload("C", patient_id=...))]
    got, _ = outcomes(spark, items, ledger=ledger)
    assert got == ["duplicate", "processed", "duplicate", "processed", "duplicate"]


def brute_force(spark, data_dir, use_ledger):
    led = []
    if use_ledger:
        for r in read_ledger(spark, data_dir).collect():
            led.append((r.event_id, int(r.processed_at.timestamp() * 1e6),
                        None if r.expires_at is None else int(r.expires_at.timestamp() * 1e6)))
    rows, fixed = [], {}
    for r in read_deliveries(spark, data_dir).collect():
        rid = (r.delivery_id, r.attempt)
        problem, obj = rules.decode_problem(bytes(r.payload))
        if problem:
            fixed[rid] = "failed"
            continue
        key, generated, usable = rules.event_key(obj, None)
        has = "patient_id" in obj and "modality" in obj
        if not usable:
            fixed[rid] = "failed"
        elif generated:
            fixed[rid] = "processed" if has else "failed"
        else:
            rows.append((rid, key, int(r.delivered_at.timestamp() * 1e6), has))
    out = rules.anchored_outcomes(rows, led)
    out.update(fixed)
    return out


@pytest.mark.parametrize("use_ledger", [True, False])
@pytest.mark.parametrize("max_group_rows", [dedup.DEFAULT_MAX_GROUP_ROWS, 25])
def test_matches_brute_force_on_odd_table(spark, odd_dir, use_ledger, max_group_rows):
    expected = brute_force(spark, odd_dir, use_ledger)
    settled = C.settle(spark, read_deliveries(spark, odd_dir), read_ledger(spark, odd_dir) if use_ledger else None,
                       max_group_rows=max_group_rows)
    got = {(r.delivery_id, r.attempt): r.outcome for r in settled.select("delivery_id", "attempt", "outcome").collect()}
    assert got == expected
    assert set(Counter(got.values())) == {"processed", "duplicate", "failed"}


def test_processed_rows_of_a_key_are_a_ttl_apart(spark, odd_dir):
    settled = C.settle(spark, read_deliveries(spark, odd_dir), read_ledger(spark, odd_dir))
    rows = (settled.where("outcome = 'processed' and not id_generated")
            .select("event_id", "delivered_at").collect())
    by_key = {}
    for r in rows:
        by_key.setdefault(r.event_id, []).append(r.delivered_at)
    for times in by_key.values():
        times.sort()
        assert all((b - a).total_seconds() >= schemas.TTL_SECONDS for a, b in zip(times, times[1:]))


def test_decoded_columns(spark):
    items = [(0, payload("A", slice_thickness=1.5, study_date="2026-01-01", device_id=7))]
    r = decode_deliveries(deliveries(spark, items)).collect()[0]
    assert (r.event_id, r.patient_id, r.modality, r.slice_thickness, r.study_date, r.device_id) == (
        "A", "P1", "CT", 1.5, "2026-01-01", None)
