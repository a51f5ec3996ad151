"""Studies, de-identification, repeat imaging, erasure and the field profile against plain-Python results."""

import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

import rules
from studyflow import schemas
from studyflow.plans import api, erasure, studies, topic, worker
from studyflow.plans import consume as C
from studyflow.plans import ingest as I
from studyflow.sources import read_deliveries, read_ledger, read_messages, read_requests

FIELDS = ["patient_id", "modality", "study_date", "slice_thickness", "device_id"]


@pytest.fixture(scope="module")
def processed(spark, odd_dir):
    return C.processed_events(C.settle(spark, read_deliveries(spark, odd_dir), read_ledger(spark, odd_dir))).collect()


def real_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return date.fromisoformat(text)
    except ValueError:
        return None


def comparable(values):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in values)


@pytest.mark.parametrize("split_at", [studies.SPLIT_AT, datetime(2026, 3, 4, 7, tzinfo=timezone.utc), datetime(2030, 1, 1, tzinfo=timezone.utc)])
def test_studies_equal_one_full_load(spark, odd_dir, tmp_path, processed, split_at):
    versions = defaultdict(list)
    for r in processed:
        versions[(r.delivery_id, r.attempt) if r.id_generated else r.event_id].append(r)
    want = set()
    for rows in versions.values():
        rows.sort(key=lambda r: (r.delivered_at, r.delivery_id, r.attempt))
        last = rows[-1]
        want.add(comparable((last.delivery_id, last.attempt, None if last.id_generated else last.event_id, *[last[f] for f in FIELDS],
                             len(rows), rows[0].delivered_at, last.delivered_at)))
    assert any(len(rows) > 1 for rows in versions.values())
    root = str(tmp_path / "warehouse")
    got = studies.load_studies(spark, odd_dir, root=root, split_at=split_at).collect()
    assert len(got) == len(want) and {comparable(r) for r in got} == want


def test_loads_in_any_order_and_again(spark, odd_dir, tmp_path, monkeypatch):
    events = C.processed_events(C.settle(spark, read_deliveries(spark, odd_dir), read_ledger(spark, odd_dir)))
    early = F.col("delivered_at") < F.lit(studies.SPLIT_AT)

    def rows(table):
        return sorted(map(str, table.drop("load").collect()))

    want = rows(studies.merge_studies(spark, events, str(tmp_path / "whole")))
    root = str(tmp_path / "parts")
    studies.merge_studies(spark, events.where(~early), root)
    # The second load breaks off after its events are stored; the next load merges them.
    with monkeypatch.context() as patch:
        patch.setattr(studies, "write_version", lambda *_: (_ for _ in ()).throw(OSError("no space left")))
        with pytest.raises(OSError):
            studies.merge_studies(spark, events.where(early), root)
    for again in (events.where(early), events):
        assert rows(studies.merge_studies(spark, again, root)) == want


def test_pseudonyms_and_moved_dates(spark, odd_dir, tmp_path, processed):
    secret = "made up for this test"
    assert spark.range(1).select(studies.keyed_hash(F.lit("what do ya want for nothing?"), "Jefe")).first()[0] == (
        "5bdcc146bf60754e6a042426089575c75a003f089d2739839dec58b964ec3843")
    events = [r for r in processed if r.patient_id is not None]
    rows = spark.createDataFrame([(i, r.patient_id, r.modality, r.study_date, r.slice_thickness) for i, r in enumerate(events)],
                                 "n int, patient_id string, modality string, study_date string, slice_thickness double")
    linked = [studies.deidentify(rows.where(F.col("n") == n), secret).first() for n in range(0, len(events), len(events) // 12)]
    table = studies.deidentify_studies(spark, odd_dir, secret=secret, root=str(tmp_path / "a"))
    assert table.columns == ["pseudonym", "modality", "study_date", "slice_thickness"]
    got = Counter(comparable(r) for r in table.collect())
    assert sum(got.values()) == len(events) and all(got[comparable(r)] for r in linked)
    assert sorted(Counter(r.patient_id for r in events).values()) == sorted(Counter(r.pseudonym for r in table.collect()).values())
    people = defaultdict(lambda: defaultdict(list))
    for r in events:
        people[r.patient_id]["before"].append(real_date(r.study_date))
    names = {p: spark.range(1).select(studies.keyed_hash(F.lit(f"patient:{p}"), secret)).first()[0] for p in list(people)[:10]}
    for p, name in names.items():
        after = sorted(r.study_date for r in table.collect() if r.pseudonym == name and r.study_date)
        before = sorted(d for d in people[p]["before"] if d)
        assert len({a - b for a, b in zip(before, after)}) <= 1 and len(after) == len(before)
        assert all(1 <= (a - b).days <= 365 for a, b in zip(before, after))
    other = studies.deidentify_studies(spark, odd_dir, root=str(tmp_path / "b"))
    assert not {r.pseudonym for r in other.collect()} & {key[0] for key in got}


def test_repeat_imaging(spark, odd_dir, processed):
    days = defaultdict(lambda: defaultdict(set))
    for r in processed:
        if r.patient_id is not None and r.modality is not None and real_date(r.study_date):
            days[r.patient_id, r.modality][real_date(r.study_date)].add(r.device_id)
    want = set()
    for (patient, modality), by_day in days.items():
        ordered = sorted(by_day)
        for a, b in zip(ordered, ordered[1:]):
            if b - a <= timedelta(days=30):
                want.add((patient, modality, b, a, (b - a).days, bool((by_day[a] & by_day[b]) - {None})))
    got = studies.repeat_imaging(spark, odd_dir).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert {r.same_device for r in got} == {True, False}


def concerns(content, patient):
    if content is None:
        return False
    problem, obj = rules.decode_problem(content)
    if problem is None:
        return obj.get("patient_id") == patient
    return any(patient.encode(encoding) in content for encoding in ("utf-8", "utf-16-le", "utf-16-be"))


def test_erased_patients_are_in_no_table(spark, odd_dir, tmp_path):
    tables = {"requests": (read_requests(spark, odd_dir), "body", 1), "messages": (read_messages(spark, odd_dir), "payload", 1),
              "deliveries": (read_deliveries(spark, odd_dir), "payload", 2)}
    jobs = [str(tmp_path / "api"), str(tmp_path / "worker")]
    api.ingest_requests(spark, odd_dir, tables=I.IngestTables(jobs[0]))
    worker.consume_deliveries(spark, odd_dir, root=jobs[1])
    root = tmp_path / "clean"
    patient = erasure.TEST_PATIENT
    counts = {r.table_name: (r.removed, r.kept) for r in erasure.erase_patients(spark, odd_dir, root=str(root), jobs=jobs).collect()}
    for name, (rows, body, width) in tables.items():
        def content(r):
            return r[body].encode() if isinstance(r[body], str) else r[body] and bytes(r[body])

        found = {r[:width]: concerns(content(r), patient) for r in rows.collect()}
        assert counts[name] == (sum(found.values()), len(found) - sum(found.values())) and counts[name][0]
        kept = spark.read.schema(erasure.RAW_TABLES[name][0]).parquet(f"{root}/{name}.parquet").collect()
        assert {r[:width] for r in kept} == {key for key, gone in found.items() if not gone}
    for number, job in enumerate(jobs):
        for name in ("processed", "audit", "quarantine", "topic"):
            if (tmp_path / job / name).exists():
                before, after = (spark.read.parquet(f"{folder}/{name}") for folder in (job, f"{root}/jobs/{number}"))
                assert 0 < after.count() < before.count()
                if name in ("processed", "audit"):
                    assert patient not in str(after.collect())


# The bodies are made up for the test.
@pytest.mark.parametrize("body, gone", [
    ('{"patient_id": "P\\u0031"}', True), ('{"patient_id": "p1"}', False), ('{"patient_id": "P1 "}', False), ('{"note": "P1"}', False),
    ('{"patient_id": "P1", "patient_id": "P2"}', False), ('["P1"]', True), ('{"patient_id": "P1"', True), ("", False), (None, False),
    ("xP\0001\0", True), ("\0P\0001", True)])
def test_which_bodies_concern_a_patient(spark, body, gone):
    rows = spark.createDataFrame([(1, None, body)], schemas.REQUESTS)
    assert erasure.concerning(rows, "body", ["P0", "P1"]).first().erase == gone
    assert not erasure.concerning(rows, "body", []).first().erase


def test_field_profile(spark, odd_dir):
    names = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", list: "array", dict: "object"}
    totals, found = Counter(), defaultdict(list)
    for r in read_messages(spark, odd_dir).collect():
        problem, obj = rules.decode_problem(bytes(r.payload))
        if problem is None:
            totals[r.producer] += 1
            for field, value in obj.items():
                found[r.producer, field, names[type(value)]].append(r.published_at)
    got = topic.payload_field_profile(spark, odd_dir).collect()
    assert len(got) == len(found)
    for r in got:
        times = found[r.producer, r.field, r.type]
        assert (r.messages, r.first_at, r.last_at) == (len(times), min(times), max(times))
        assert math.isclose(r.share, len(times) / totals[r.producer])
