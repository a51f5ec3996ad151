"""Lost studies, mended rejects, a lost ledger, the backlog and lookalike patients against plain-Python results."""

import json
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

import rules
from studyflow import schemas
from studyflow.plans import consume as C
from studyflow.plans import ingest as I
from studyflow.plans import patients, recovery, topic, worker
from studyflow.plans.tables import read_latest
from studyflow.sources import read_deliveries, read_ledger, read_messages, read_requests


def rows(frame):
    return sorted(map(str, frame.collect()))


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def data(request, spark, data_root):
    """A folder of tables and the outcomes of its deliveries."""
    data_dir = f"{data_root}/{request.param}"
    settled = C.settle(spark, read_deliveries(spark, data_dir), read_ledger(spark, data_dir))
    return data_dir, settled.select("delivery_id", "attempt", "message_id", "delivered_at", "event_id", "id_generated",
                                    "outcome", "acked", "patient_id").collect()


def test_lost_studies(spark, data):
    data_dir, settled = data
    attempts, answered = Counter(r.message_id for r in settled), {r.message_id for r in settled if r.acked}
    known = {r.event_id for r in settled if r.outcome == "processed" and not r.id_generated}
    known |= {r.event_id for r in read_ledger(spark, data_dir).collect()}
    want = set()
    for m in read_messages(spark, data_dir).collect():
        problem, obj = rules.decode_problem(bytes(m.payload))
        key, generated, usable = rules.event_key(obj, None) if not problem else (None, False, False)
        if m.message_id in answered or (usable and not generated and key in known):
            continue
        reason = ("undelivered" if not attempts[m.message_id] else "bad_payload" if problem
                  else "bad_event_id" if not usable else "missing_key")
        patient = obj.get("patient_id") if obj else None
        want.add((m.message_id, m.producer, m.published_at, patient if isinstance(patient, str) else None, attempts[m.message_id], reason))
    got = recovery.lost_studies(spark, data_dir).collect()
    assert want and len(got) == len(want) and {tuple(r) for r in got} == want


def test_backlog(spark, data):
    data_dir, settled = data
    acked = {}
    for r in settled:
        if r.acked:
            acked[r.message_id] = min(r.delivered_at, acked.get(r.message_id, r.delivered_at))
    sent = [(m.published_at, acked.get(m.message_id)) for m in read_messages(spark, data_dir).collect()]
    step = timedelta(minutes=5)

    def floor(at):
        return at - timedelta(minutes=at.minute % 5, seconds=at.second, microseconds=at.microsecond)

    got = topic.subscription_backlog(spark, data_dir).orderBy("at").collect()
    first, last = floor(min(p for p, _ in sent)), floor(max(r.delivered_at for r in settled))
    assert [r.at for r in got] == [first + i * step for i in range((last - first) // step + 1)]
    for r in got:
        waiting = [p for p, a in sent if p <= r.at and a is not None and a > r.at]
        stuck = sum(p <= r.at and a is None for p, a in sent)
        assert (r.waiting, r.stuck) == (len(waiting), stuck)
        assert r.oldest_waiting_seconds == ((r.at - min(waiting)) / timedelta(seconds=1) if waiting else None)
    assert any(r.waiting for r in got) and any(r.stuck for r in got)


def mended(body):
    """The typed event of a rejected body whose modality or thickness only needs rewriting, and what was rewritten."""
    errors = rules.validate(body)
    if not errors or errors[0][0] == "body":
        return None
    obj, changed = json.loads(body), []
    if isinstance(obj.get("modality"), str) and obj["modality"] not in rules.MODALITIES:
        obj["modality"] = unicodedata.normalize("NFKC", obj["modality"]).strip().upper()
        changed.append("modality")
    text = obj.get("slice_thickness")
    if isinstance(text, str) and rules.coerce_thickness(text)[1]:
        text = re.sub("(?i)mm$", "", text.strip()).strip().replace(",", ".", 1)
        if not rules.DECIMAL.fullmatch(text):
            return None
        obj["slice_thickness"] = float(text)
        changed.append("slice_thickness")
    body = json.dumps(obj)
    return None if rules.validate(body) else (*rules.typed_event(body), changed)


def faulty(**changes):
    return json.dumps({"patient_id": "N-7", "modality": "CT", "study_date": "2026-03-02", "slice_thickness": 3, "device_id": "S"} | changes)


# Bodies made up for the test.
FAULTY = [
    faulty(modality=" ct "), faulty(modality="ＭＲＩ"), faulty(modality="M R I"), faulty(modality=7), faulty(modality="XR"),
    faulty(slice_thickness="1,25 mm"), faulty(slice_thickness="2MM"), faulty(slice_thickness=".5 mM "), faulty(slice_thickness="1,000.5"),
    faulty(slice_thickness="0 mm"), faulty(slice_thickness="-1,5"), faulty(slice_thickness="mm"), faulty(slice_thickness="inf mm"),
    faulty(slice_thickness="2 cm"), faulty(modality="us", slice_thickness="3 mm"), faulty(modality="us", slice_thickness="thin"),
    faulty(modality="us", patient_id=None), faulty(), "", "[1]", None, '{"modality": "ct"',
]


def test_mended_requests(spark):
    at = datetime(2026, 3, 2, tzinfo=timezone.utc)
    requests = spark.createDataFrame([(i, at, body) for i, body in enumerate(FAULTY)], schemas.REQUESTS)
    got = {r.request_id: tuple(r)[1:] for r in recovery.mend(requests).select("request_id", *schemas.EVENT_FIELDS, "mended").collect()}
    assert got == {i: event for i, body in enumerate(FAULTY) if (event := mended(body))}
    assert sorted(got) == [0, 1, 5, 6, 7, 14]


def test_repaired_requests_are_published_once(spark, small_dir, tmp_path):
    want = {r.request_id: event for r in read_requests(spark, small_dir).collect() if (event := mended(r.body))}
    tables = I.IngestTables(str(tmp_path / "api"))
    for _ in range(2):
        got = recovery.repair_rejects(spark, small_dir, tables).collect()
        assert want and len(got) == len(want) and {r.request_id: tuple(r)[1:] for r in got} == want
        sent = spark.read.parquet(tables.topic).collect()
        assert sorted(r.request_id for r in sent) == sorted(want)
    for r in sent:
        assert rules.typed_event(r.payload.decode()) == want[r.request_id][:-1]


@pytest.mark.parametrize("lost_at", [datetime(2026, 3, 2, 12, tzinfo=timezone.utc), datetime(2026, 3, 1, 6, 2, 3, tzinfo=timezone.utc)])
def test_lost_ledger_is_made_good(spark, data, tmp_path, lost_at):
    data_dir, settled = data
    deliveries, ledger = read_deliveries(spark, data_dir), read_ledger(spark, data_dir)
    live, right, whole = (str(tmp_path / name) for name in ("live", "right", "whole"))
    worker.consume_job(spark, deliveries, ledger, whole)
    # The job as it went: from the loss on, nothing marked before it counts.
    cut = F.lit(lost_at)
    worker.consume_job(spark, deliveries.where(F.col("delivered_at") < cut), ledger, live)
    after = C.settle(spark, deliveries.where(F.col("delivered_at") >= cut), ledger.where(F.col("processed_at") >= cut))
    worker.store_run(after, live)
    decided = {(r.delivery_id, r.attempt): r.outcome for r in spark.read.parquet(f"{live}/outcomes").collect()}
    want = {(r.delivery_id, r.attempt, r.event_id, r.delivered_at, decided[r.delivery_id, r.attempt], r.outcome)
            for r in settled if decided[r.delivery_id, r.attempt] != r.outcome}
    got = recovery.correct_after_ledger_loss(spark, deliveries, ledger, live, right, lost_at).collect()
    assert want and len(got) == len(want) and {tuple(r) for r in got} == want
    again = str(tmp_path / "again")
    assert recovery.correct_after_ledger_loss(spark, deliveries, ledger, right, again, lost_at).isEmpty()
    for root in (right, again):
        for name in ("outcomes", "processed"):
            expected = spark.read.parquet(f"{whole}/{name}")
            assert rows(spark.read.parquet(f"{root}/{name}").select(*expected.columns)) == rows(expected)
        assert rows(read_latest(spark, f"{root}/ledger")) == rows(read_latest(spark, f"{whole}/ledger"))


def form(text):
    return "".join(c for c in unicodedata.normalize("NFKD", text) if unicodedata.category(c)[0] not in "MZ"
                   and unicodedata.category(c) not in ("Cc", "Cf")).casefold()


def alike(ids):
    events, groups = Counter(i for i in ids if i is not None), defaultdict(list)
    for i in events:
        groups[form(i)].append(i)
    return {(i, events[i], min(group, key=lambda other: (-events[other], other)))
            for name, group in groups.items() if name and len(group) > 1 for i in group}


def test_lookalike_patients(spark, data):
    # Ids made up for the test.
    ids = ["Zoë 1", "zoe1", "zoe1", "ZOE​1", "zoe01", "zoe-1", "​", " ", "", None, "Straße", "STRASSE", "x", "x",
           "Ｘ", "\U0001d465", "ﬁn", "FIN"]
    got = patients.lookalikes(spark.createDataFrame([(i,) for i in ids], "patient_id string")).collect()
    assert len(got) == 10 and {tuple(r) for r in got} == alike(ids)
    data_dir, settled = data
    accepted = [json.loads(r.body)["patient_id"] for r in read_requests(spark, data_dir).collect() if not rules.validate(r.body)]
    got = patients.patient_id_lookalikes(spark, data_dir).collect()
    want = alike(accepted + [r.patient_id for r in settled if r.outcome == "processed"])
    assert len(got) == len(want) and {tuple(r) for r in got} == want
