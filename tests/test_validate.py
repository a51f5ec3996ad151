"""Request validation: hand-written cases and a brute-force check on the odd table."""

import json
import math
from datetime import datetime

import pytest

import rules
from studyflow import schemas
from studyflow.operators import validate as V
from studyflow.sources import read_requests

BASE = {"patient_id": "N-508", "modality": "CT", "study_date": "2026-03-09", "slice_thickness": 2.5, "device_id": "scanner 4"}


def body(**changes):
    obj = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            obj.pop(k)
        else:
            obj[k] = v
    return json.dumps(obj)


# Bodies made up for the test; each changes one field of a valid request.
CASES = [
    (body(), []),
    (json.dumps({"patient_id": "ward 7/0042", "modality": "US", "study_date": "2025-11-30", "slice_thickness": 0.75,
                 "device_id": "probe-b"}), []),
    (body(modality="MRI"), []),
    (body(modality="US"), []),
    (body(modality="ct"), [("modality", "literal_error")]),
    (body(modality="XR"), [("modality", "literal_error")]),
    (body(modality=" CT"), [("modality", "literal_error")]),
    (body(modality=None), [("modality", "literal_error")]),
    (body(slice_thickness=0), [("slice_thickness", "value_error")]),
    (body(slice_thickness=-0.0), [("slice_thickness", "value_error")]),
    (body(slice_thickness=-1.5), [("slice_thickness", "value_error")]),
    (body(slice_thickness=False), [("slice_thickness", "value_error")]),
    (body(slice_thickness=2), []),
    (body(slice_thickness="1.2"), []),
    (body(slice_thickness=True), []),
    (body(slice_thickness="NaN"), []),
    (body(slice_thickness="inf"), []),
    (body(slice_thickness=" 2 "), []),
    (body(slice_thickness="thin"), [("slice_thickness", "float_parsing")]),
    (body(slice_thickness=""), [("slice_thickness", "float_parsing")]),
    (body(slice_thickness="1.2d"), [("slice_thickness", "float_parsing")]),
    (body(slice_thickness="0x1p3"), [("slice_thickness", "float_parsing")]),
    (body(slice_thickness=None), [("slice_thickness", "float_type")]),
    (body(slice_thickness=[]), [("slice_thickness", "float_type")]),
    (body(patient_id=""), []),
    (body(patient_id=123), [("patient_id", "string_type")]),
    (body(patient_id=None), [("patient_id", "string_type")]),
    (body(device_id=...), [("device_id", "missing")]),
    (body(study_date="01/02/2024"), []),
    (body(study_date="2024-02-30"), []),
    (body(event_id="E1"), []),
    (body(modality="ct", slice_thickness=-1.5), [("modality", "literal_error"), ("slice_thickness", "value_error")]),
    (body()[:-1], [("body", "json_invalid")]),
    (body() + " x", [("body", "json_invalid")]),
    (body() + ", 5", [("body", "json_invalid")]),
    ("[1, 2]", [("body", "model_attributes_type")]),
    ("", [("body", "missing")]),
    ("null", [("body", "missing")]),
    (None, [("body", "missing")]),
    ("   ", [("body", "json_invalid")]),
    ("﻿" + body(), [("body", "json_invalid")]),
    ('{"patient_id": "P1", "modality": "CT", "study_date": "d", "slice_thickness": NaN, "device_id": "D"}', []),
    ('{"patient_id": "P1", "modality": "CT", "study_date": "d", "slice_thickness": +Infinity, "device_id": "D"}',
     [("body", "json_invalid")]),
    ('{"patient_id": "P1", "modality": "CT", "study_date": "d", "slice_thickness": -INF, "device_id": "D"}',
     [("body", "json_invalid")]),
    ('{"patient_id": "+INF", "modality": "CT", "study_date": "d", "slice_thickness": 1, "device_id": "D"}', []),
    ("{'patient_id': 'P1'}", [("body", "json_invalid")]),
    ('{"patient_id": "P1", "modality": "XR", "study_date": "d", "slice_thickness": 1, "device_id": "D", '
     '"modality": "CT"}', []),
]


@pytest.fixture(scope="module")
def case_results(spark):
    rows = [(i, datetime(2026, 3, 1), b) for i, (b, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, schemas.REQUESTS)
    out = V.validated(df).select("request_id", "errors", "accepted", "slice_thickness").collect()
    return {r.request_id: r for r in out}


@pytest.mark.parametrize("index", range(len(CASES)))
def test_hand_cases(case_results, index):
    text, expected = CASES[index]
    got = [(e.field, e.type) for e in case_results[index].errors]
    assert got == expected, text
    assert case_results[index].accepted == (not expected)
    assert rules.validate(text) == expected


def test_coercions(case_results):
    by_body = {CASES[i][0]: r for i, r in case_results.items()}
    assert by_body[body(slice_thickness=2)].slice_thickness == 2.0
    assert by_body[body(slice_thickness="1.2")].slice_thickness == 1.2
    assert by_body[body(slice_thickness=True)].slice_thickness == 1.0
    assert math.isnan(by_body[body(slice_thickness="NaN")].slice_thickness)
    assert by_body[body(slice_thickness="inf")].slice_thickness == math.inf


def test_matches_brute_force_on_odd_table(spark, odd_dir):
    rows = V.validated(read_requests(spark, odd_dir)).select(
        "body", "errors", *schemas.EVENT_FIELDS).collect()
    assert rows
    for r in rows:
        expected = rules.validate(r.body)
        assert [(e.field, e.type) for e in r.errors] == expected, r.body
        if not expected:
            want = rules.typed_event(r.body)
            got = tuple(getattr(r, f) for f in schemas.EVENT_FIELDS)
            for a, b in zip(want, got):
                assert a == b or (isinstance(a, float) and math.isnan(a) and math.isnan(b)), r.body


def test_every_request_lands_on_one_side(spark, odd_dir):
    requests = read_requests(spark, odd_dir)
    v = V.validate_events(requests)
    assert v.count() == requests.count()
    accepted = V.project_event(requests).count()
    rejected = V.reject_requests(requests).select("request_id").distinct().count()
    assert accepted + rejected == requests.count()


def test_study_date_check(spark):
    # Dates made up for the test.
    dates = ["2024-02-29", "2026-02-30", "2026-3-2", "03/02/2026", "2026-03-02T10:00", "2026-03-02\n",
             " 2026-03-02", "", "2026-03-02"]
    rows = [(i, datetime(2026, 3, 1), body(study_date=d)) for i, d in enumerate(dates)]
    out = {r.request_id: r.date_ok for r in V.check_study_date(spark.createDataFrame(rows, schemas.REQUESTS)).collect()}
    assert [out[i] for i in range(len(dates))] == [True, False, False, False, False, False, False, False, True]
