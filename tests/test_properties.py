"""Properties of the dedup engine on generated inputs, and plan checks."""

import json
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import rules
from studyflow import schemas
from studyflow.plans import consume as C

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
HOUR = 3600

delivery = st.tuples(
    st.sampled_from(["A", "B", "C", 7, "7", None, ""]),
    st.integers(min_value=0, max_value=120 * HOUR),
    st.booleans(),
)


def frame(spark, items):
    rows = []
    for i, (key, seconds, whole) in enumerate(items):
        # Made-up payloads: a key, and the two keys processing needs unless `whole` is false.
        obj = {"event_id": key, "patient_id": "P", "modality": "CT"} if whole else {"event_id": key}
        rows.append((i + 1, 1 + i % 3, f"M{i}", T0 + timedelta(seconds=seconds), bytearray(json.dumps(obj).encode())))
    return spark.createDataFrame(rows, schemas.DELIVERIES)


def expected(items):
    rows, fixed = [], {}
    for i, (key, seconds, whole) in enumerate(items):
        rid = (i + 1, 1 + i % 3)
        if key in (None, ""):
            fixed[rid] = "processed" if whole else "failed"
        else:
            rows.append((rid, str(key), seconds * 1_000_000, whole))
    out = rules.anchored_outcomes(rows)
    out.update(fixed)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(items=st.lists(delivery, min_size=1, max_size=60), max_group_rows=st.sampled_from([0, 3, 1000]))
def test_engine_matches_sequential_fold(spark, items, max_group_rows):
    settled = C.settle(spark, frame(spark, items), None, max_group_rows=max_group_rows)
    got = {(r.delivery_id, r.attempt): r.outcome for r in settled.select("delivery_id", "attempt", "outcome").collect()}
    assert got == expected(items)


def test_order_and_partitioning_do_not_matter(spark):
    items = [(["A", "B", 7][i % 3], (i * 7919) % (100 * HOUR), i % 5 != 0) for i in range(300)]
    df = frame(spark, items)
    a = C.outcomes(C.settle(spark, df, None)).collect()
    b = C.outcomes(C.settle(spark, df.repartition(7).orderBy("delivered_at", ascending=False), None)).collect()
    assert sorted(a) == sorted(b)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_code_in_plans(spark, odd_dir):
    from studyflow.plans import api, ledger, topic, worker

    for fn in (api.project_event, api.reject_requests, worker.consume_deliveries, worker.dedup_events,
               worker.hot_event_ids, worker.resend_gap_distribution, ledger.live_ledger_size_hourly,
               topic.delivery_lag_hourly, worker.score_events_model):
        plan = plan_text(fn(spark, odd_dir))
        for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in plan, (fn.__name__, node)


def test_validation_adds_no_shuffle(spark, odd_dir):
    from studyflow.operators import validate as V
    from studyflow.sources import read_requests

    plan = plan_text(V.validated(read_requests(spark, odd_dir)))
    assert plan.count("Exchange") == 1
