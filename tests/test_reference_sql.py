"""Queries whose result plain SQL can state, compared with that SQL run by DuckDB."""

import math
from datetime import datetime, timezone

import duckdb
import pytest

from studyflow.plans import api, ledger, topic

CASES = [
    (api.read_requests, api.READ_REQUESTS_SQL),
    (ledger.expire_ledger, ledger.EXPIRE_LEDGER_SQL),
    (ledger.compact_ledger, ledger.COMPACT_LEDGER_SQL),
    (ledger.ledger_as_of, ledger.LEDGER_AS_OF_SQL),
    (ledger.ledger_lifetime_anomalies, ledger.LEDGER_LIFETIME_ANOMALIES_SQL),
    (topic.delivery_lag_by_message, topic.DELIVERY_LAG_BY_MESSAGE_SQL),
    (topic.delivery_lag_hourly, topic.DELIVERY_LAG_HOURLY_SQL),
    (topic.orphan_deliveries, topic.ORPHAN_DELIVERIES_SQL),
    (topic.undelivered_messages, topic.UNDELIVERED_MESSAGES_SQL),
]


def norm(value):
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("requests", "messages", "deliveries", "ledger"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return [tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()]


@pytest.mark.parametrize("fn,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_query_matches_sql(spark, data_root, fn, sql, which):
    data_dir = f"{data_root}/{which}"
    got = sorted((tuple(norm(v) for v in r) for r in fn(spark, data_dir).collect()), key=key)
    want = sorted(duck(data_dir, sql), key=key)
    assert got == want
