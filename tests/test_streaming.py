"""Streaming jobs equal their batch jobs across micro-batches, late rows, restarts and replays."""

import os
import time
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from studyflow.plans import api, worker
from studyflow.plans import consume as C
from studyflow.sources import read_deliveries, read_ledger, table_path
from studyflow.streaming import jobs

SLICES = 4


def split_by_time(source: str, column: str, folder: Path, late_every: int = 50) -> list[Path]:
    """Write the table as time slices plus a last file of rows held back from earlier slices."""
    table = pq.read_table(source)
    times = table.column(column)
    ordered = pc.sort_indices(times)
    n = table.num_rows
    held = [int(i) for k, i in enumerate(ordered.to_pylist()) if k % late_every == 7]
    held_set = set(held)
    files = []
    for s in range(SLICES):
        idx = [int(i) for i in ordered.to_pylist()[s * n // SLICES:(s + 1) * n // SLICES] if int(i) not in held_set]
        files.append(table.take(idx))
    files.append(table.take(held))
    paths = []
    folder.mkdir(parents=True, exist_ok=True)
    for k, part in enumerate(files):
        path = folder / f"part-{k}.parquet"
        pq.write_table(part, path)
        stamp = time.time() - 100 + k
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


def outcome_rows(df):
    return {(r.delivery_id, r.attempt): (r.outcome, r.acked, r.message_id, r.id_generated,
                                         None if r.id_generated else r.event_id)
            for r in df.collect()}


@pytest.fixture(scope="module")
def batch_outcomes(spark, odd_dir):
    settled = C.settle(spark, read_deliveries(spark, odd_dir), read_ledger(spark, odd_dir))
    return outcome_rows(C.outcomes(settled))


def test_stream_equals_batch_with_late_rows(spark, odd_dir, tmp_path, batch_outcomes):
    source = tmp_path / "deliveries"
    split_by_time(table_path(odd_dir, "deliveries"), "delivered_at", source)
    got = jobs.consume_deliveries_stream(spark, odd_dir, root=str(tmp_path / "state"), source=str(source))
    assert outcome_rows(got) == batch_outcomes


def test_restart_and_replay_change_nothing(spark, odd_dir, tmp_path, batch_outcomes):
    staging = tmp_path / "staging"
    paths = split_by_time(table_path(odd_dir, "deliveries"), "delivered_at", staging)
    source = tmp_path / "deliveries"
    source.mkdir()
    root = str(tmp_path / "state")
    for p in paths[:2]:
        os.link(p, source / p.name)
    jobs.consume_deliveries_stream(spark, odd_dir, root=root, source=str(source))
    for p in paths[2:]:
        os.link(p, source / p.name)
    jobs.consume_deliveries_stream(spark, odd_dir, root=root, source=str(source))
    assert outcome_rows(jobs.final_outcomes(spark, root)) == batch_outcomes
    # Forget that the last micro-batch committed: the restart replays it.
    commits = sorted((Path(root) / "_checkpoint" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    commits[-1].unlink()
    sidecar = commits[-1].with_name(f".{commits[-1].name}.crc")
    if sidecar.exists():
        sidecar.unlink()
    jobs.consume_deliveries_stream(spark, odd_dir, root=root, source=str(source))
    assert outcome_rows(jobs.final_outcomes(spark, root)) == batch_outcomes


def test_dedup_stream_equals_dedup_events(spark, odd_dir, tmp_path):
    source = tmp_path / "deliveries"
    split_by_time(table_path(odd_dir, "deliveries"), "delivered_at", source)
    got = jobs.dedup_stream(spark, odd_dir, root=str(tmp_path / "state"), source=str(source))
    want = worker.dedup_events(spark, odd_dir)
    key = ["delivery_id", "attempt", "event_id", "outcome", "expires_at"]
    assert sorted(got.select(*key).collect()) == sorted(want.select(*key).collect())


def test_ingest_stream_equals_batch(spark, odd_dir, tmp_path):
    source = tmp_path / "requests"
    split_by_time(table_path(odd_dir, "requests"), "received_at", source)
    got = jobs.ingest_requests_stream(spark, odd_dir, root=str(tmp_path / "state"), source=str(source))
    want = api.ingest_requests(spark, odd_dir)
    cols = ["request_id", "status", "error_count"]
    assert got.count() == got.select("request_id").distinct().count()
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
    topic = spark.read.option("basePath", str(tmp_path / "state" / "topic")).parquet(
        str(tmp_path / "state" / "topic" / "batch=*"))
    assert topic.count() == want.where("status = 'published'").count()
    assert topic.select("message_id").distinct().count() == topic.count()


def test_windowed_outcomes_match_batch(spark, odd_dir, tmp_path):
    source = tmp_path / "deliveries"
    split_by_time(table_path(odd_dir, "deliveries"), "delivered_at", source)
    got = jobs.windowed_outcome_counts_stream(spark, odd_dir, root=str(tmp_path / "state"), source=str(source))
    settled = C.settle(spark, read_deliveries(spark, odd_dir), read_ledger(spark, odd_dir))
    w = F.window("delivered_at", "1 hour", "15 minutes")
    want = (settled.select(w.alias("w"), "outcome").groupBy(F.col("w.start").alias("window_start"), "outcome")
            .agg(F.count(F.lit(1)).alias("deliveries")))
    assert sorted(got.select("window_start", "outcome", "deliveries").collect()) == sorted(want.collect())


def test_rejects_windows_count_each_request_once(spark, odd_dir, tmp_path):
    source = tmp_path / "requests"
    split_by_time(table_path(odd_dir, "requests"), "received_at", source)
    got = jobs.windowed_rejects_stream(spark, odd_dir, root=str(tmp_path / "state"), source=str(source))
    checked = api.validate_events(spark, odd_dir).join(api.read_requests(spark, odd_dir), "request_id")
    want = (checked.groupBy(F.window("received_at", "10 minutes").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("requests"), F.sum((~F.col("accepted")).cast("long")).alias("rejected")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_stream_tables_match_batch(spark, odd_dir, tmp_path):
    source = tmp_path / "deliveries"
    split_by_time(table_path(odd_dir, "deliveries"), "delivered_at", source)
    root = str(tmp_path / "state")
    jobs.consume_deliveries_stream(spark, odd_dir, root=root, source=str(source))
    settled = C.settle(spark, read_deliveries(spark, odd_dir), read_ledger(spark, odd_dir))
    want = {(r.delivery_id, r.attempt) for r in C.processed_events(settled).collect()}
    got = {(r.delivery_id, r.attempt) for r in jobs.current_processed(spark, root).collect()}
    assert got == want
    ledger = jobs.current_ledger(spark, root, read_ledger(spark, odd_dir))
    assert ledger.count() == read_ledger(spark, odd_dir).count() + len(want)
