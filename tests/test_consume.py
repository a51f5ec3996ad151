"""The worker job keeps what earlier runs wrote, and a rerun changes nothing."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from studyflow.plans import consume as C
from studyflow.plans import worker
from studyflow.plans.tables import read_latest
from studyflow.sources import read_deliveries, read_ledger


def rows(frame):
    return sorted(map(str, frame.collect()))


def test_runs_add_up_and_reruns_change_nothing(spark, odd_dir, tmp_path):
    deliveries, ledger = read_deliveries(spark, odd_dir), read_ledger(spark, odd_dir)
    cutoff = F.lit(datetime(2026, 3, 15, tzinfo=timezone.utc))
    parts, whole = str(tmp_path / "parts"), str(tmp_path / "whole")
    worker.consume_job(spark, deliveries.where(F.col("delivered_at") < cutoff), ledger, parts)
    worker.consume_job(spark, deliveries.where(F.col("delivered_at") >= cutoff), ledger, parts)
    expected = rows(worker.consume_job(spark, deliveries, ledger, whole))
    processed = rows(spark.read.parquet(f"{whole}/processed"))
    assert rows(spark.read.parquet(f"{parts}/outcomes").select(*C.OUTCOME_COLUMNS)) == expected
    assert rows(spark.read.parquet(f"{parts}/processed")) == processed
    again = worker.consume_job(spark, deliveries, read_latest(spark, f"{whole}/ledger"), whole)
    assert rows(again) == expected
    assert rows(spark.read.parquet(f"{whole}/processed")) == processed


def test_rerun_leaves_the_ledger_as_it_is(spark, odd_dir, tmp_path):
    deliveries, ledger = read_deliveries(spark, odd_dir), read_ledger(spark, odd_dir)
    root = str(tmp_path / "job")
    worker.consume_job(spark, deliveries, ledger, root)
    first = rows(read_latest(spark, f"{root}/ledger"))
    assert len(set(first)) == len(first)
    for seed in (ledger, read_latest(spark, f"{root}/ledger")):
        worker.consume_job(spark, deliveries, seed, root)
        assert rows(read_latest(spark, f"{root}/ledger")) == first


@pytest.mark.parametrize("writes", range(4))
def test_broken_run_can_be_repeated(spark, odd_dir, tmp_path, monkeypatch, writes):
    """The run stops before its first, second, ... table is written."""
    deliveries, ledger = read_deliveries(spark, odd_dir), read_ledger(spark, odd_dir)
    root, whole, left = str(tmp_path / "broken"), str(tmp_path / "whole"), [writes]

    def failing(write):
        def run(*args, **kwargs):
            left[0] -= 1
            if left[0] < 0:
                raise OSError("no space left")
            return write(*args, **kwargs)

        return run

    with monkeypatch.context() as patch:
        patch.setattr(worker, "append_new", failing(worker.append_new))
        patch.setattr(worker, "write_version", failing(worker.write_version))
        with pytest.raises(OSError):
            worker.consume_job(spark, deliveries, ledger, root)
    assert rows(worker.consume_job(spark, deliveries, ledger, root)) == rows(worker.consume_job(spark, deliveries, ledger, whole))
    for table in ("processed", "audit"):
        assert rows(spark.read.parquet(f"{root}/{table}")) == rows(spark.read.parquet(f"{whole}/{table}"))
    assert rows(read_latest(spark, f"{root}/ledger")) == rows(read_latest(spark, f"{whole}/ledger"))
