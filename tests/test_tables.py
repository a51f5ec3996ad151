"""Tables replaced as a whole."""

import pytest

from studyflow.plans.tables import read_latest, write_version


def test_newest_finished_version_is_read(spark, tmp_path):
    root = str(tmp_path / "table")
    write_version(spark.range(3), root)
    assert read_latest(spark, root).count() == 3
    write_version(spark.range(3).where("id > 5"), root)
    assert read_latest(spark, root).count() == 0
    write_version(spark.range(2), root)
    unfinished = tmp_path / "table" / "version=9999999999999999999"
    spark.range(7).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(str(unfinished))
    assert read_latest(spark, root).count() == 2


def test_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_latest(spark, str(tmp_path / "none"))
