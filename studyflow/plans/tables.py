"""Tables replaced as a whole: each write is a new version, readers take the newest.

Parquet folders cannot be swapped in place, so a replacement is written to a
fresh ``version=<n>`` folder next to the old ones. A version becomes visible
once its write has finished (its ``_SUCCESS`` file is there), and readers read
only the newest such one, so they see the old table or the new one, never a mix.
An empty version is a version like any other.
"""

from __future__ import annotations

import time
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of the table at ``root``; returns its folder."""
    version = time.time_ns()
    path = f"{root}/version={version}"
    df.write.parquet(path)
    return path


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest finished version of the table at ``root``."""
    finished = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/version=*/_SUCCESS")
    files = finished.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(finished) or ()
    folders = [file.getPath().getParent() for file in files]
    if not folders:
        raise FileNotFoundError(f"no finished version of the table at {root}")
    newest = max(folders, key=lambda folder: int(folder.getName().removeprefix("version=")))
    return spark.read.parquet(newest.toString())


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet; other errors are raised."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def days_of(rows: DataFrame, at: str) -> list[date]:
    """The UTC days of timestamp ``at``: one value for each calendar day at most, whatever the number of rows."""
    return [row.day for row in rows.select(F.to_date(at).alias("day")).where("day is not null").distinct().collect()]


def read_days(spark: SparkSession, path: str, schema, days: list[date]) -> DataFrame | None:
    """The given days of a table partitioned by ``day``, or None if there is no table yet."""
    table = read_if_exists(spark, path, schema)
    return None if table is None else table.where(F.col("day").isin(days))


def append_new(rows: DataFrame, path: str, keys: list[str], at: str) -> None:
    """Append the rows whose ``keys`` the table at ``path`` does not hold yet; neither these nor ``at`` are ever null.

    The table is partitioned by the UTC day of the timestamp ``at``, which is the
    same in every row of a key, so only the days that occur in ``rows`` are read.
    """
    dated = rows.withColumn("day", F.to_date(at))
    existing = read_if_exists(rows.sparkSession, path, dated.schema)
    if existing is not None:
        existing = existing.where(F.col("day").isin(days_of(rows, at)))
        dated = dated.join(existing.select(*keys), keys, "left_anti").select(*dated.columns)
    # Few files for each day, but more than one for a day that is large.
    dated.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)
