"""Helpers for operators that run Python over batches of rows."""

from __future__ import annotations

import ctypes
import gc
import tempfile
import zipfile
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import studyflow

ROWS_AT_ONCE = 500
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once for each application."""
    application = spark.sparkContext.applicationId
    if application in _shipped:
        return
    root = Path(studyflow.__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="studyflow-")) / "studyflow.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as file:
        for path in sorted(root.rglob("*.py")):
            file.write(path, path.relative_to(root.parent))
    spark.sparkContext.addPyFile(str(archive))
    _shipped.add(application)


def map_batches(rows: DataFrame, run, schema: str) -> DataFrame:
    """``mapInPandas`` for functions that use this package on the executors."""
    ship_package(rows.sparkSession)
    return rows.mapInPandas(run, schema)


def release_memory() -> None:
    """Give memory that this Python process no longer uses back to the system.

    Spark keeps its Python workers for later tasks, and what one stage freed but
    never gave back would count against the executor in the next.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    if hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def releasing(run):
    """``run`` for ``map_batches``, with memory released after each task."""
    def task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from run(frames)
        release_memory()

    return task


def with_row(docs: DataFrame, **columns) -> DataFrame:
    """Each row whole, as the struct ``row``, beside computed columns; names inside it can't clash."""
    return docs.select(F.struct("*").alias("row"), *[column.alias(name) for name, column in columns.items()])


def blocks(frames: Iterator[pd.DataFrame], rows: int = ROWS_AT_ONCE) -> Iterator[pd.DataFrame]:
    """Cut batches into blocks of few rows, so that intermediate arrays stay small."""
    for frame in frames:
        for at in range(0, len(frame), rows):
            yield frame.iloc[at:at + rows]


def text_bytes(text: str | None) -> bytes:
    """UTF-8 bytes of a text; none for a null."""
    return text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
