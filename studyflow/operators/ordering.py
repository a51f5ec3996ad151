"""Per-key ordering helpers that never put one key's rows into a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of the time slices a key's rows are ordered in (microseconds).
DEFAULT_SLICE_US = 1_000_000


def previous_in_key(df: DataFrame, key: str, t_us: str, rid: str, slice_us: int = DEFAULT_SLICE_US) -> DataFrame:
    """Add ``_prev_t``: the time of the previous row of the same key in (t, rid) order.

    Rows are ordered within (key, time slice) windows; the first row of a slice
    takes the last row of the nearest earlier non-empty slice of its key, found
    in a per-key summary that holds one row per slice. Both windows stay small
    even when one key holds most of the rows.
    """
    sliced = df.withColumn("_slice", F.floor(F.col(t_us) / F.lit(slice_us)))
    within = Window.partitionBy(key, "_slice").orderBy(t_us, rid)
    sliced = sliced.withColumn("_lag_t", F.lag(t_us).over(within))
    summary = sliced.groupBy(key, "_slice").agg(F.max(F.col(t_us)).alias("_last_t"))
    across = Window.partitionBy(key).orderBy("_slice")
    summary = summary.select(key, "_slice", F.lag("_last_t").over(across).alias("_before_t"))
    joined = sliced.join(summary, [key, "_slice"], "left")
    return (joined.withColumn("_prev_t", F.coalesce(F.col("_lag_t"), F.col("_before_t")))
            .drop("_slice", "_lag_t", "_before_t"))
