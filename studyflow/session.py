"""Session settings and the shared storage folder used for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# splitting, and last-wins handling of repeated keys in parsed JSON.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "studyflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def storage_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the cluster's checkpoint directory.

    On a cluster ``spark.checkpoint.dir`` names a folder every executor can reach.
    Only a local-mode session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="studyflow-")
        sc.setCheckpointDir(root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared storage root for one run of a job."""
    return f"{storage_root(spark)}/studyflow/{name}-{uuid.uuid4().hex[:12]}"


def query(fn):
    """Mark a function of (spark, data_dir, ...) as a query: it runs with the session settings applied."""
    import functools

    @functools.wraps(fn)
    def run(spark: SparkSession, data_dir: str, *args, **kwargs):
        apply_settings(spark)
        return fn(spark, data_dir, *args, **kwargs)

    return run


def materialize(df, name: str = "stage"):
    """Write ``df`` as Parquet under the shared storage folder and read it back.

    This cuts the lineage like a reliable checkpoint, keeps the data columnar
    and compressed, and survives the loss of any executor.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def parallelism(spark: SparkSession) -> int:
    """Partitions to spread a small input over for CPU-heavy row-local work: one per core."""
    return spark.sparkContext.defaultParallelism


def spread(df):
    """Spread rows over all cores when a scan yields fewer partitions than there are cores.

    Large inputs span many files and are left as they are; a small table in
    one file would otherwise be parsed by a single task.
    """
    spark = df.sparkSession
    if df.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        return df.repartition(parallelism(spark))
    return df
