"""Spark session set-up and scratch space on the cluster's shared storage."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Default Spark settings for jobs, applied unless already set on the session. None of them affects results.
JOB_SETTINGS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each stream runs in a cloned session. Isolation would stop clones from sharing compiled code and Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    # Arrow batches are already limited by row count. Any smaller byte limit would be rechecked after every row.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    # Event tables are narrow and compress well, so even a small file holds enough rows for one task.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Materialises a DataFrame so that it is cheap to reuse. The provider is responsible for releasing the storage.
Materialiser = Callable[[DataFrame], DataFrame]


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session for the jobs. Leave ``master`` unset under ``spark-submit``."""
    defaults = {
        "spark.app.name": "eddyline",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        # One micro-batch of the larger jobs compiles more classes than the default codegen cache holds.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **JOB_SETTINGS,
    }
    builder = SparkSession.builder.config(map={**defaults, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shuffle_width(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, falling back to the default parallelism."""
    return int(
        spark.conf.get(SHUFFLE_PARTITIONS, None)
        or spark.sparkContext.defaultParallelism
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any ``settings`` not already set on the session, and unset them on exit."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. Only a session on one machine may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="eddyline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, location: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a new scratch table and read it back, to truncate lineage and survive executor loss."""
    spark = rows.sparkSession
    location = location or scratch_dir(spark, "table")
    with default_settings(spark, JOB_SETTINGS):
        rows.write.parquet(location, partitionBy=list(partition_by) or None)
    df = spark.read.schema(rows.schema).parquet(location)
    return df.select(*rows.columns) if partition_by else df
