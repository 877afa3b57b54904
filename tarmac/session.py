"""Session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock timestamps, adaptive execution
# (partition coalescing and skew-join splitting at run time) and small batches of rows for Python. A task
# holds a batch several times, in the JVM and in Python, and long texts make Spark's usual ones large.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


# The JVM never compiles methods above 8000 bytes, and the code that Spark generates to read a table as wide as the fact
# is one of these. With this limit Spark reads such tables by smaller methods, at a quarter of the CPU time.
WIDE_TABLE_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def configure(spark: SparkSession, wide_tables: bool = False) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in (SESSION_SETTINGS | (WIDE_TABLE_SETTINGS if wide_tables else {})).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def python_batches(spark: SparkSession, size: int) -> Iterator[None]:
    """Jobs run inside get their rows for Python in batches of about ``size`` bytes."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tarmac") -> SparkSession:
    """A local session for development and tests (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_SETTINGS.items():
        if key.startswith("spark."):
            builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints, from ``spark.checkpoint.dir``.

    On a cluster this setting must name a shared file system. Only a local
    session without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running storage jobs")
    root = tempfile.mkdtemp(prefix="tarmac-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the storage root for one job run."""
    return f"{storage_root(spark)}/tarmac/{name}-{uuid.uuid4().hex[:12]}"
