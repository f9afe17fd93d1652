"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "leadledger",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect (UTC, ANSI, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system folder that every executor
    can reach; it is read from the session and never invented here.  Tests and
    local runs set it when they build their session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        # a single-machine session has no shared file system to name, so a
        # private temporary folder of this process serves as the checkpoint root
        root = tempfile.mkdtemp(prefix="leadledger-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one job."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Writes in here remove their shuffle files when they end.

    Spark otherwise keeps them until its driver happens to collect garbage, so a
    job of many stored steps would need disk for the shuffles of all steps.
    """
    with _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        yield


@contextmanager
def folders_written_at_once(spark: SparkSession, most: int = 200) -> Iterator[None]:
    """A task that writes up to ``most`` partition folders in here keeps a file open in each instead of sorting its rows."""
    with _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(most)):
        yield


def store(table: DataFrame, purpose: str) -> DataFrame:
    """``table`` written once under the shared checkpoint root and read back."""
    path = scratch_path(table.sparkSession, purpose)
    with shuffles_freed(table.sparkSession):
        table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under ``spark.checkpoint.dir``.

    Uses the folder the context already has, else the session setting; raises
    when neither names one, because a machine-local default would break on a
    cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    sc.setCheckpointDir(root)
    return root
