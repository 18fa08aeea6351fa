"""Session helpers: where a job may keep intermediate state."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Taken from the session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
    On a ``local`` master with no setting, a fresh local folder is used and registered;
    on a cluster a missing setting is an error, because state must survive the loss of
    any one machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="quire-checkpoints-")
        sc.setCheckpointDir(folder)
        return (sc.getCheckpointDir() or folder).rstrip("/")
    raise RuntimeError(
        "set spark.checkpoint.dir to a shared folder; quire keeps job state there"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root (not created yet)."""
    return f"{checkpoint_root(spark)}/quire-{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str):
    """Queries started inside run with this setting."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def finished_attempts(spark: SparkSession, pattern: str) -> list[str]:
    """Completely written folders that match ``pattern`` (a Hadoop glob), in order."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    fs = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(status.getPath().getParent()) for status in fs.globStatus(marks) or [])


def finished_step(spark: SparkSession, path: str) -> str | None:
    """The folder of a step that was completely written under ``path``, if there is one.

    Each attempt at a step has a folder of its own, so what a stopped run left half-written
    is never read and never in the way.
    """
    found = finished_attempts(spark, f"{path}/*")
    return found[0] if found else None


def write_step(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new attempt at the step ``path``; returns the attempt's folder."""
    attempt = f"{path}/{uuid.uuid4().hex[:12]}"
    df.write.parquet(attempt, partitionBy=partition_by)
    return attempt
