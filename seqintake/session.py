"""Session helpers: the shared working folder and stored intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

EARLY_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their persisted intermediate tables and output files below it,
    so executors on every host see them. Only a local-mode session without the
    setting gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="seqintake-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within it, the shuffle files of a query are deleted as soon as the query ends.

    By default they stay until the driver happens to collect its garbage, so a
    job of many steps fills the disks with what no step reads any more. The
    setting counts when a DataFrame is made as well as when it runs.
    """
    before = spark.conf.get(EARLY_CLEANUP, "false")
    spark.conf.set(EARLY_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(EARLY_CLEANUP, before)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table below the shared folder and read it back.

    Used where one intermediate result feeds many branches of a plan: the
    branches then scan a table instead of re-expanding the whole lineage, and
    a lost executor costs a re-read rather than a recomputation. The table is
    deleted when the session's process ends.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    with shuffles_released(spark):
        df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.parquet(path)
