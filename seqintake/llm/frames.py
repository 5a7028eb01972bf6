"""Reading corpus tables and cutting lineage in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqintake.session import shared_dir, shuffles_released


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpointed(frame: DataFrame) -> DataFrame:
    """``frame``, computed once and stored in the shared checkpoint folder.

    A lost executor then costs a read, not a recomputation, and Spark deletes
    the files once nothing refers to them. What the computation shuffled is
    deleted at once.
    """
    shared_dir(frame.sparkSession)
    with shuffles_released(frame.sparkSession):
        return frame.select("*").checkpoint()
