"""Access to the intake tables stored as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """Lazily opens ``<folder>/<name>.parquet`` tables.

    Each table is read once per ``Tables`` object, so a job that uses a table
    in several branches shares one scan definition and Catalyst can prune the
    columns each branch needs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return self._cache[name]
