"""Persisted outputs: JSON documents, the append-only mapping store and the CSV ledger."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from seqintake.functions.cells import CELL_COLUMNS
from seqintake.sinks.files import exists

MAPPING_COLUMNS = ["local_batch", "local_run_number", "local_sample_name", "anon_batch", "anon_run_number",
                   "anon_sample_name"]


SHEET_FILE_ROWS = 1 << 16


def sheet_key() -> Column:
    """The folder name of a sheet's outputs: a digest of its path, so that local folder names never appear."""
    return F.substring(F.sha2("sheet_id", 256), 1, 32).alias("sheet_key")


def write_documents(docs: DataFrame, root: str) -> DataFrame:
    """Write each ``(sheet_id, document)`` as its own JSON text file below ``root``.

    Documents are grouped into one folder per sheet (named by a digest of the
    sheet path, so local folder names never appear) and written by Spark's
    text writer. A small file takes as long to create as a large one, so they are
    dealt to all cores whatever their size. Returns ``docs``.
    """
    keyed = docs.select(sheet_key(), "document")
    keyed.repartition(max(1, docs.sparkSession.sparkContext.defaultParallelism), "sheet_key").write.mode("errorifexists").partitionBy("sheet_key").text(root)
    return docs


def csv_line(values: Column) -> Column:
    """An array of cells as one CSV line; null cells are empty."""
    quoted = F.transform(values, lambda v: F.when(v.rlike('[",\\r\\n]'), F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"')))
                         .otherwise(F.coalesce(v, F.lit(""))))
    line = F.array_join(quoted, ",")
    return F.when(line == "", '""').otherwise(line)  # a blank line would not count as a row


def write_sheets(sheets: DataFrame, rows: DataFrame, root: str) -> None:
    """Write sheets as UTF-8 CSV files with their own headers, each in its own folder below ``root``.

    ``sheets`` has ``sheet_id, header`` and ``rows`` the known cells and
    ``other_cells``. A sheet of over ``SHEET_FILE_ROWS`` rows can get several
    files, of which only the first has the header; joined by name they are the
    sheet. ``root`` must not exist yet.
    """
    other = F.coalesce("other_cells", F.array().cast(rows.schema["other_cells"].dataType))
    known = F.create_map(*[part for c in CELL_COLUMNS for part in (F.lit(c), F.col(c))])
    named = lambda name: F.coalesce(known[name], F.get(F.filter(other, lambda o: o["column"] == name), F.lit(0))["value"])
    surplus = F.transform(F.filter(other, lambda o: o["column"].isNull()), lambda o: o["value"])
    lines = rows.join(sheets.select("sheet_id", "header"), "sheet_id") \
        .select("sheet_id", "row_idx", csv_line(F.concat(F.transform("header", named), surplus)).alias("line"))
    headers = sheets.select("sheet_id", F.lit(-1).cast("long").alias("row_idx"), csv_line(F.col("header")).alias("line"))
    part = F.floor(F.greatest("row_idx", F.lit(0)) / SHEET_FILE_ROWS)
    headers.unionByName(lines).select(sheet_key(), part.alias("part"), "row_idx", "line") \
        .repartitionByRange("sheet_key", "part").sortWithinPartitions("sheet_key", "row_idx") \
        .select("sheet_key", "line").write.mode("errorifexists").partitionBy("sheet_key").text(root)


def _under(path: str, root: str | None) -> bool:
    if not root:
        return False
    a, b = path.rstrip("/") + "/", root.rstrip("/") + "/"
    return a.startswith(b)


def append_mapping(rows: DataFrame, store: str, publish_root: str | None = None) -> DataFrame:
    """Append mapping rows to the store without losing or repeating any row.

    Rows already stored (all six columns equal, null equal to null) are
    skipped with a null-safe anti join, so appending the same rows again adds
    nothing. The store is partitioned by ``anon_batch`` and must not lie under
    the publish root, because it links pseudonyms to local names.
    """
    if _under(store, publish_root):
        raise ValueError("the mapping store must not lie under the publish root")
    spark = rows.sparkSession
    new = rows.select(*MAPPING_COLUMNS).distinct()
    existing = read_mapping_store(spark, store)
    if existing is not None:
        cond = [new[c].eqNullSafe(existing[c]) for c in MAPPING_COLUMNS]
        new = new.join(existing, cond, "left_anti")
    new.write.mode("append").partitionBy("anon_batch").parquet(store)
    return read_mapping_store(spark, store)


def read_mapping_store(spark: SparkSession, store: str) -> DataFrame | None:
    if not exists(store):
        return None
    text = StructType([StructField(c, StringType()) for c in MAPPING_COLUMNS])  # a batch named 007 stays so
    return spark.read.schema(text).parquet(store).select(*MAPPING_COLUMNS)


def commit_part(rows: DataFrame, store: str) -> None:
    """Add ``rows`` to the Parquet table in the folder ``store``, all at once or not at all.

    They are written aside and then renamed, so readers never see a part of them.
    """
    spark = rows.sparkSession
    part = uuid.uuid4().hex
    rows.write.parquet(f"{store}/_unfinished-{part}")
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(store).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.rename(path(f"{store}/_unfinished-{part}"), path(f"{store}/part={part}")):
        raise OSError(f"could not commit rows to {store}")


def committed(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """All rows that :func:`commit_part` added to ``store``; none if there is no store yet."""
    if not exists(store):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(store).drop("part")


def write_ledger(ledger: DataFrame, target: str) -> None:
    """Write the download ledger as CSV files with a header, values unchanged; fail if ``target`` exists."""
    ledger.write.mode("errorifexists").options(
        header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(target)


def read_ledger(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    """Read a written ledger back with every value as text."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return spark.read.option("header", True).schema(schema).csv(target)
