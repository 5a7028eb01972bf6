"""File inventory: existence and size of every read file a sheet row names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqintake.functions.cells import FILE_COLUMNS


def file_inventory(sheets: DataFrame, sheet_rows: DataFrame, files: DataFrame) -> DataFrame:
    """One row per sheet row and non-null file cell: ``sheet_id, row_idx, column,
    path, exists, length``; the path is the sheet folder plus the cell as typed."""
    cells = sheet_rows.select(
        "sheet_id", "row_idx",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("cell")) for c in FILE_COLUMNS]))
        .alias("f"),
    ).filter(F.col("f.cell").isNotNull())
    with_dir = cells.join(sheets.select("sheet_id", "base_dir"), "sheet_id")
    named = with_dir.select("sheet_id", "row_idx", F.col("f.column").alias("column"),
                            F.concat(F.col("base_dir"), F.lit("/"), F.col("f.cell")).alias("path"))
    stored = files.select("path", "length").join(named.select("path").distinct(), "path", "left_semi")
    j = named.join(stored, "path", "left")
    return j.select("sheet_id", "row_idx", "column", "path", F.col("length").isNotNull().alias("exists"), "length")


def _stat(batches):
    import pandas as pd

    from seqintake.sinks.files import resolve

    for pdf in batches:
        exists, length = [], []
        for uri in pdf["uri"]:
            fs, path = resolve(uri)
            info = fs.get_file_info(path)
            is_file = info.type.name == "File"
            exists.append(is_file)
            length.append(info.size if is_file else None)
        yield pd.DataFrame({"path": pdf["path"], "exists": exists, "length": pd.array(length, dtype="Int64")})


def stat_files(paths: DataFrame) -> DataFrame:
    """Existence and size of stored files: ``path, exists, length``.

    ``paths`` lists ``path`` (the name reported) and ``uri`` (where to look).
    Files are looked up by tasks, spread by path; unlike a binary file scan
    this sees empty files and names starting with ``_`` or ``.``, and a
    missing file is a row with ``exists = false`` rather than an error.
    """
    n = max(1, paths.sparkSession.sparkContext.defaultParallelism)
    return paths.select("path", "uri").distinct().repartition(n, "path") \
        .mapInPandas(_stat, "path string, exists boolean, length long")
