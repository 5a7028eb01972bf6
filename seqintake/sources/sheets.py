"""Reading headered CSV files (sample sheets, mapping files) as string cells.

Tasks read files as streams, so a file may be of any length and width and
affects no other. Every row's cells are matched to the header of its own file.
Nothing is inferred: every cell stays text.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqintake.functions.cells import CELL_COLUMNS, cell
from seqintake.sinks.files import resolve

MAPPING_COLUMNS = ["local_batch", "local_run_number", "local_sample_name", "batch", "run_number", "sample_name"]
LINES = "key string, row_idx long, header array<string>, cells array<string>"
BATCH_ROWS = 2000
HEADER = -1  # row number of the line that only carries the header


def _lines(stream: BinaryIO) -> Iterator[tuple[int, list[str], list[str]]]:
    """Row number, header and cells of each line, the header's own line first; blank lines don't count."""
    csv.field_size_limit(sys.maxsize)
    filled = (cells for cells in csv.reader(io.TextIOWrapper(stream, "utf-8-sig", "replace", newline=""))
              if len(cells) > 1 or cells and not cells[0].isspace())
    header = next(filled, None)
    if header is not None:
        yield HEADER, header, []
        yield from ((i, header, cells) for i, cells in enumerate(filled))


def _decoder(column: str, opened: Callable[[str | bytes], BinaryIO]):
    """Decodes the file behind each row's ``column``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("key", pa.string()), ("row_idx", pa.int64()), ("header", pa.list_(pa.string())), ("cells", pa.list_(pa.string()))])
        for batch in batches:
            for key, source in zip(batch["key"].to_pylist(), batch[column]):
                with opened(source.as_py()) as stream:
                    rows = []
                    for number, header, cells in _lines(stream):
                        rows.append({"key": key, "row_idx": number, "header": header, "cells": cells})
                        if len(rows) == BATCH_ROWS:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema)
    return run


def _open_uri(uri: str) -> BinaryIO:
    files, path = resolve(uri)
    return files.open_input_stream(path, compression=None)


def read_csv_cells(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Rows of headered CSV files: ``key, row_idx, header ARRAY<STRING>, cells ARRAY<STRING>``.

    ``files`` lists ``key`` (the identity reported) and ``uri``. ``row_idx``
    counts a file's rows from 0 and skips blank lines. A UTF-8 byte-order mark
    before the header is dropped. Lines may have any number of cells. Bytes
    that aren't UTF-8 become replacement characters; ``audit_sheets`` reports such files.
    """
    spread = files.select("key", "uri").repartition(max(1, spark.sparkContext.defaultParallelism), "uri")
    return spread.mapInArrow(_decoder("uri", _open_uri), LINES).filter(F.col("row_idx") > HEADER)


def sheets_from_contents(contents: DataFrame) -> DataFrame:
    """Lines of sheets held as bytes (``sheet_id, content``), as in :func:`read_csv_cells`.

    Each sheet also has a line numbered ``HEADER``, so those without rows aren't
    lost. Sheets that aren't UTF-8 give none.
    """
    readable = contents.filter(F.is_valid_utf8(F.col("content").cast("string")))
    return readable.select(F.col("sheet_id").alias("key"), "content").mapInArrow(_decoder("content", io.BytesIO), LINES)


def cell_of(column: str):
    """The cell under ``column`` in the row's own header (first occurrence), else null."""
    pos = F.array_position(F.col("header"), column)
    return F.when(pos > 0, F.get(F.col("cells"), (pos - 1).cast("int")))


def sheet_cells(lines: DataFrame) -> DataFrame:
    """Lines of sample sheets as rows of the 17 known cells: ``sheet_id, row_idx, <cells>``.

    A cell is null when empty, absent from the sheet's header, or a default
    null token; other text is kept byte for byte.
    """
    return lines.select(F.col("key").alias("sheet_id"), "row_idx", *[cell(cell_of(c)).alias(c) for c in CELL_COLUMNS])


def read_sheets(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The sample sheets that ``files`` (``sheet_id, uri``) lists, as :func:`sheet_cells` gives them."""
    return sheet_cells(read_csv_cells(spark, files.select(F.col("sheet_id").alias("key"), "uri")))


def read_mapping(spark: SparkSession, files: DataFrame, prefix: str = "anon_") -> DataFrame:
    """Mapping files in one wide shape: ``mapping_file, line_no, <six columns>, shape``.

    A file is *wide* when its header holds exactly the six known columns in
    any order, *narrow* when it holds only the pseudonym column; any other
    file is rejected as a whole and gives no rows. ``prefix`` names the
    de-identified columns (``anon_batch`` ...). Empty cells are null.
    """
    names = MAPPING_COLUMNS[:3] + [prefix + c for c in MAPPING_COLUMNS[3:]]
    out = ["local_batch", "local_run_number", "local_sample_name", "anon_batch", "anon_run_number",
           "anon_sample_name"]
    rows = read_csv_cells(spark, files.select(F.col("mapping_file").alias("key"), "uri"))
    wide = (F.size("header") == len(names)) & (F.size(F.array_distinct("header")) == len(names)) \
        & (F.size(F.array_except("header", F.array(*[F.lit(n) for n in names]))) == 0)
    narrow = (F.size("header") == 1) & (F.get(F.col("header"), 0) == names[-1])
    shaped = rows.withColumn("shape", F.when(wide, F.lit("wide")).when(narrow, F.lit("narrow"))) \
        .filter(F.col("shape").isNotNull())
    empty_to_null = [F.when(cell_of(n) != "", cell_of(n)).alias(o) for n, o in zip(names, out)]
    return shaped.select(F.col("key").alias("mapping_file"), (F.col("row_idx") + 1).alias("line_no"),
                         *empty_to_null, "shape")
