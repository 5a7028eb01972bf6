"""Sheet layout detection and the prepared per-row frame every rule reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqintake.functions.cells import normalise_cells

PAIRED_FASTQ, SINGLE_FASTQ, PAIRED_BAM, SINGLE_BAM = "paired_fastq", "single_fastq", "paired_bam", "single_bam"


def _has(c: str):
    return F.array_contains(F.col("header"), c)


def detect_layout(sheets: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """One row per sheet with a header: ``sheet_id, layout, platform, file_columns``.

    A ``bam`` column wins; the platform of the first row then picks paired
    (Illumina) or single (Nanopore) BAM. Otherwise ``fastq`` means single
    FASTQ and ``fastq1`` with ``fastq2`` paired FASTQ.
    """
    headed = sheets.filter(F.col("header").isNotNull()).select("sheet_id", "header")
    first = sheet_rows.groupBy("sheet_id").agg(
        F.min_by("instrument_platform", "row_idx").alias("_first_platform")
    )
    j = headed.join(first, "sheet_id", "left")
    fp = F.col("_first_platform")
    layout = (
        F.when(_has("bam"), F.when(fp == "Illumina", PAIRED_BAM).when(fp == "Nanopore", SINGLE_BAM))
        .when(_has("fastq"), SINGLE_FASTQ)
        .when(_has("fastq1") & _has("fastq2"), PAIRED_FASTQ)
    )
    j = j.withColumn("layout", layout)
    lay = F.col("layout")
    return j.select(
        "sheet_id",
        "layout",
        F.when(lay.isin(PAIRED_FASTQ, PAIRED_BAM), "Illumina")
        .when(lay.isin(SINGLE_FASTQ, SINGLE_BAM), "Nanopore")
        .alias("platform"),
        F.when(lay.isin(PAIRED_BAM, SINGLE_BAM), F.array(F.lit("bam")))
        .when(lay == SINGLE_FASTQ, F.array(F.lit("fastq")))
        .when(lay == PAIRED_FASTQ, F.array(F.lit("fastq1"), F.lit("fastq2")))
        .alias("file_columns"),
    )


def sheet_info(sheets: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Readable sheets (header not null) with their layout."""
    headed = sheets.filter(F.col("header").isNotNull()).select(
        "sheet_id", "base_dir", "organisation", "header", *(c for c in sheets.columns if c == "as_of")
    )
    return headed.join(detect_layout(sheets, sheet_rows), "sheet_id")


def prepared_rows(sheets: DataFrame, sheet_rows: DataFrame, info: DataFrame | None = None) -> DataFrame:
    """Rows of readable sheets with empty cells as null, plus sheet header and layout.

    The join to the per-sheet frame shuffles rows by ``sheet_id`` (or
    broadcasts the sheet side when it is small), which the per-sheet
    aggregates of the sheet rules then reuse.
    """
    info = info if info is not None else sheet_info(sheets, sheet_rows)
    return normalise_cells(sheet_rows.drop("other_cells")).join(info, "sheet_id")
