"""De-identification: run numbers, batch names, sample pseudonyms and the mapping table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqintake.functions.cells import cell
from seqintake.functions.ids import batch_name, keyed_uuid, upload_time_text
from seqintake.operators.layout import PAIRED_BAM, SINGLE_BAM
from seqintake.operators.ranking import number_within


def number_runs(sheet_rows: DataFrame) -> DataFrame:
    """Each sheet's non-empty run labels numbered 1..n by first appearance.

    ``sheet_id, run_number, anon_run_number``. The first row of every label is
    found with a partial aggregate; numbering then sees one row per label.
    """
    rows = sheet_rows.select("sheet_id", "row_idx", cell("run_number").alias("run_number")) \
        .filter(F.col("run_number").isNotNull())
    firsts = rows.groupBy("sheet_id", "run_number").agg(F.min("row_idx").alias("_first"))
    numbered = number_within(firsts, ["sheet_id"], [], "_first", "anon_run_number", start=1)
    return numbered.select("sheet_id", "run_number", F.col("anon_run_number").cast("int"))


def attach_run_numbers(sheet_rows: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Every row with its de-identified run number (null when the run is empty)."""
    runs = runs if runs is not None else number_runs(sheet_rows)
    rows = sheet_rows.select("sheet_id", "row_idx", "sample_name", "run_number",
                             cell("run_number").alias("_run"))
    j = rows.join(runs.withColumnRenamed("run_number", "_run"), ["sheet_id", "_run"], "left")
    return j.select("sheet_id", "row_idx", "sample_name", "run_number", "anon_run_number")


def batch_ids(sheets: DataFrame, content: str = "sheet_id") -> DataFrame:
    """Each sheet's de-identified batch name from the SHA-256 of its bytes.

    ``content`` names a binary or string column holding the sheet's bytes.
    """
    data = F.col(content).cast("binary")
    return sheets.select("sheet_id", batch_name(F.sha2(data, 256)).alias("anon_batch"))


def pseudonyms(sheet_rows: DataFrame, secret: str | None = None) -> DataFrame:
    """One pseudonym per distinct non-empty ``(sheet_id, sample_name)``.

    Without a secret the pseudonym is a random version-4 UUID, which changes
    whenever it is recomputed, so callers must store the result once
    (:func:`seqintake.session.materialize`) before anything uses it. With a
    secret it is a keyed digest in UUID form, repeatable across runs.
    """
    keys = sheet_rows.select("sheet_id", cell("sample_name").alias("sample_name")) \
        .filter(F.col("sample_name").isNotNull()).distinct()
    anon = F.expr("uuid()") if secret is None else keyed_uuid(secret, F.col("sheet_id"), F.col("sample_name"))
    return keys.withColumn("anon_sample_name", anon)


def upload_timestamp(sheets: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Each sheet's upload time as ``YYYY-MM-DDTHH:MM:SS.mmmZ+HH:MM`` in ``time_zone``."""
    session_tz = sheets.sparkSession.conf.get("spark.sql.session.timeZone")
    return sheets.select("sheet_id", upload_time_text(F.col("received_at"), time_zone, session_tz).alias("uploaded_on"))


def name_read_files(rows: DataFrame) -> DataFrame:
    """The FASTQ names each BAM becomes: the text before the first ``.bam`` plus a suffix.

    ``rows`` are prepared rows (cells null when empty, with ``layout``).
    """
    bam = rows.filter(F.col("layout").isin(PAIRED_BAM, SINGLE_BAM) & F.col("bam").isNotNull())
    stem = F.substring_index(F.col("bam"), ".bam", 1)
    paired = F.col("layout") == PAIRED_BAM
    return bam.select(
        "sheet_id", "row_idx",
        F.when(paired, F.concat(stem, F.lit("_1.fastq.gz"))).alias("fastq1"),
        F.when(paired, F.concat(stem, F.lit("_2.fastq.gz"))).alias("fastq2"),
        F.when(~paired, F.concat(stem, F.lit(".fastq.gz"))).alias("fastq"),
    )


def mapping_table(rows: DataFrame, batches: DataFrame, runs: DataFrame, names: DataFrame) -> DataFrame:
    """Local batch, run and sample name beside their de-identified counterparts.

    ``rows`` are prepared rows of submitted sheets; ``batches``, ``runs`` and
    ``names`` come from :func:`batch_ids`, :func:`number_runs` and a stored
    :func:`pseudonyms` table.
    """
    j = rows.select("sheet_id", "batch", "run_number", "sample_name") \
        .join(batches, "sheet_id", "left") \
        .join(runs, ["sheet_id", "run_number"], "left") \
        .join(names, ["sheet_id", "sample_name"], "left")
    return j.select(
        "sheet_id",
        F.col("batch").alias("local_batch"),
        F.coalesce(F.col("run_number"), F.lit("")).alias("local_run_number"),
        F.col("sample_name").alias("local_sample_name"),
        "anon_batch",
        F.coalesce(F.col("anon_run_number").cast("string"), F.lit("")).alias("anon_run_number"),
        "anon_sample_name",
    )
