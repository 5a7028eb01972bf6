"""File-writing jobs: cleaned FASTQ files and their digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqintake.session import run_dir
from seqintake.sinks.fastq import write_fastq as _write_fastq
from seqintake.tables import Tables


def write_fastq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One gzip FASTQ per sample and mate of the reads table, below the shared folder.

    Returns ``sheet_id, sample_name, mate, path, n_records, n_bytes``.
    """
    t = Tables(spark, tables_dir)
    files = _write_fastq(t.reads, run_dir(spark, "fastq"))
    return files.select("sheet_id", "sample_name", "mate", "path", "n_records", "n_bytes")
