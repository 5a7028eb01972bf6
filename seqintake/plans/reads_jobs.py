"""Read cleaning jobs: BAM conversion, target filtering, renumbering and per-sample outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqintake.operators import reads as RD
from seqintake.operators.layout import PAIRED_BAM, SINGLE_BAM, prepared_rows
from seqintake.plans.submission_jobs import prepare
from seqintake.session import run_dir
from seqintake.sinks import stores
from seqintake.tables import Tables


def alignments_to_paired_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired BAM records of paired-BAM sheets as mate-1 and mate-2 reads."""
    t = Tables(spark, tables_dir)
    recs = RD.bam_alignments(prepared_rows(t.sheets, t.sheet_rows), t.alignments, PAIRED_BAM)
    reads, _ = RD.alignments_to_paired_reads(recs)
    return reads.select("path", "qname", "mate", "name", "seq", "qual")


def unmated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per BAM path, the records dropped because their template lacks a mate."""
    t = Tables(spark, tables_dir)
    recs = RD.bam_alignments(prepared_rows(t.sheets, t.sheet_rows), t.alignments, PAIRED_BAM)
    return RD.alignments_to_paired_reads(recs)[1]


def alignments_to_single_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-end BAM records of single-BAM sheets as reads in original orientation."""
    t = Tables(spark, tables_dir)
    recs = RD.bam_alignments(prepared_rows(t.sheets, t.sheet_rows), t.alignments, SINGLE_BAM)
    return RD.alignments_to_single_reads(recs)


def collate_mates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each template's mate records brought together by name."""
    return RD.collate_mates(Tables(spark, tables_dir).alignments)


def keep_target_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long single reads scored against the target genome on both strands."""
    t = Tables(spark, tables_dir)
    return RD.keep_target_reads(t.reads, t.genomes)


def keep_target_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short read pairs scored against the target; both mates kept when either matches."""
    t = Tables(spark, tables_dir)
    return RD.keep_target_pairs(t.reads, t.genomes)


def renumber_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept reads renamed 1..n per sample, mates sharing a name."""
    t = Tables(spark, tables_dir)
    return RD.renumber_reads(t.reads, RD.kept_templates(t.reads, t.genomes))


def clean_sample_reads(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Per sample of every valid sheet: templates offered, templates kept and the outcome.

    The cleaned files go below ``root``, by default a new folder, and so does a
    failure document for each sheet in which a sample kept no reads.
    """
    root = root or run_dir(spark, "cleaning")
    p = prepare(spark, tables_dir, root)
    stores.write_documents(RD.cleaning_failure_documents(p.rows, p.outcome, p.files), f"{root}/failures")
    return p.outcome


def cleaning_report(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Samples left without target reads fail, and with them their whole sheet, which gets a failure document."""
    return clean_sample_reads(spark, tables_dir, root).select(
        "sheet_id", "sample_name", F.col("reads_kept").alias("kept"), (F.col("status") == "failed").alias("failed"), "sheet_failed")
