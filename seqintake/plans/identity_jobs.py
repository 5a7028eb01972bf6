"""De-identification, lookup and results jobs over a folder of intake tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqintake.operators import identity as I
from seqintake.operators import results as R
from seqintake.operators import validation as V
from seqintake.operators.layout import prepared_rows
from seqintake.plans.validation_jobs import AS_OF, inputs
from seqintake.session import materialize
from seqintake.sources import inventory, lookups
from seqintake.tables import Tables


def number_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sheet's run labels numbered 1..n by first appearance."""
    return I.number_runs(Tables(spark, tables_dir).sheet_rows)


def attach_run_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's de-identified run number."""
    return I.attach_run_numbers(Tables(spark, tables_dir).sheet_rows)


def batch_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sheet's batch name from the SHA-256 of its bytes.

    The sheet files themselves are not stored with the tables, so the bytes
    hashed here are the UTF-8 bytes of the sheet's path.
    """
    return I.batch_ids(Tables(spark, tables_dir).sheets, content="sheet_id")


def pseudonymise_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A random pseudonym per sample, written once so every later step reads the same value."""
    t = Tables(spark, tables_dir)
    return materialize(I.pseudonyms(t.sheet_rows), "pseudonyms")


def upload_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sheet's upload time in milliseconds with a literal Z before the offset."""
    return I.upload_timestamp(Tables(spark, tables_dir).sheets, "UTC")


def name_read_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The FASTQ names each BAM becomes."""
    t = Tables(spark, tables_dir)
    return I.name_read_files(prepared_rows(t.sheets, t.sheet_rows))


def mapping_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local and de-identified batch, run and sample names of every submitted sample."""
    t = Tables(spark, tables_dir)
    rows = V.completed_rows(inputs(t), AS_OF)
    names = materialize(I.pseudonyms(rows), "pseudonyms")
    return I.mapping_table(rows, I.batch_ids(t.sheets), I.number_runs(t.sheet_rows), names)


def read_allowed_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set of permitted tags per organisation."""
    return lookups.read_allowed_tags(Tables(spark, tables_dir).permitted_tags)


def read_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country codes joined to subdivision names."""
    t = Tables(spark, tables_dir)
    return lookups.read_geography(t.countries, t.subdivisions)


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existence and size of every read file a sheet row names."""
    t = Tables(spark, tables_dir)
    return inventory.file_inventory(t.sheets, t.sheet_rows, t.files)


def classify_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each service reply as a sample status."""
    return R.classify_status(Tables(spark, tables_dir).status_responses).select("response_id", "status")


def attach_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mapping row with its sample's latest status."""
    t = Tables(spark, tables_dir)
    return R.attach_status(t.mappings, t.status_responses).select(
        "mapping_file", "line_no", "anon_sample_name", "status")


def plan_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outputs still to fetch for samples whose status allows it."""
    t = Tables(spark, tables_dir)
    return R.plan_downloads(t.mappings, t.status_responses, t.transfer_log)


def name_result_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result-file names per mapping row and output type."""
    return R.name_result_files(Tables(spark, tables_dir).mappings)


def download_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mapping row, the status and one downloaded flag per output type."""
    t = Tables(spark, tables_dir)
    return R.download_ledger(t.mappings, t.status_responses, t.transfer_log, t.files)


def relabel_fasta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned consensus genomes with local name and pseudonym in the first header."""
    t = Tables(spark, tables_dir)
    return R.relabel_fasta(t.genomes, t.mappings)
