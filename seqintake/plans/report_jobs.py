"""Reports over the whole intake: progress, delivery, coverage, mutations, and replays under other settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqintake.operators import delivery as D
from seqintake.operators import genomics as G
from seqintake.operators import identity as I
from seqintake.operators import reads as RD
from seqintake.operators import validation as V
from seqintake.plans.submission_jobs import Cleaning, clean
from seqintake.plans.validation_jobs import AS_OF, inputs
from seqintake.session import materialize, run_dir
from seqintake.streaming.status_history import status_changes
from seqintake.tables import Tables


def month_of(time: Column) -> Column:
    """The first day of a timestamp's calendar month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int")), "month")


def _cleaned(t: Tables, as_of: str) -> Cleaning:
    rows = materialize(V.completed_rows(inputs(t), as_of), "valid-rows")
    return clean(rows, t.reads, t.alignments, t.genomes)


def _due(cleaning: Cleaning) -> DataFrame:
    """The cleaned files that must be delivered: those of sheets in which no sample failed."""
    good = cleaning.outcome.filter("NOT sheet_failed").select("sheet_id").distinct()
    return D.expected_files(cleaning.rows.join(good, "sheet_id", "left_semi"))


def delivery_report(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Whether each cleaned file due for publishing was delivered, and in which pass."""
    t = Tables(spark, tables_dir)
    return D.delivery_passes(_due(_cleaned(t, as_of)), t.transfer_log)


def intake_report(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """How far the sheets and samples of each organisation and month got: received, valid, cleaned, delivered."""
    t = Tables(spark, tables_dir)
    cleaning = _cleaned(t, as_of)
    delivered = D.delivery_passes(_due(cleaning), t.transfer_log).groupBy("sheet_id", "sample_name").agg(F.bool_and("delivered").alias("all")) \
        .groupBy("sheet_id").agg(F.count_if("all").alias("samples_delivered"))
    cleaned = cleaning.outcome.groupBy("sheet_id").agg(
        F.lit(1).alias("sheets_valid"), F.when(F.bool_or("sheet_failed"), 0).otherwise(1).alias("sheets_cleaned"),
        F.sum("reads_in").alias("reads_in"), F.sum("reads_kept").alias("reads_kept"))
    samples = t.sheet_rows.groupBy("sheet_id").agg(F.count("*").alias("samples"))
    per_sheet = t.sheets.select("sheet_id", "organisation", month_of(F.col("received_at")).alias("month"), F.lit(1).alias("sheets")) \
        .join(samples, "sheet_id", "left").join(cleaned, "sheet_id", "left").join(delivered, "sheet_id", "left") \
        .withColumn("samples_cleaned", F.col("samples") * F.col("sheets_cleaned"))
    counts = ["sheets", "sheets_valid", "sheets_cleaned", "samples", "samples_cleaned", "samples_delivered", "reads_in", "reads_kept"]
    return per_sheet.groupBy("organisation", "month").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts])


def replay_intake(spark: SparkSession, tables_dir: str, time_zone: str = "Europe/London", root: str | None = None) -> DataFrame:
    """Run the intake again with each sheet's arrival day as the latest date and all genomes as the target.

    Days and upload times are those of ``time_zone``. Cleaned files go below
    ``root``, by default a new folder.
    """
    t = Tables(spark, tables_dir)
    uploads = I.upload_timestamp(t.sheets, time_zone)
    dated = t.sheets.join(uploads, "sheet_id").withColumn("as_of", F.to_date(F.substring("uploaded_on", 1, 10)))
    inp = inputs(t)
    inp.sheets = dated
    rows = materialize(V.completed_rows(inp, None), "valid-rows")
    cleaning = clean(rows, t.reads, t.alignments, t.genomes, RD.target_table(t.genomes, None))
    cleaning.write(materialize(I.pseudonyms(rows), "pseudonyms"), f"{root or run_dir(spark, 'replay')}/cleaned")
    per_sheet = cleaning.outcome.groupBy("sheet_id").agg(
        F.when(F.bool_or("sheet_failed"), "failed").otherwise("completed").alias("outcome"),
        F.sum("reads_in").alias("reads_in"), F.sum("reads_kept").alias("reads_kept"))
    return dated.select("sheet_id", "as_of", "uploaded_on").join(per_sheet, "sheet_id", "left").select(
        "sheet_id", "as_of", "uploaded_on", F.coalesce("outcome", F.lit("invalid")).alias("outcome"), "reads_in", "reads_kept")


def coverage_report(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """How much of the target each sample's kept reads cover, how deeply, and where the longest gap is."""
    t = Tables(spark, tables_dir)
    cleaning = _cleaned(t, as_of)
    kept = cleaning.offered.join(cleaning.templates.filter("kept").select("sheet_id", "sample_name", "read_idx"),
                                 ["sheet_id", "sample_name", "read_idx"], "left_semi")
    return G.target_coverage(cleaning.outcome, kept, G.single_target(t.genomes))


def mutation_trends(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """How common each mutation is, by month, among the returned genomes of released samples.

    Genomes of another length than the target's can't be compared; they are
    listed in ``<root>/other_lengths``, by default in a new folder.
    """
    t = Tables(spark, tables_dir)
    target = G.single_target(t.genomes)
    released = status_changes(spark, tables_dir).filter("status = 'Released'").groupBy("anon_sample_name").agg(month_of(F.min("changed_at")).alias("month"))
    sample = F.lower(F.regexp_extract("path", r"^portal/([^/]+)/\1\.fasta\.gz$", 1))
    genomes = t.genomes.filter("record_idx = 0 AND path LIKE 'portal/%'").withColumn("anon_sample_name", sample).join(released, "anon_sample_name")
    alike = F.length("seq") == len(target)
    genomes.filter(~alike).select("path", "month", F.length("seq").alias("length")).write.parquet(f"{root or run_dir(spark, 'mutations')}/other_lengths")
    return G.mutation_trends(genomes.filter(alike), target)
