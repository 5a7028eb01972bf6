"""Submission jobs: clean, de-identify, document, publish and commit valid sheets.

``submit`` is the whole flow over one store, which may be run again and again:

1. leave out sheets that earlier runs submitted, validate the rest;
2. clean each sample's reads against the target genome and leave out sheets
   with a sample that keeps none;
3. store a random pseudonym per sample before any file is written, reusing
   those of a run that was stopped;
4. write the cleaned reads as gzip FASTQ files named by pseudonym, append the
   mapping (outside the publish root) and build one document per sheet;
5. publish the files under ``publish/<batch>/`` in at most three passes, then
   write each complete batch's metadata and its empty completion marker;
6. record the submitted samples, which ends the run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqintake.functions.kmers import KmerTable
from seqintake.operators import delivery as D
from seqintake.operators import identity as I
from seqintake.operators import issued as IS
from seqintake.operators import reads as RD
from seqintake.operators import submission as S
from seqintake.operators import validation as V
from seqintake.operators.layout import prepared_rows
from seqintake.plans.validation_jobs import AS_OF, inputs
from seqintake.session import materialize, run_dir
from seqintake.sinks import stores
from seqintake.sinks.fastq import write_fastq
from seqintake.sinks.files import join
from seqintake.sources import sheets as SH
from seqintake.tables import Tables

NAMES = "sheet_id string, sample_name string, anon_sample_name string"
SUBMITTED = "sheet_id string, sample_name string, run int, anon_batch string, anon_run_number int, anon_sample_name string"
FAILURES = "sheet_id string, sample_name string, file_type string, run int"


# ---------------------------------------------------------------- cleaning

@dataclass
class Cleaning:
    """What cleaning the samples of ``rows`` came to, before any file is written."""

    rows: DataFrame
    offered: DataFrame
    templates: DataFrame
    outcome: DataFrame

    def write(self, names: DataFrame, folder: str, rows: DataFrame | None = None) -> DataFrame:
        """Write the kept reads of ``rows``, by default all, as files named by pseudonym; returns the files."""
        rows = self.rows if rows is None else rows
        named = RD.template_names(self.templates).join(names, ["sheet_id", "sample_name"])  # small rows, unlike the reads
        cleaned = self.offered.join(named, ["sheet_id", "sample_name", "read_idx"]).withColumn("name", F.col("new_name"))
        mate = F.when(F.col("file_type") == "reads_1", 1).when(F.col("file_type") == "reads_2", 2).otherwise(0)
        expected = D.expected_files(rows).withColumn("mate", mate).join(names, ["sheet_id", "sample_name"]) \
            .withColumn("file_name", S.cleaned_file_name())
        return write_fastq(cleaned, folder, S.cleaned_file_name(), expected=expected)


def clean(rows: DataFrame, reads: DataFrame, alignments: DataFrame, genomes: DataFrame, table: KmerTable | None = None) -> Cleaning:
    """Score the reads of prepared ``rows`` of valid sheets, once, against the target genome or the one behind ``table``."""
    offered = RD.sample_reads(rows, reads, alignments)
    templates = materialize(RD.kept_templates(offered, genomes, table), "templates")
    return Cleaning(rows, offered, templates, materialize(RD.sample_outcomes(rows, templates), "cleaning"))


# ---------------------------------------------------------------- successive runs over one store

def submit(inp: V.Inputs, reads: DataFrame, alignments: DataFrame, genomes: DataFrame, batches: DataFrame, root: str, run: int,
           as_of: str = AS_OF) -> DataFrame:
    """Submit the sheets of ``inp`` that no earlier run over the store in ``root`` has submitted.

    ``batches`` has each sheet's ``anon_batch``; sheets may share one. Returns the new samples, as
    :func:`submitted_samples` lists them from then on. A run that was stopped
    can be repeated: it keeps the pseudonyms and delivered files it finds.
    Files that can't be delivered in three passes leave their batch without a
    marker and are listed by :func:`delivery_failures`.
    """
    spark = inp.sheets.sparkSession
    earlier = submitted_samples(spark, root).select("sheet_id").distinct()
    new = V.Inputs(inp.sheets.join(earlier, "sheet_id", "left_anti"), inp.sheet_rows.join(earlier, "sheet_id", "left_anti"), inp.files,
                   inp.countries, inp.subdivisions, inp.permitted_tags, inp.stored_sheets)
    valid = materialize(V.completed_rows(new, as_of), "valid-rows")
    if valid.isEmpty():
        return spark.createDataFrame([], SUBMITTED)
    cleaning = clean(valid, reads, alignments, genomes)
    rows = valid.join(cleaning.outcome.filter("NOT sheet_failed").select("sheet_id").distinct(), "sheet_id", "left_semi")
    if rows.isEmpty():
        return spark.createDataFrame([], SUBMITTED)

    names = stored_names(rows, f"{root}/names")
    files = cleaning.write(names, join(run_dir(spark, "cleaned"), "files"), rows)
    runs = I.number_runs(rows)
    samples = materialize(
        rows.select("sheet_id", "sample_name", "run_number").join(batches, "sheet_id").join(runs, ["sheet_id", "run_number"], "left")
        .join(names, ["sheet_id", "sample_name"])
        .select("sheet_id", "sample_name", F.lit(run).alias("run"), "anon_batch", "anon_run_number", "anon_sample_name"), "submitted")
    publish_root = f"{root}/publish"
    stores.append_mapping(I.mapping_table(rows, batches, runs, names), f"{root}/mapping", publish_root)
    records = S.sample_records(rows, names, runs, files)
    documents = materialize(S.build_submission(rows, batches, I.upload_timestamp(inp.sheets), runs, records), "documents")

    report = materialize(D.publish_files(publishable(files, batches), publish_root), "delivery")
    failures = report.filter("NOT ok").select("sheet_id", "sample_name", "file_type", F.lit(run).alias("run"))
    if not failures.isEmpty():
        stores.commit_part(failures, f"{root}/failures")
    held_back = failures.join(batches, "sheet_id").select(F.col("anon_batch").alias("file_name")).distinct()
    part = F.substring(F.sha2("sheet_id", 256), 1, 16)
    D.write_markers(documents.join(held_back, "file_name", "left_anti").select(F.col("file_name").alias("anon_batch"), part.alias("part"), "document"),
                    publish_root)
    stores.commit_part(samples, f"{root}/submitted")
    return samples


def stored_names(rows: DataFrame, store: str) -> DataFrame:
    """The stored pseudonym of every sample of ``rows``; samples without one get a random one, stored first."""
    spark = rows.sparkSession
    samples = rows.select("sheet_id", "sample_name").distinct()
    missing = samples.join(stores.committed(spark, store, NAMES), ["sheet_id", "sample_name"], "left_anti")
    if not missing.isEmpty():
        stores.commit_part(I.pseudonyms(missing), store)
    return stores.committed(spark, store, NAMES).join(samples, ["sheet_id", "sample_name"], "left_semi")


def publishable(files: DataFrame, batches: DataFrame) -> DataFrame:
    """Cleaned files with the place they are published at, under their batch."""
    kind = F.when(F.col("mate") == 1, "reads_1").when(F.col("mate") == 2, "reads_2").otherwise("reads")
    return files.join(batches, "sheet_id").select(
        "sheet_id", "sample_name", kind.alias("file_type"), F.col("path").alias("source"),
        F.concat(F.col("anon_batch"), F.lit("/"), F.element_at(F.split("path", "/"), -1)).alias("target"))


def submitted_samples(spark: SparkSession, root: str) -> DataFrame:
    """All samples submitted by the runs over the store in ``root``."""
    return stores.committed(spark, f"{root}/submitted", SUBMITTED)


def delivery_failures(spark: SparkSession, root: str) -> DataFrame:
    """Files that a run over the store in ``root`` could not deliver."""
    return stores.committed(spark, f"{root}/failures", FAILURES)


def arrived_sheets(sheets: DataFrame, contents: DataFrame, t: Tables) -> V.Inputs:
    """What validation needs of ``sheets`` whose files are held as bytes in ``contents`` (``sheet_id, content``)."""
    own = contents.join(sheets.select("sheet_id"), "sheet_id", "left_semi")
    lines = materialize(SH.sheets_from_contents(own), "sheet-lines")
    headers = lines.filter(F.col("row_idx") == SH.HEADER).select(F.col("key").alias("sheet_id"), "header")
    described = sheets.drop("header", "header_bytes").join(headers, "sheet_id", "left") \
        .join(own.withColumnRenamed("content", "header_bytes"), "sheet_id", "left")
    rows = SH.sheet_cells(lines.filter(F.col("row_idx") > SH.HEADER)).withColumn("other_cells", F.lit(None).cast("string"))
    return V.Inputs(described, rows, t.files, t.countries, t.subdivisions, t.permitted_tags, own.select("sheet_id"))


def submit_arrivals(spark: SparkSession, tables_dir: str, root: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Take in sheet files in two successive runs over one store, by default a new one.

    The first run takes the sheets received before 2025, the second all of
    them, of which it submits only what is new. Returns every submitted sample with its run.
    """
    t = Tables(spark, tables_dir)
    root = root or run_dir(spark, "arrivals")
    batches = I.batch_ids(t.sheet_files, "content")
    early = F.col("received_at") < F.lit("2025-01-01 00:00:00 UTC").cast("timestamp")
    for run, sheets in ((1, t.sheets.filter(early)), (2, t.sheets)):
        earlier = submitted_samples(spark, root).select("sheet_id").distinct()
        arrived = arrived_sheets(sheets.join(earlier, "sheet_id", "left_anti"), t.sheet_files, t)
        submit(arrived, t.reads, t.alignments, t.genomes, batches, root, run, as_of)
    return submitted_samples(spark, root)


def submit_batches(spark: SparkSession, tables_dir: str, root: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Submit every valid, cleaned sheet in one run over a store, by default a new one.

    Returns one row per sample: ``sheet_id, sample_name, anon_batch,
    anon_run_number, anon_sample_name``. With the same ``root`` again, nothing
    is submitted twice and pseudonyms stay.
    """
    t = Tables(spark, tables_dir)
    root = root or run_dir(spark, "submission")
    submit(inputs(t), t.reads, t.alignments, t.genomes, I.batch_ids(t.sheets), root, 1, as_of)
    return submitted_samples(spark, root).drop("run")


# ---------------------------------------------------------------- outcome documents

def decontaminate_sheets(spark: SparkSession, tables_dir: str, root: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Validate and clean every sheet and write its outcome document.

    ``outcome`` is ``invalid`` (the document lists validation errors), ``failed``
    (samples without reads left) or ``completed`` (the whole submission).
    ``samples`` names the samples concerned. Cleaned files, documents and
    progress events go below ``root``, by default a new folder.
    """
    t = Tables(spark, tables_dir)
    root = root or run_dir(spark, "decontaminated")
    validated = materialize(V.validate_sheets(inputs(t), as_of), "validated")
    rows = materialize(V.completed_rows(inputs(t), as_of, validated), "valid-rows")
    cleaning = clean(rows, t.reads, t.alignments, t.genomes)
    names = materialize(I.pseudonyms(rows), "pseudonyms")
    files = cleaning.write(names, f"{root}/cleaned")
    S.cleaning_events(rows, names, files).write.parquet(f"{root}/events")

    invalid = V.validation_documents(V.validation_report(validated.filter("status = 'failure'"))).select(
        "sheet_id", F.lit("invalid").alias("outcome"), F.lit(None).cast("array<string>").alias("samples"), "document")
    listed = F.transform(F.array_sort(F.collect_list(F.struct("row_idx", "sample_name"))), lambda s: s["sample_name"]).alias("samples")
    judged = rows.select("sheet_id", "sample_name", "row_idx").join(cleaning.outcome, ["sheet_id", "sample_name"])
    failed = judged.filter("status = 'failed'").groupBy("sheet_id").agg(listed) \
        .join(RD.cleaning_failure_documents(rows, cleaning.outcome, files), "sheet_id") \
        .select("sheet_id", F.lit("failed").alias("outcome"), "samples", "document")
    whole = judged.filter("NOT sheet_failed").groupBy("sheet_id").agg(listed)
    good = rows.join(whole.select("sheet_id"), "sheet_id", "left_semi")
    runs = I.number_runs(good)
    submissions = S.build_submission(good, I.batch_ids(t.sheets), I.upload_timestamp(t.sheets), runs, S.sample_records(good, names, runs, files))
    completed = whole.join(submissions, "sheet_id").select(
        "sheet_id", F.lit("completed").alias("outcome"), "samples", F.concat(F.lit('{"submission":'), "document", F.lit("}")).alias("document"))
    outcomes = materialize(invalid.unionByName(failed).unionByName(completed), "outcomes")
    stores.write_documents(outcomes.select("sheet_id", "document"), f"{root}/documents")
    return outcomes


# ---------------------------------------------------------------- single steps

@dataclass
class Prepared:
    tables: Tables
    rows: DataFrame
    names: DataFrame
    runs: DataFrame
    batches: DataFrame
    uploads: DataFrame
    outcome: DataFrame
    files: DataFrame


def prepare(spark: SparkSession, tables_dir: str, root: str | None = None, as_of: str = AS_OF) -> Prepared:
    """Valid sheets with pseudonyms, and their cleaned files below ``root``, by default a new folder."""
    t = Tables(spark, tables_dir)
    rows = materialize(V.completed_rows(inputs(t), as_of), "submitted-rows")
    names = materialize(I.pseudonyms(rows), "pseudonyms")
    cleaning = clean(rows, t.reads, t.alignments, t.genomes)
    files = cleaning.write(names, join(root or run_dir(spark, "submission"), "cleaned"))
    return Prepared(t, rows, names, I.number_runs(t.sheet_rows), I.batch_ids(t.sheets), I.upload_timestamp(t.sheets), cleaning.outcome, files)


def sample_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each submitted sample's de-identified record, with cleaned-file references."""
    p = prepare(spark, tables_dir)
    return S.sample_records(p.rows, p.names, p.runs, p.files)


def build_submission(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write one nested submission document per valid batch below ``root``, by default a new folder."""
    p = prepare(spark, tables_dir)
    records = S.sample_records(p.rows, p.names, p.runs, p.files)
    built = materialize(S.build_submission(p.rows, p.batches, p.uploads, p.runs, records), "submissions")
    stores.write_documents(built.select("sheet_id", "document"), join(root or run_dir(spark, "documents"), "submissions"))
    return built.drop("document")


def id_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid sheet, the request for issued identifiers with one digest per sample."""
    p = prepare(spark, tables_dir)
    return S.id_requests(p.rows, p.tables.sheets, p.uploads, p.files)


def attach_issued_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The identifiers issued for every sample that has cleaned files, null where its sheet's reply lacks them."""
    t = Tables(spark, tables_dir)
    samples = t.cleaned_files.select("sheet_id", "sample_name").distinct()
    return IS.attach_issued_ids(samples, t.cleaned_files, t.id_replies).select(
        "sheet_id", "sample_name", "digest", "anon_batch", F.col("guid").alias("anon_sample_name"))


def submit_with_issued_ids(spark: SparkSession, tables_dir: str, root: str | None = None, bucket: str = "uploads", as_of: str = AS_OF) -> DataFrame:
    """Document cleaned sheets under the identifiers that the service issued, and report what holds others back.

    Below ``root`` (by default a new folder) it writes one document per
    submitted sheet, naming the ``bucket`` it is meant for, and beside them
    appends to the mapping from local to issued names.
    """
    t = Tables(spark, tables_dir)
    root = root or run_dir(spark, "issued")
    report = materialize(IS.issue_report(V.completed_rows(inputs(t), as_of), t.cleaned_files, t.id_replies), "issued")
    rows = report.filter("submitted")
    names, batches, runs = rows.select("sheet_id", "sample_name", "anon_sample_name"), rows.select("sheet_id", "anon_batch").distinct(), I.number_runs(rows)
    digests = t.cleaned_files.withColumn("mate", F.element_at(F.create_map(*[F.lit(x) for pair in IS.MATES.items() for x in pair]), F.col("file_type")))
    delivery = t.sheets.select("sheet_id", F.lit(bucket).alias("bucket_name"), "uploaded_by", "organisation")
    plain = rows.drop("anon_batch", "anon_sample_name")
    records = S.sample_records(plain, names, runs, digests)
    documents = S.build_submission(plain, batches, I.upload_timestamp(t.sheets), runs, records, delivery)
    stores.write_documents(documents.select("sheet_id", "document"), join(root, "documents"))
    stores.append_mapping(I.mapping_table(plain, batches, runs, names), join(root, "mapping"), join(root, "documents"))
    return report.select("sheet_id", "sample_name", "anon_batch", "anon_sample_name", "issue", "submitted", "files")


def resume_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After a stop: per sheet, cleaned files delivered, remaining, and whether it may commit."""
    t = Tables(spark, tables_dir)
    return D.resume_publish(prepared_rows(t.sheets, t.sheet_rows), t.transfer_log)


def commit_batches(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Commit exactly the batches whose files are all delivered: metadata first, then the marker.

    Returns ``sheet_id, committed, reason`` for every sheet with files. Each
    committed batch gets its submission document and its marker below ``root``,
    by default a new folder; committing there again writes nothing new.
    """
    t = Tables(spark, tables_dir)
    root = root or run_dir(spark, "commits")
    every = prepared_rows(t.sheets, t.sheet_rows)
    status = materialize(D.commit_status(D.resume_publish(every, t.transfer_log)), "commits")
    rows = every.join(status.filter("committed").select("sheet_id"), "sheet_id", "left_semi").filter("sample_name IS NOT NULL")
    runs = I.number_runs(rows)
    records = S.sample_records(rows, stored_names(rows, f"{root}/names"), runs)
    documents = S.build_submission(rows, I.batch_ids(t.sheets), I.upload_timestamp(t.sheets), runs, records)
    part = F.substring(F.sha2("sheet_id", 256), 1, 16).alias("part")
    D.write_markers(documents.select(F.col("file_name").alias("anon_batch"), part, "document"), f"{root}/publish")
    return status


def publish_files(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Deliver the cleaned files of valid samples under their batch, at most three passes.

    Sheets that failed cleaning are not published.
    """
    p = prepare(spark, tables_dir)
    clean_sheets = p.outcome.filter("NOT sheet_failed").select("sheet_id").distinct()
    return D.publish_files(publishable(p.files.join(clean_sheets, "sheet_id", "left_semi"), p.batches), root or run_dir(spark, "publish"))
