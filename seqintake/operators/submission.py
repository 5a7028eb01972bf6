"""De-identified submission records and documents, and requests for issued identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqintake.operators.validation import read_file_names


def cleaned_file_name(anon: str = "anon_sample_name", mate: str = "mate"):
    """``<pseudonym>.reads_1.fastq.gz``, ``.reads_2.fastq.gz`` or ``.reads.fastq.gz``."""
    m = F.col(mate)
    suffix = F.when(m == 1, F.lit(".reads_1.fastq.gz")).when(m == 2, F.lit(".reads_2.fastq.gz")) \
        .otherwise(F.lit(".reads.fastq.gz"))
    return F.concat(F.col(anon), suffix)


def sample_records(rows: DataFrame, names: DataFrame, runs: DataFrame, digests: DataFrame | None = None) -> DataFrame:
    """Each submitted row's de-identified record; no local batch, run or sample name survives.

    ``rows`` are prepared rows of submitted sheets, ``names`` the stored
    pseudonyms, ``runs`` the run numbering and ``digests`` (optional) the MD5s
    of the cleaned files per ``sheet_id, sample_name, mate``.
    """
    j = rows.join(names, ["sheet_id", "sample_name"], "left").join(runs, ["sheet_id", "run_number"], "left")
    if digests is not None:
        d = digests.groupBy("sheet_id", "sample_name").agg(
            *[F.max(F.when(F.col("mate") == m, F.col("md5"))).alias(f"_md5_{m}") for m in (0, 1, 2)])
        j = j.join(d, ["sheet_id", "sample_name"], "left")
    else:
        j = j.withColumns({f"_md5_{m}": F.lit(None).cast("string") for m in (0, 1, 2)})
    name = F.col("anon_sample_name")
    illumina = F.col("instrument_platform") == "Illumina"
    pe = F.struct(
        F.concat(name, F.lit(".reads_1.fastq.gz")).alias("r1_uri"), F.col("_md5_1").alias("r1_md5"),
        F.concat(name, F.lit(".reads_2.fastq.gz")).alias("r2_uri"), F.col("_md5_2").alias("r2_md5"))
    se = F.struct(F.concat(name, F.lit(".reads.fastq.gz")).alias("uri"), F.col("_md5_0").alias("md5"))
    return j.select(
        "sheet_id", "row_idx", name.alias("name"), F.col("anon_run_number").cast("int").alias("run_number"),
        F.split(F.col("tags"), ":", -1).alias("tags"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("control",)],
        "collection_date", "country",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("region", "district")],
        F.col("specimen_organism").alias("specimen"), "host",
        F.struct(F.col("instrument_platform").alias("platform")).alias("instrument"), "primer_scheme",
        F.when(illumina, pe).alias("pe_reads"), F.when(~illumina, se).alias("se_reads"),
    )


def build_submission(rows: DataFrame, batches: DataFrame, uploads: DataFrame, runs: DataFrame,
                     records: DataFrame, delivery: DataFrame | None = None) -> DataFrame:
    """One submission per submitted sheet: ``sheet_id, status, file_name, uploaded_on,
    run_numbers, n_samples, document``.

    ``document`` is the JSON text ``{"status", "batch": {file_name,
    uploaded_on, run_numbers, samples}}`` with samples in row order and null
    fields kept; an empty run list is written ``[""]`` and a missing run
    number ``""``, and of ``pe_reads`` and ``se_reads`` only the one in use.
    ``delivery`` has ``sheet_id`` and fields to add to the batch, such as who
    uploaded it.
    """
    sheets = rows.select("sheet_id").distinct()
    run_list = runs.groupBy("sheet_id").agg(F.array_sort(F.collect_list("anon_run_number")).alias("run_numbers"))
    rec = records.drop("sheet_id").columns
    samples = records.groupBy("sheet_id").agg(
        F.array_sort(F.collect_list(F.struct(*rec))).alias("_samples"), F.count(F.lit(1)).alias("n_samples"))
    j = sheets.join(batches, "sheet_id").join(uploads, "sheet_id").join(run_list, "sheet_id", "left") \
        .join(samples, "sheet_id", "left")
    j = j.withColumn("run_numbers", F.coalesce(F.col("run_numbers"), F.array().cast("array<int>")))
    sample_docs = F.transform("_samples", lambda s: s.dropFields("row_idx"))
    added = [c for c in delivery.columns if c != "sheet_id"] if delivery is not None else []
    if delivery is not None:
        j = j.join(delivery, "sheet_id", "left")
    doc = F.struct(
        F.lit("completed").alias("status"),
        F.struct(F.col("anon_batch").alias("file_name"), F.col("uploaded_on").alias("uploaded_on"),
                 F.col("run_numbers").alias("run_numbers"), sample_docs.alias("samples"), *added).alias("batch"))
    text = F.to_json(doc, {"ignoreNullFields": "false"})
    # Quotes within values are escaped, so these match fields only.
    for field, shown in (('"run_numbers":[]', '"run_numbers":[""]'), ('"run_number":null', '"run_number":""'),
                         ('"pe_reads":null,', ""), (',"se_reads":null', "")):
        text = F.replace(text, F.lit(field), F.lit(shown))
    return j.select(
        "sheet_id", F.lit("completed").alias("status"), F.col("anon_batch").alias("file_name"), "uploaded_on",
        "run_numbers", F.col("n_samples").cast("int"), text.alias("document"))


def id_requests(rows: DataFrame, sheets: DataFrame, uploads: DataFrame, digests: DataFrame) -> DataFrame:
    """Per submitted sheet, the request for issued identifiers.

    ``organisation, uploaded_on, uploaded_by`` and ``samples``: the MD5 of
    each row's mate-1 (paired) or single cleaned file, in row order.
    """
    first = digests.filter(F.col("mate").isin(0, 1)).groupBy("sheet_id", "sample_name") \
        .agg(F.min("md5").alias("md5"))
    per_row = rows.select("sheet_id", "row_idx", "sample_name").join(first, ["sheet_id", "sample_name"], "left")
    lists = per_row.groupBy("sheet_id").agg(
        F.array_sort(F.collect_list(F.struct("row_idx", "md5"))).alias("_s"), F.count(F.lit(1)).alias("n"))
    j = lists.join(sheets.select("sheet_id", "organisation", "uploaded_by"), "sheet_id").join(uploads, "sheet_id")
    return j.select("sheet_id", "organisation", "uploaded_on", "uploaded_by",
                    F.transform("_s", lambda x: x["md5"]).alias("samples"), F.col("n").cast("int").alias("n_samples"))


def cleaning_events(rows: DataFrame, names: DataFrame, files: DataFrame) -> DataFrame:
    """Two events per read file that was cleaned: ``event, sample, status, file, cleaned, at``.

    ``files`` are the written files with the times their tasks took down;
    ``file`` is the read file as the sheet names it, ``cleaned`` the new one,
    which only the ``completed`` event carries.
    """
    given = read_file_names(rows).select("sheet_id", "sample_name", "files").join(names, ["sheet_id", "sample_name"])
    steps = F.array(F.struct(F.lit("started").alias("status"), F.lit(None).cast("string").alias("cleaned"), F.col("started_at").alias("at")),
                    F.struct(F.lit("completed").alias("status"), F.col("path").alias("cleaned"), F.col("completed_at").alias("at")))
    mate = F.when(F.col("mate") == 2, 1).otherwise(0)
    return files.join(given, ["sheet_id", "sample_name"]).select(
        F.lit("decontamination").alias("event"), F.col("anon_sample_name").alias("sample"), F.get("files", mate).alias("file"), F.explode(steps).alias("step")) \
        .select("event", "sample", "step.status", "file", "step.cleaned", "step.at")
