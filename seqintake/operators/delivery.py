"""Delivery of cleaned files: what remains to publish, publishing passes and batch commits."""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqintake.functions.cells import cell
from seqintake.operators.layout import PAIRED_BAM, PAIRED_FASTQ, SINGLE_BAM, SINGLE_FASTQ
from seqintake.session import materialize
from seqintake.sinks.files import COPY_BLOCK, resolve

MAX_PASSES = 3


def expected_files(rows: DataFrame) -> DataFrame:
    """The cleaned files each sample must deliver: ``sheet_id, sample_name, file_type``.

    Paired layouts deliver ``reads_1`` and ``reads_2``, single ones ``reads``;
    a name repeated in a sheet counts once per file type.
    """
    lay = F.col("layout")
    types = (F.when(lay.isin(PAIRED_FASTQ, PAIRED_BAM), F.array(F.lit("reads_1"), F.lit("reads_2")))
             .when(lay.isin(SINGLE_FASTQ, SINGLE_BAM), F.array(F.lit("reads"))))
    named = rows.select("sheet_id", cell("sample_name").alias("sample_name"), types.alias("_types")) \
        .filter(F.col("sample_name").isNotNull() & F.col("_types").isNotNull())
    return named.select("sheet_id", "sample_name", F.explode("_types").alias("file_type")).distinct()


def delivered(transfer_log: DataFrame) -> DataFrame:
    """Files with a successful upload: repeats count once, later failures undo nothing."""
    return transfer_log.filter((F.col("direction") == "upload") & F.col("ok")) \
        .select("sheet_id", "sample_name", "file_type").distinct().withColumn("_done", F.lit(True))


def delivery_passes(files: DataFrame, transfer_log: DataFrame) -> DataFrame:
    """``files`` with whether each was ``delivered``, and the first ``pass`` in which it was."""
    key = ["sheet_id", "sample_name", "file_type"]
    passes = transfer_log.filter((F.col("direction") == "upload") & F.col("ok")).groupBy(*key).agg(F.min("attempt").cast("int").alias("pass"))
    return files.join(passes, key, "left").select(*key, F.col("pass").isNotNull().alias("delivered"), "pass")


def resume_publish(rows: DataFrame, transfer_log: DataFrame) -> DataFrame:
    """Per sheet: files in total, delivered, pending, and whether the batch may be committed."""
    files = expected_files(rows).join(delivered(transfer_log), ["sheet_id", "sample_name", "file_type"], "left")
    per = files.groupBy("sheet_id").agg(
        F.count(F.lit(1)).alias("files_total"),
        F.count("_done").alias("files_delivered"),
    )
    return per.select(
        "sheet_id", F.col("files_total").cast("long"), F.col("files_delivered").cast("long"),
        (F.col("files_total") - F.col("files_delivered")).cast("long").alias("files_pending"),
        (F.col("files_total") == F.col("files_delivered")).alias("committable"),
    )


def commit_status(progress: DataFrame) -> DataFrame:
    """``sheet_id, committed, reason``: a batch commits only when every file is delivered."""
    return progress.select(
        "sheet_id", F.col("committable").alias("committed"),
        F.when(~F.col("committable"), F.lit("uploading incomplete")).alias("reason"),
    )


def _copier(publish_root: str):
    fs, root = resolve(publish_root)

    def copy(batches):
        for pdf in batches:
            ok = []
            for src_uri, target in zip(pdf["source"], pdf["target"]):
                try:
                    sfs, src = resolve(src_uri)
                    final = f"{root}/{target}"
                    there = fs.get_file_info(final)
                    if there.is_file and there.size == sfs.get_file_info(src).size:
                        ok.append(True)  # a run that was stopped delivered it
                        continue
                    fs.create_dir(final.rsplit("/", 1)[0], recursive=True)
                    tmp = f"{final}.tmp-{uuid.uuid4().hex}"
                    with sfs.open_input_stream(src, compression=None) as i, \
                            fs.open_output_stream(tmp, compression=None) as o:
                        while True:
                            block = i.read(COPY_BLOCK)
                            if not block:
                                break
                            o.write(block)
                    fs.move(tmp, final)
                    ok.append(True)
                except OSError:
                    ok.append(False)
            yield pdf.assign(ok=ok)[["sheet_id", "sample_name", "file_type", "target", "ok"]]
    return copy


def publish_files(files: DataFrame, publish_root: str, done: DataFrame | None = None,
                  passes: int = MAX_PASSES) -> DataFrame:
    """Copy cleaned files to ``<publish_root>/<target>``, at most ``passes`` passes.

    ``files`` lists ``sheet_id, sample_name, file_type, source, target``;
    ``done`` lists files already delivered, which are skipped, so a rerun
    after full delivery copies nothing. Each pass copies the files still
    unfinished (write to a temporary name, then rename). Returns one row per
    file with ``ok``; a sample is delivered only when all its files are.
    """
    spark = files.sparkSession
    key = ["sheet_id", "sample_name", "file_type"]
    todo = files if done is None else files.join(done.select(*key).distinct(), key, "left_anti")
    n = max(1, spark.sparkContext.defaultParallelism)
    results = []
    for _ in range(passes):
        out = todo.repartition(n, *key).mapInPandas(
            _copier(publish_root), "sheet_id string, sample_name string, file_type string, target string, ok boolean")
        out = materialize(out, "publish-pass")
        results.append(out)
        failed = out.filter(~F.col("ok")).select(*key)
        todo = todo.join(failed, key, "left_semi")
    report = results[0]
    for r in results[1:]:
        report = report.unionByName(r)
    return report.groupBy(*key, "target").agg(F.bool_or("ok").alias("ok"))


def _writer(publish_root: str, file_name: str, content: str | None):
    """Writes ``<batch>/<file_name>`` where it doesn't exist yet; names and contents may come from columns."""
    fs, root = resolve(publish_root)

    def write(batches):
        for pdf in batches:
            written = []
            for row in pdf.to_dict("records"):
                path = f"{root}/{row['anon_batch']}/{file_name.format(**row)}"
                new = fs.get_file_info(path).type.name == "NotFound"
                if new:
                    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
                    tmp = f"{path}.tmp-{uuid.uuid4().hex}"
                    with fs.open_output_stream(tmp, compression=None) as out:
                        out.write((row[content] if content else "").encode("utf-8"))
                    fs.move(tmp, path)
                written.append(new)
            yield pd.DataFrame({"anon_batch": pdf["anon_batch"], "written": written})
    return write


def write_markers(commits: DataFrame, publish_root: str) -> DataFrame:
    """Write the metadata of complete batches, then an empty ``upload_done.txt`` in each.

    ``commits`` lists ``anon_batch, document`` and, if several sheets share a
    batch, a ``part`` that tells their documents apart. Files that exist are
    left alone, so committing twice writes nothing new. Returns ``anon_batch,
    written``, which says whether the marker is new.
    """
    named = commits.withColumn("file", F.concat(F.lit("metadata-"), "part") if "part" in commits.columns else F.lit("metadata"))
    schema = "anon_batch string, written boolean"
    n = max(1, commits.sparkSession.sparkContext.defaultParallelism)  # small files cost time, not bytes
    metadata = materialize(named.select("anon_batch", "file", "document").repartition(n, "anon_batch", "file").mapInPandas(_writer(publish_root, "{file}.json", "document"), schema), "metadata")
    # Dealt by another key than distinct() uses: by the same one, Spark would leave all small rows to one task.
    return materialize(metadata.select("anon_batch").distinct().repartition(n, F.xxhash64("anon_batch")).mapInPandas(_writer(publish_root, "upload_done.txt", None), schema), "markers")
