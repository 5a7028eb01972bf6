"""Idempotent stores and delivery: appends add nothing twice, ledgers refuse to be overwritten,
markers are written once and only for complete batches."""

import pytest

from seqintake.operators import delivery as D
from seqintake.session import run_dir
from seqintake.sinks import stores
from seqintake.sinks.files import resolve
from seqintake.operators.layout import prepared_rows
from tests.helpers import HEADER_PAIRED, paired_row, rows_frame, sheets_frame

MAP = ("local_batch string, local_run_number string, local_sample_name string, anon_batch string, "
       "anon_run_number string, anon_sample_name string")


def test_mapping_store_appends_each_row_once(spark):
    store = run_dir(spark, "t-map") + "/mapping"
    first = spark.createDataFrame([("b1", None, "s1", "B-X", "", "u1"), ("b1", None, "s1", "B-X", "", "u1"),
                                   ("b1", "r", "s2", "B-X", "1", "u2")], MAP)
    second = spark.createDataFrame([("b1", "r", "s2", "B-X", "1", "u2"), ("b2", None, "s3", None, None, "u3")], MAP)
    stores.append_mapping(first, store)
    out = stores.append_mapping(second, store)
    assert sorted((tuple(r) for r in out.collect()), key=repr) == sorted([
        ("b1", None, "s1", "B-X", "", "u1"), ("b1", "r", "s2", "B-X", "1", "u2"), ("b2", None, "s3", None, None, "u3")],
        key=repr)
    assert stores.append_mapping(second, store).count() == 3
    with pytest.raises(ValueError):
        stores.append_mapping(first, store, publish_root=store.rsplit("/", 1)[0])


def test_ledger_refuses_overwrite(spark):
    target = run_dir(spark, "t-ledger") + "/ledger.csv"
    ledger = spark.createDataFrame([("m", 1, "u", None, True)], "mapping_file string, line_no long, "
                                                               "anon_sample_name string, status string, ok boolean")
    stores.write_ledger(ledger, target)
    with pytest.raises(Exception):
        stores.write_ledger(ledger, target)
    back = stores.read_ledger(spark, target, ledger.columns).collect()
    assert [tuple(r) for r in back] == [("m", "1", "u", None, "true")]


def test_resume_counts_and_markers(spark):
    sid = "org/u1/upload.csv"
    sheets = sheets_frame(spark, [(sid, HEADER_PAIRED, "org")])
    rows = prepared_rows(sheets, rows_frame(spark, [(sid, 0, paired_row("a")), (sid, 1, paired_row("b")),
                                                    (sid, 2, paired_row("a"))]))
    log = spark.createDataFrame([
        (1, "upload", sid, "a", "reads_1", True), (1, "upload", sid, "a", "reads_1", True),
        (2, "upload", sid, "a", "reads_2", True), (3, "upload", sid, "b", "reads_1", False),
        (4, "upload", sid, "b", "reads_2", True), (5, "upload", sid, "a", "reads_2", False),
    ], "entry_id long, direction string, sheet_id string, sample_name string, file_type string, ok boolean")
    got = D.resume_publish(rows, log).first()
    assert (got["files_total"], got["files_delivered"], got["files_pending"], got["committable"]) == (4, 3, 1, False)
    root = run_dir(spark, "t-publish")
    commits = spark.createDataFrame([("B-ONE", '{"status": "completed"}')], "anon_batch string, document string")
    assert [r["written"] for r in D.write_markers(commits, root).collect()] == [True]
    assert [r["written"] for r in D.write_markers(commits, root).collect()] == [False]
    fs, base = resolve(root)
    assert fs.get_file_info(f"{base}/B-ONE/upload_done.txt").size == 0


def test_publish_skips_delivered_and_reports_missing(spark):
    src_root = run_dir(spark, "t-src")
    fs, base = resolve(src_root)
    fs.create_dir(base, recursive=True)
    with fs.open_output_stream(f"{base}/x.fastq.gz", compression=None) as f:
        f.write(b"data")
    files = spark.createDataFrame([
        ("s", "a", "reads", f"{src_root}/x.fastq.gz", "B-1/x.fastq.gz"),
        ("s", "b", "reads", f"{src_root}/missing.fastq.gz", "B-1/y.fastq.gz"),
        ("s", "c", "reads", f"{src_root}/x.fastq.gz", "B-1/z.fastq.gz"),
    ], "sheet_id string, sample_name string, file_type string, source string, target string")
    done = spark.createDataFrame([("s", "c", "reads")], "sheet_id string, sample_name string, file_type string")
    report = {r["sample_name"]: r["ok"] for r in D.publish_files(files, run_dir(spark, "t-pub"), done).collect()}
    assert report == {"a": True, "b": False}


def test_stores_keep_values_as_text(spark, tmp_path):
    from seqintake.sinks import stores
    kind = ", ".join(f"{c} string" for c in stores.MAPPING_COLUMNS)
    rows = spark.createDataFrame([("b", "1", "s", "007", "1", "p")], kind)
    assert stores.append_mapping(rows.limit(0), f"{tmp_path}/store").count() == 0
    assert [r.anon_batch for r in stores.append_mapping(rows, f"{tmp_path}/store").collect()] == ["007"]
    stores.write_ledger(spark.createDataFrame([(" a ",)], "name string"), f"{tmp_path}/ledger")
    assert [r.name for r in stores.read_ledger(spark, f"{tmp_path}/ledger", ["name"]).collect()] == [" a "]


def test_a_sample_without_reads_gets_a_file_without_records(spark, tmp_path):
    from seqintake.sinks.fastq import write_fastq
    reads = spark.createDataFrame([("u", "a", 0, 0, "r", "ACGT", "IIII")],
                                  "sheet_id string, sample_name string, mate int, read_idx long, name string, seq string, qual string")
    expected = spark.createDataFrame([("u", "a", 0, "a.gz"), ("u", "b", 0, "b.gz")],
                                     "sheet_id string, sample_name string, mate int, file_name string")
    from pyspark.sql import functions as F
    found = write_fastq(reads, f"{tmp_path}/out", F.concat("sample_name", F.lit(".gz")), expected=expected).collect()
    assert {r.sample_name: r.n_records for r in found} == {"a": 1, "b": 0} and all(len(r.md5) == 32 for r in found)


def test_small_files_are_written_by_many_tasks(spark, tmp_path):
    from seqintake.operators.delivery import write_markers
    from seqintake.sinks import stores
    docs = spark.range(60).selectExpr("concat('s', id) AS sheet_id", "'{}' AS document")
    stores.write_documents(docs, f"{tmp_path}/documents")
    written = [p.name.split("-")[1] for p in tmp_path.rglob("part-*")]
    assert len(written) == 60 and len(set(written)) > 1
    markers = write_markers(docs.withColumnRenamed("sheet_id", "anon_batch"), f"{tmp_path}/publish")
    assert markers.count() == 60 and len(markers.inputFiles()) > 1
