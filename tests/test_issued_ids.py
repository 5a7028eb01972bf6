"""Submitting under issued identifiers. Sheets, digests and replies are made up for the test."""

import glob
import json
from datetime import datetime

import pytest

from seqintake.plans import submission_jobs
from tests.helpers import HEADER_PAIRED, files_frame, geography, paired_row, rows_frame, sheets_frame

HEADER = HEADER_PAIRED


def body(batch, pairs):
    return json.dumps({"batch": {"guid": batch, "samples": [{"hash": h, "guid": g} for h, g in pairs]}})


@pytest.fixture
def tables(spark, tmp_path):
    """Sheet a can be submitted; b to f are held back."""
    names = {"a": ["a1", "a2"], "b": ["b1", "b2"], "c": ["c1"], "d": ["d1", "d2"], "e": ["e1", "e2", "e3"], "f": ["f1"]}
    ids = {s: f"org/{s}/upload.csv" for s in names}
    folder = tmp_path / "tables"
    sheets_frame(spark, [(i, HEADER, "org") for i in ids.values()]).write.parquet(f"{folder}/sheets.parquet")
    rows_frame(spark, [(ids[s], i, paired_row(n, run_number="runA")) for s, own in names.items() for i, n in enumerate(own)]) \
        .write.parquet(f"{folder}/sheet_rows.parquet")
    stored = spark.createDataFrame([(i, 500) for i in ids.values()], "path string, length bigint")
    for s, own in names.items():
        stored = stored.unionByName(files_frame(spark, f"org/{s}", own))
    stored.write.parquet(f"{folder}/files.parquet")
    for frame, name in zip(geography(spark), ("countries", "subdivisions")):
        frame.write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([("org", "ward3")], "organisation string, line string").write.parquet(f"{folder}/permitted_tags.parquet")
    cleaned = [(ids[s], n, f"reads_{m}", 99 if (n, m) == ("b2", 2) else 100, f"{'e1' if n == 'e2' else n}-{m}")
               for s, own in names.items() for n in own for m in (1, 2) if (n, m) != ("f1", 1)]
    spark.createDataFrame(cleaned, "sheet_id string, sample_name string, file_type string, length long, md5 string").write.parquet(f"{folder}/cleaned_files.parquet")
    early, late = datetime(2024, 5, 1), datetime(2024, 5, 2)
    replies = [(1, ids["a"], 200, body("B-old", [("a1-1", "x"), ("a2-1", "y")]), early), (9, ids["a"], 500, '{"error": "timeout"}', late),
               (2, ids["a"], 200, body("B-mid", []), late), (3, ids["a"], 200, body("B-new", [("a1-1", "gone"), ("a1-1", "g1"), ("a2-1", "g2")]), late),
               (4, ids["b"], 200, body("B-b", [("b1-1", "g3"), ("b2-1", "g4")]), early), (5, ids["c"], 401, '{"message": "no"}', early),
               (6, ids["d"], 200, body("B-d", [("d1-1", "g5"), ("D2-1", "g6")]), early),
               (7, ids["e"], 200, body("B-e", [("e1-1", "g7"), ("e3-1", "g8")]), early), (8, ids["f"], 200, body("B-f", [("f1-2", "g9")]), early)]
    spark.createDataFrame(replies, "reply_id long, sheet_id string, http_code int, body string, received_at timestamp").write.parquet(f"{folder}/id_replies.parquet")
    return str(folder)


def test_each_issue_is_reported_and_clean_sheets_are_documented(spark, tables, tmp_path):
    root = str(tmp_path / "out")
    found = {r.sample_name: r for r in submission_jobs.submit_with_issued_ids(spark, tables, root, "bucket-1").collect()}
    assert {name: (r.anon_batch, r.anon_sample_name, r.issue) for name, r in found.items()} == {
        "a1": ("B-new", "g1", None), "a2": ("B-new", "g2", None),
        "b1": ("B-b", "g3", None), "b2": ("B-b", None, "not cleaned"), "c1": (None, None, "no reply"),
        "d1": ("B-d", "g5", None), "d2": ("B-d", None, "unmatched"),
        "e1": ("B-e", None, "collision"), "e2": ("B-e", None, "collision"), "e3": ("B-e", "g8", None), "f1": ("B-f", None, "not cleaned")}
    assert {name for name, r in found.items() if r.submitted} == {"a1", "a2"} == {name for name, r in found.items() if r.files}
    assert found["a1"].files == ["g1.reads_1.fastq.gz", "g1.reads_2.fastq.gz"]
    (path,) = glob.glob(f"{root}/documents/*/*.txt")
    text = open(path).read()
    batch = json.loads(text)["batch"]
    assert (batch["file_name"], batch["bucket_name"], batch["uploaded_by"], batch["organisation"]) == ("B-new", "bucket-1", "u1", "org")
    assert [s["name"] for s in batch["samples"]] == ["g1", "g2"] and "se_reads" not in batch["samples"][0]
    assert batch["samples"][1]["pe_reads"] == {"r1_uri": "g2.reads_1.fastq.gz", "r1_md5": "a2-1", "r2_uri": "g2.reads_2.fastq.gz", "r2_md5": "a2-2"}
    assert not any(local in text for local in ("a1_", '"a1"', "plate7", "runA"))
    mapping = spark.read.parquet(f"{root}/mapping").collect()
    assert {(r.local_sample_name, r.anon_sample_name, r.anon_batch, str(r.anon_run_number)) for r in mapping} == {
        ("a1", "g1", "B-new", "1"), ("a2", "g2", "B-new", "1")}
