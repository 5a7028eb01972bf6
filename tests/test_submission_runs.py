"""Successive submission runs over one store, and outcome documents. All sheets and reads are made up for the test."""

import gzip
import hashlib
import json
from pathlib import Path

import pytest

from seqintake.operators import delivery, identity
from seqintake.plans import submission_jobs as SJ
from seqintake.plans.validation_jobs import inputs
from seqintake.tables import Tables
from tests.helpers import intake_tables

SHEETS = {
    "old": ("2024-05-01", {"s1": 4, "s2": 1}, {"run_number": None}),
    "new": ("2025-03-01", {"s1": 2}, {}),
    "unclean": ("2024-06-01", {"s1": 4, "s3": 0, "s4": 0}, {}),
    "invalid": ("2024-06-01", {"s1": 4}, {"country": "France"}),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("intake"))
    return folder, intake_tables(spark, folder, SHEETS)


def tree(root):
    """Every file of a store with its digest and time."""
    return {str(p.relative_to(root)): (hashlib.md5(p.read_bytes()).hexdigest(), p.stat().st_mtime_ns) for p in Path(root).rglob("*") if p.is_file()}


def test_a_second_run_adds_only_new_sheets_and_a_third_changes_nothing(spark, tables, tmp_path):
    folder, ids = tables
    found = SJ.submit_arrivals(spark, folder, str(tmp_path)).collect()
    assert {(r.sheet_id, r.sample_name, r.run, r.anon_run_number) for r in found} == {
        (ids["old"], "s1", 1, None), (ids["old"], "s2", 1, None), (ids["new"], "s1", 2, 1)}
    assert len({r.anon_sample_name for r in found}) == 3
    before = tree(tmp_path)
    again = SJ.submit_arrivals(spark, folder, str(tmp_path)).collect()
    assert sorted(again) == sorted(found) and tree(tmp_path) == before

    published = tmp_path / "publish"
    assert {p.name for p in published.iterdir()} == {r.anon_batch for r in found}
    for batch in published.iterdir():
        (metadata,) = batch.glob("metadata-*.json")
        document = json.loads(metadata.read_text())["batch"]
        marker = batch / "upload_done.txt"
        assert marker.stat().st_size == 0 and marker.stat().st_mtime_ns >= metadata.stat().st_mtime_ns
        named = {}
        for sample in document["samples"]:
            named |= {sample["pe_reads"][f"r{m}_uri"]: sample["pe_reads"][f"r{m}_md5"] for m in (1, 2)}
        assert {p.name: hashlib.md5(p.read_bytes()).hexdigest() for p in batch.glob("*.fastq.gz")} == named
        assert not any(local in metadata.read_text() for local in ("plate7", '"s1"', "r1.", "s1_"))
    mapping = spark.read.parquet(f"{tmp_path}/mapping").collect()
    assert sorted((r.local_sample_name, r.anon_sample_name) for r in mapping) == sorted((r.sample_name, r.anon_sample_name) for r in found)


def test_a_run_that_was_stopped_can_finish(spark, tables, tmp_path, monkeypatch):
    folder, _ = tables
    t = Tables(spark, folder)

    def run():
        return SJ.submit(inputs(t), t.reads, t.alignments, t.genomes, identity.batch_ids(t.sheets), str(tmp_path), 1)

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(delivery, "write_markers", stopped)
        with pytest.raises(KeyboardInterrupt):
            run()
    assert SJ.submitted_samples(spark, str(tmp_path)).isEmpty() and not [*tmp_path.glob("publish/*/upload_done.txt")]
    files = {name: seen for name, seen in tree(tmp_path).items() if name.endswith("fastq.gz")}
    samples = run().collect()
    after = tree(tmp_path)
    assert len(samples) == 3 and len(files) == 6 and {name: after[name] for name in files} == files
    assert {name.split("/")[-1].split(".")[0] for name in files} == {r.anon_sample_name for r in samples}
    assert len([*tmp_path.glob("publish/*/upload_done.txt")]) == 2


def test_undelivered_files_are_reported_and_hold_their_batch_back(spark, tables, tmp_path):
    folder, ids = tables
    t = Tables(spark, folder)
    batches = identity.batch_ids(t.sheets)
    blocked = {r.sheet_id: r.anon_batch for r in batches.collect()}[ids["old"]]
    (tmp_path / "publish").mkdir()
    (tmp_path / "publish" / blocked).write_text("a file where the batch's folder should be")
    SJ.submit(inputs(t), t.reads, t.alignments, t.genomes, batches, str(tmp_path), 1)
    assert {(r.sheet_id, r.sample_name, r.file_type) for r in SJ.delivery_failures(spark, str(tmp_path)).collect()} == {
        (ids["old"], s, kind) for s in ("s1", "s2") for kind in ("reads_1", "reads_2")}
    assert len([*tmp_path.glob("publish/*/upload_done.txt")]) == 1


def test_every_sheet_gets_its_outcome_document(spark, tables, tmp_path):
    folder, ids = tables
    found = {r.sheet_id: (r.outcome, r.samples, json.loads(r.document)) for r in SJ.decontaminate_sheets(spark, folder, str(tmp_path)).collect()}
    assert len(found) == 4 and len([*tmp_path.glob("documents/*/*.txt")]) == 4
    assert found[ids["invalid"]] == ("invalid", None, {"validation": {"status": "failure", "samples": [
        {"sample": "s1", "error": "France is not a valid ISO-3166-1 country"}]}})
    outcome, samples, document = found[ids["unclean"]]
    assert (outcome, samples, document["submission"]["status"]) == ("failed", ["s3", "s4"], "failure")
    errors = [(e["sample"], e["error"].partition(".reads")[2]) for e in document["submission"]["samples"]]
    assert errors == [(s, f"_{m}.fastq.gz is too small (< 100 bytes)") for m in (1, 2) for s in ("s3", "s4")]
    outcome, samples, document = found[ids["old"]]
    batch = document["submission"]["batch"]
    assert (outcome, samples, batch["run_numbers"]) == ("completed", ["s1", "s2"], [""])
    assert [s["run_number"] for s in batch["samples"]] == ["", ""] and "se_reads" not in batch["samples"][0]

    events = spark.read.parquet(f"{tmp_path}/events").collect()
    started, completed = ([e for e in events if e.status == status] for status in ("started", "completed"))
    assert len(started) == len(completed) == 12 and all(e.cleaned is None for e in started)
    for event in completed:
        assert gzip.decompress(Path(event.cleaned.removeprefix("file://")).read_bytes()).count(b"\n") % 4 == 0
        assert event.file.endswith(f"{event.cleaned[-10]}.fastq.gz")
