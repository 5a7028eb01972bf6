"""Alignment conversion, read filtering and FASTQ/BAM/FASTA file round trips on made-up records."""

import gzip
import hashlib
import random

from pyspark.sql import functions as F

from seqintake.functions import kmers as KM
from seqintake.operators import reads as RD
from seqintake.session import run_dir
from seqintake.sinks.fastq import compressed_parts, write_fastq
from seqintake.sinks.files import digest_files, resolve
from seqintake.sources.fastq import read_fastq

ALIGN = "path string, record_idx bigint, qname string, flag int, seq string, qual string"


def test_paired_records_become_mates(spark):
    recs = spark.createDataFrame([
        ("a.bam", 0, "t1", 0x1 | 0x40, "AACG", "ABCD"),
        ("a.bam", 1, "t1", 0x1 | 0x80 | 0x10, "AACG", "ABCD"),
        ("a.bam", 2, "t1", 0x1 | 0x40 | 0x100, "TTTT", "IIII"),
        ("a.bam", 3, "t2", 0x1 | 0x40, "GGGG", "IIII"),
        ("a.bam", 4, "t3", 0x1 | 0x80 | 0x4, "NNAC", "!!!!"),
        ("a.bam", 5, "t3", 0x1 | 0x40 | 0x4, "CCCC", "####"),
    ], ALIGN)
    reads, unmated = RD.alignments_to_paired_reads(recs)
    got = sorted((r["qname"], r["mate"], r["name"], r["seq"], r["qual"]) for r in reads.collect())
    assert got == [("t1", 1, "t1/1", "AACG", "ABCD"), ("t1", 2, "t1/2", "CGTT", "DCBA"),
                   ("t3", 1, "t3/1", "CCCC", "####"), ("t3", 2, "t3/2", "NNAC", "!!!!")]
    assert [tuple(r) for r in unmated.collect()] == [("a.bam", 1)]


def test_single_records_keep_order_and_orientation(spark):
    recs = spark.createDataFrame([
        ("b.bam", 0, "r", 0, "ACGT", "abcd"), ("b.bam", 1, "r", 0x10, "AACC", "abcd"),
        ("b.bam", 2, "r", 0x800, "AAAA", "abcd"), ("b.bam", 3, "x", 0x40, "AAAA", "abcd"),
    ], ALIGN)
    got = [tuple(r) for r in RD.alignments_to_single_reads(recs).orderBy("record_idx").collect()]
    assert got == [("b.bam", 0, "r", "ACGT", "abcd"), ("b.bam", 1, "r", "GGTT", "dcba")]


def test_pairs_are_kept_when_either_mate_matches(spark):
    rnd = random.Random(11)
    target = "".join(rnd.choice("ACGT") for _ in range(3000))
    genomes = spark.createDataFrame([("reference/target.fasta", 0, "t", target)],
                                    "path string, record_idx bigint, header string, seq string")
    junk = "".join(rnd.choice("ACGT") for _ in range(150))
    reads = spark.createDataFrame([
        ("s", "x", 0, 1, "n", target[10:160], "I" * 150), ("s", "x", 0, 2, "n", junk, "I" * 150),
        ("s", "x", 1, 1, "n", junk, "I" * 150), ("s", "x", 1, 2, "n", junk[::-1], "I" * 150),
        ("s", "x", 2, 1, "n", "ACGT", "IIII"),
    ], "sheet_id string, sample_name string, read_idx bigint, mate int, name string, seq string, qual string")
    got = {r["read_idx"]: r["kept"] for r in RD.keep_target_pairs(reads, genomes).collect()}
    assert got == {0: True, 1: False, 2: False}
    renamed = RD.renumber_reads(reads, RD.kept_templates(reads, genomes))
    assert sorted(tuple(r) for r in renamed.select("read_idx", "mate", "new_name").collect()) == [
        (0, 1, "1"), (0, 2, "1")]
    assert KM.covered_bases_slow(target[10:160], KM.target_kmer_strings(target)) == 150


def test_fastq_round_trip_is_exact_and_repeatable(spark):
    rnd = random.Random(2)
    rows = []
    for s in ("a", "b"):
        for i in range(0, 300, 3):
            n = 60_000 if (s, i) == ("b", 3) else rnd.randrange(1, 200)
            seq = "".join(rnd.choice("ACGTN") for _ in range(n))
            rows.append(("sheet", s, i, 0, f"read{i} comment", seq, "I" * n))
    reads = spark.createDataFrame(rows, "sheet_id string, sample_name string, read_idx bigint, mate int, "
                                        "name string, seq string, qual string")
    first = write_fastq(reads, run_dir(spark, "t-fastq"), chunk_reads=40)
    second = write_fastq(reads, run_dir(spark, "t-fastq"), chunk_reads=40)
    assert sorted(r["md5"] for r in first.collect()) == sorted(r["md5"] for r in second.collect())
    back = read_fastq(first.select("path", "sheet_id", "sample_name", "mate"))
    ranked = reads.withColumn("read_idx", (F.col("read_idx") / 3).cast("long"))
    assert back.exceptAll(ranked.select(back.columns)).count() == 0
    assert ranked.select(back.columns).exceptAll(back).count() == 0
    for f in first.collect():
        fs, p = resolve(f["path"])
        with fs.open_input_stream(p, compression=None) as s:
            data = s.read()
        assert hashlib.md5(data).hexdigest() == f["md5"] and len(data) == f["n_bytes"]
        assert gzip.decompress(data).count(b"\n") == 4 * f["n_records"]
    dig = {r["path"]: r["md5"] for r in digest_files(first.select("path")).collect()}
    assert dig == {r["path"]: r["md5"] for r in first.collect()}


def test_small_samples_are_compressed_once_into_few_part_files(spark, tmp_path):
    reads = spark.range(300).select(F.lit("sheet").alias("sheet_id"), F.concat(F.lit("s"), "id").alias("sample_name"), F.lit(0).alias("mate"),
                                    F.col("id").alias("read_idx"), F.lit("r").alias("name"), F.lit("ACGT").alias("seq"), F.lit("IIII").alias("qual"),
                                    F.concat(F.lit("s"), "id", F.lit(".gz")).alias("file_name"))
    parts = compressed_parts(reads, str(tmp_path), 50).collect()
    written = {str(p): p.stat().st_size for p in tmp_path.rglob("*.gz")}
    assert len(parts) == 300 and len(written) <= spark.sparkContext.defaultParallelism
    assert {p: sum(r["length"] for r in parts if r["part"] == p) for p in written} == written


def test_the_target_table_is_merged_from_parts(spark, monkeypatch):
    rnd = random.Random(19)
    records = ["".join(rnd.choice("ACGTN") for _ in range(700)) for _ in range(6)]
    genomes = spark.createDataFrame([("reference/target.fasta", i, "t", s) for i, s in enumerate(records)],
                                    "path string, record_idx bigint, header string, seq string").repartition(4)
    with monkeypatch.context() as patched:  # so that targets are cut into slices
        patched.setattr(KM, "MAX_SLICE_BASES", 100)
        table = RD.target_table(genomes)
    rows = []
    for i in range(120):
        record, n = rnd.choice(records), rnd.choice([5, 15, 40, 150, 600])
        p = rnd.randrange(len(record) - n + 1)
        s = "".join(c if rnd.random() > 0.05 else rnd.choice("ACGTN") for c in record[p:p + n])
        rows.append((i, s if i % 2 else s[::-1].translate(str.maketrans("ACGT", "TGCA"))))
    known = set().union(*(KM.target_kmer_strings(s) for s in records))
    found = {r.i: r.covered for r in RD.score_reads(spark.createDataFrame(rows, "i int, seq string"), genomes, table).collect()}
    assert found == {i: KM.covered_bases_slow(s, known) for i, s in rows} and max(found.values()) > 100


def test_a_missing_target_is_an_error_and_all_its_records_count(spark):
    import pytest
    from seqintake.operators import reads as RD
    kind = "path string, record_idx long, header string, seq string"
    with pytest.raises(ValueError, match="no target"):
        RD.score_reads(spark.createDataFrame([], "seq string"), spark.createDataFrame([], kind))
    parts = ["ACGTTGCAACGGATCCTTAGACCA" * 3, "GGCATTACCGATAGGCTTAACGTC" * 3]
    target = spark.createDataFrame([(RD.TARGET_PATH, i, "t", s) for i, s in enumerate(parts)], kind)
    scored = RD.score_reads(spark.createDataFrame([(s,) for s in parts], "seq string"), target)
    assert all(r.passed for r in scored.collect())


def test_reads_are_scored_once_for_all_that_follows(spark):
    target = "ACGTTGCAACGGATCCTTAGACCA" * 3
    genomes = spark.createDataFrame([(RD.TARGET_PATH, 0, "t", target)], "path string, record_idx long, header string, seq string")
    rows = [("u", "a", 0, 0, target), ("u", "b", 0, 1, "A" * 72), ("u", "b", 0, 2, target), ("u", "b", 1, 1, "A" * 72), ("u", "b", 1, 2, "A" * 72)]
    kept = RD.kept_templates(spark.createDataFrame(rows, "sheet_id string, sample_name string, read_idx long, mate int, seq string"), genomes)
    assert sorted(map(tuple, kept.collect())) == [("u", "a", 0, True), ("u", "b", 0, True), ("u", "b", 1, False)]
    assert "ArrowEvalPython" not in kept._jdf.queryExecution().toString()


def test_a_read_offered_twice_is_written_twice(spark, tmp_path):
    from seqintake.plans.submission_jobs import Cleaning
    offered = spark.createDataFrame([("u", "a", i, 0, "r", "ACGT", "IIII") for i in (0, 0, 1)],
                                    "sheet_id string, sample_name string, read_idx long, mate int, name string, seq string, qual string")
    templates = offered.select("sheet_id", "sample_name", "read_idx", F.lit(True).alias("kept"))
    rows = spark.createDataFrame([("u", "a", "single_fastq")], "sheet_id string, sample_name string, layout string")
    names = spark.createDataFrame([("u", "a", "x")], "sheet_id string, sample_name string, anon_sample_name string")
    [file] = Cleaning(rows, offered, templates, templates).write(names, str(tmp_path)).collect()
    assert file.n_records == 3


def test_small_files_are_decoded_together(tmp_path):
    import pyarrow as pa
    import pytest
    from seqintake.sources import fastq
    blocks = []
    for i in range(5):
        (tmp_path / f"{i}.gz").write_bytes(gzip.compress(b"".join(b"@%d\nACGT\n+\nIIII\n" % n for n in range(i + 1))))
        blocks.append({"path": f"{tmp_path}/{i}.gz", "sheet_id": "u", "sample_name": f"s{i}", "mate": 0, "start": 0, "size": None, "lines_before": 0})
    [batch] = fastq._decode(iter([pa.RecordBatch.from_pylist(blocks)]))
    assert [(r["sample_name"], r["read_idx"], r["name"]) for r in batch.to_pylist()] == [(f"s{i}", n, str(n)) for i in range(5) for n in range(i + 1)]
    (tmp_path / "3.gz").write_bytes(gzip.compress(b"@0\nACGT\n+\nIIII\n@1\nACGT\n+\nIII\n"))
    with pytest.raises(ValueError, match="3.gz: record 1 has not as many"):
        list(fastq._decode(iter([pa.RecordBatch.from_pylist(blocks)])))
