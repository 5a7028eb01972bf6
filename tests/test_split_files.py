"""Large files are read by many tasks with the same rows. All reads and genomes are made up for the test."""

import gzip
import random
import struct

import pytest

from seqintake.sinks.fastq import write_fastq
from seqintake.sources.bam import BASES, read_bam, record_blocks
from seqintake.sources.blocks import blocks
from seqintake.sources.fasta import read_fasta
from seqintake.sources.fastq import read_fastq

DRAW = random.Random(12)


def bases(n, letters="ACGTN"):
    return "".join(DRAW.choices(letters, k=n))


def in_members(data, cuts):
    """``data`` as gzip members cut at random places."""
    at = [0, *sorted(DRAW.sample(range(1, len(data)), cuts)), len(data)]
    return b"".join(gzip.compress(data[a:b], mtime=0) for a, b in zip(at[:-1], at[1:]))


@pytest.mark.parametrize("cuts", [0, 25])
def test_fastq_blocks_give_the_reads_of_the_whole_file(spark, tmp_path, cuts):
    reads = [(f"@{i} {DRAW.choice(['@', '+'])}", s, "@+>I"[i % 4] * len(s)) for i, s in enumerate(bases(DRAW.randrange(1, 300)) for _ in range(700))]
    text = "".join(f"@{n}\n{s}\n+\n{q}\n" for n, s, q in reads).encode()
    (tmp_path / "a b.fastq.gz").write_bytes(in_members(text, cuts))
    files = spark.createDataFrame([(f"{tmp_path}/a b.fastq.gz", "u", "s", 0)], "path string, sheet_id string, sample_name string, mate int")
    found = read_fastq(files, 5000).collect()
    assert [(r.name, r.seq, r.qual) for r in sorted(found, key=lambda r: r.read_idx)] == reads and {r.read_idx for r in found} == set(range(700))
    if cuts:
        assert blocks(files.selectExpr("path AS uri"), 5000).count() > 5


def test_files_of_the_fastq_writer_are_split(spark, tmp_path):
    rows = [("u", "s", i, 0, f"r{i}", bases(100), "I" * 100) for i in range(500)]
    reads = spark.createDataFrame(rows, "sheet_id string, sample_name string, read_idx long, mate int, name string, seq string, qual string")
    files = write_fastq(reads, str(tmp_path), chunk_reads=50)
    assert blocks(files.selectExpr("path AS uri"), 4000).count() > 4
    assert sorted(map(tuple, read_fastq(files, 4000).select("read_idx", "name", "seq").collect())) == [(r[2], r[4], r[5]) for r in rows]


@pytest.mark.parametrize("packed", [False, True])
def test_fasta_blocks_give_the_records_of_the_whole_file(spark, tmp_path, packed):
    records = [(f"record {i} >", bases(DRAW.choice([0, 5, 700, 9000]), "ACGTacgt")) for i in range(40)]
    text = "\r\n".join(line for h, s in records for line in (f">{h}", *(s[i:i + 60] for i in range(0, len(s), 60)), "")).encode()
    folder = tmp_path / "x" / "data x" / "x"
    folder.mkdir(parents=True)
    (folder / "a b.fasta").write_bytes(in_members(text, 20) if packed else text)
    found = read_fasta(spark, str(tmp_path / "x"), 3000).collect()
    assert {r.path for r in found} == {"data x/x/a b.fasta"}
    assert [(r.header, r.seq) for r in sorted(found, key=lambda r: r.record_idx)] == records and len({r.record_idx for r in found}) == 40


def alignment(name, flag, seq, qual, cigar):
    codes = [BASES.index(b) for b in seq] + [0]
    packed = bytes(codes[i] << 4 | codes[i + 1] for i in range(0, len(seq), 2))
    quality = b"\xff" * len(seq) if qual == "*" else bytes(ord(q) - 33 for q in qual)
    body = struct.pack("<iiBBHHHiiii", -1, -1, len(name) + 1, 0, 0, cigar, flag, len(seq), -1, -1, 0) + name.encode() + b"\0" + b"\1\0\0\0" * cigar + packed + quality
    return struct.pack("<i", len(body)) + body


def test_bam_blocks_give_the_records_of_the_whole_file(spark, tmp_path):
    records = []
    for i in range(600):
        seq = bases(20_000 if i == 300 else DRAW.randrange(0, 200))
        records.append((f"read{i}", DRAW.randrange(4096), seq, "*" if i % 7 == 0 else "".join(chr(33 + DRAW.randrange(60)) for _ in seq)))
    # The last record's name hides what looks like further records inside a record.
    decoy = b"".join(alignment("decoy", 0, "ACGT", "IIII", 0) for _ in range(8))
    hidden = alignment("outer", 5, "A", "I", 0) + decoy
    hidden = struct.pack("<i", len(hidden) - 4) + hidden[4:]
    text = b"BAM\1" + struct.pack("<i", 5) + b"@HD\n\n" + struct.pack("<ii", 1, 4) + b"chr\0" + struct.pack("<i", 9)
    text += b"".join(alignment(*r, i % 3) for i, r in enumerate(records)) + hidden * 200
    (tmp_path / "a.bam").write_bytes(in_members(text, 60))
    files = spark.createDataFrame([("org/a.bam", f"{tmp_path}/a.bam")], "path string, uri string")
    assert record_blocks(files, 4000).count() > 10
    found = sorted(read_bam(files, 4000).collect(), key=lambda r: r.record_idx)
    assert [r.record_idx for r in found] == list(range(800)) == [r.record_idx for r in sorted(read_bam(files).collect(), key=lambda r: r.record_idx)]
    assert [(r.qname, r.flag, r.seq, r.qual) for r in found] == [
        (n, f, s or "*", q or "*") for n, f, s, q in records] + [("outer", 5, "A", "I")] * 200
