"""Writing reads as gzip FASTQ files, one per sample and mate.

A file is written in two distributed steps so that no task holds a whole
sample, however many reads it has:

1. reads are hash-partitioned by (file, chunk of ``read_idx``), sorted, and
   each chunk is compressed as its own gzip member; a task appends its members
   to one part file, so many small samples don't make many small parts;
2. per file, the members are concatenated in chunk order (a byte copy, no
   recompression) under a temporary name, digested on the way, and renamed.

A concatenation of gzip members is itself a valid gzip file. Chunk borders
depend only on ``read_idx`` and the gzip header carries no time or name, so
writing the same reads twice gives identical bytes.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqintake.session import materialize
from seqintake.sinks.files import COPY_BLOCK, join, resolve

KEY = ["sheet_id", "sample_name", "mate"]
CHUNK_READS = 50_000
GZIP_LEVEL = 6
NO_RECORDS = gzip.compress(b"", mtime=0)

CHUNK = [*KEY, "file_name", "chunk"]
PART_SCHEMA = ("sheet_id string, sample_name string, mate int, file_name string, chunk long, "
               "part string, start long, length long, n_records long")
PART_TYPES = pa.schema([("sheet_id", pa.string()), ("sample_name", pa.string()), ("mate", pa.int32()), ("file_name", pa.string()),
                        ("chunk", pa.int64()), ("part", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("n_records", pa.int64())])
FILE_SCHEMA = ("sheet_id string, sample_name string, mate int, path string, n_records long, n_bytes long, "
               "md5 string, sha256 string, started_at timestamp, completed_at timestamp")


def default_file_name():
    """A name unique per (sheet, sample, mate), free of the local names' characters."""
    key = F.concat_ws("\u0001", F.col("sheet_id"), F.col("sample_name"), F.col("mate").cast("string"))
    return F.concat(F.substring(F.sha2(key, 256), 1, 32), F.lit(".fastq.gz"))


def _texts(batch: pa.RecordBatch) -> tuple[memoryview, np.ndarray]:
    """The FASTQ text of all reads of ``batch``, and where each read's begins and the last one's ends."""
    name, seq, qual = (batch[c].cast(pa.large_string()) for c in ("name", "seq", "qual"))
    at, end, plus, none = (pa.scalar(x, pa.large_string()) for x in ("@", "\n", "\n+\n", ""))
    text = pc.binary_join_element_wise(at, name, end, seq, plus, qual, end, none)
    if text.null_count:
        raise ValueError("a read lacks its name, bases or qualities")
    return memoryview(text.buffers()[2]), np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]


def _runs(batch: pa.RecordBatch) -> list[int]:
    """Where each run of rows of one chunk begins, and where the last one ends."""
    changes = np.zeros(len(batch) - 1, bool)
    for name in CHUNK:
        codes = batch[name].dictionary_encode("encode").indices.to_numpy()
        changes |= codes[1:] != codes[:-1]
    return [0, *(np.flatnonzero(changes) + 1).tolist(), len(batch)]


def _part_writer(parts_root: str):
    """Compresses each chunk as a gzip member; all those of a task go to one file."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve(parts_root)
        part, stream, gz, done = f"{root}/{uuid.uuid4().hex}.gz", None, None, []

        def close() -> None:
            gz.close()
            done[-1]["length"] = stream.tell() - done[-1]["start"]

        for batch in batches:
            if not len(batch):
                continue
            if stream is None:
                fs.create_dir(root, recursive=True)
                stream = fs.open_output_stream(part, compression=None)
            (text, at), runs = _texts(batch), _runs(batch)
            keys = batch.select(CHUNK).take(pa.array(runs[:-1])).to_pylist()
            for key, first, last in zip(keys, runs, runs[1:]):
                if not done or any(done[-1][c] != key[c] for c in CHUNK):
                    if done:
                        close()
                    done.append({**key, "part": part, "start": stream.tell(), "n_records": 0})
                    gz = gzip.GzipFile(filename="", mode="wb", fileobj=stream, mtime=0, compresslevel=GZIP_LEVEL)
                gz.write(text[at[first]:at[last]])
                done[-1]["n_records"] += last - first
        if done:
            close()
            stream.close()
            yield pa.RecordBatch.from_pylist(done, schema=PART_TYPES)
    return write


def _assembler(out_root: str):
    def assemble(batches):
        fs, root = resolve(out_root)
        parts, folders, rows = {}, set(), []
        with ExitStack() as opened:
            for pdf in batches:
                for r in pdf.itertuples(index=False):
                    started = pd.Timestamp.now(tz="UTC")
                    final = f"{root}/{r.file_name}"
                    tmp = f"{final}.tmp-{uuid.uuid4().hex}"
                    if (folder := final.rsplit("/", 1)[0]) not in folders:
                        fs.create_dir(folder, recursive=True)
                        folders.add(folder)
                    md5, sha, n = hashlib.md5(), hashlib.sha256(), 0
                    with fs.open_output_stream(tmp, compression=None) as out:
                        for block in _blocks(r.parts, parts, lambda path: opened.enter_context(fs.open_input_file(path))):
                            out.write(block)
                            md5.update(block)
                            sha.update(block)
                            n += len(block)
                    fs.move(tmp, final)
                    rows.append((r.sheet_id, r.sample_name, r.mate, join(out_root, r.file_name),
                                 int(sum(p["n_records"] for p in r.parts)), n, md5.hexdigest(), sha.hexdigest(),
                                 started, pd.Timestamp.now(tz="UTC")))
        if rows:
            yield pd.DataFrame(rows, columns=["sheet_id", "sample_name", "mate", "path", "n_records", "n_bytes",
                                              "md5", "sha256", "started_at", "completed_at"])
    return assemble


def _blocks(members, parts: dict, opened) -> Iterator[bytes]:
    """The bytes of a file's gzip members in turn; part files stay open in ``parts``."""
    if not len(members):
        yield NO_RECORDS
    for m in members:
        if m["part"] not in parts:
            parts[m["part"]] = opened(m["part"])
        for at in range(m["start"], m["start"] + m["length"], COPY_BLOCK):
            yield parts[m["part"]].read_at(min(COPY_BLOCK, m["start"] + m["length"] - at), at)


def compressed_parts(reads: DataFrame, parts_root: str, chunk_reads: int) -> DataFrame:
    """Compress ``reads``, once, in chunks that become gzip members; says where below ``parts_root`` each chunk lies."""
    r = reads.withColumn("chunk", F.floor(F.col("read_idx") / F.lit(chunk_reads)).cast("long"))
    n = max(1, reads.sparkSession.sparkContext.defaultParallelism)
    ordered = r.repartition(n, "file_name", "chunk").sortWithinPartitions("file_name", "chunk", "read_idx")
    return materialize(ordered.mapInArrow(_part_writer(parts_root), PART_SCHEMA), "fastq-parts")


def write_fastq(reads: DataFrame, out_root: str, file_name=None, chunk_reads: int = CHUNK_READS,
                expected: DataFrame | None = None) -> DataFrame:
    """Write one gzip FASTQ per (sheet_id, sample_name, mate) below ``out_root``.

    ``reads`` holds ``sheet_id, sample_name, mate, read_idx, name, seq,
    qual``; ``file_name`` is an optional column expression naming each file
    relative to ``out_root`` (default: a digest of the key). Records follow
    ``read_idx`` order. ``expected`` lists ``sheet_id, sample_name, mate,
    file_name`` of files to write even if they get no records. Returns the
    written files with record counts, sizes, MD5/SHA-256 digests and the times
    between which each was put together. The write runs when this function is
    called; the result is a small table of files.
    """
    spark = reads.sparkSession
    name = file_name if file_name is not None else default_file_name()
    n = max(1, spark.sparkContext.defaultParallelism)
    parts_root = join(out_root, "_parts", uuid.uuid4().hex)
    parts = compressed_parts(reads.select(*KEY, "read_idx", "name", "seq", "qual", name.alias("file_name")), parts_root, chunk_reads)
    per_file = parts.groupBy(*KEY, "file_name").agg(
        F.array_sort(F.collect_list(F.struct("chunk", "part", "start", "length", "n_records"))).alias("parts"))
    if expected is not None:
        missing = expected.join(per_file, KEY, "left_anti").select(*KEY, "file_name")
        none = F.array().cast(per_file.schema["parts"].dataType)
        per_file = per_file.unionByName(missing.withColumn("parts", none))
    written = per_file.repartition(n, "file_name").mapInPandas(_assembler(out_root), FILE_SCHEMA)
    path = join(out_root, "_files", uuid.uuid4().hex)
    written.write.parquet(path)
    fs, parts_path = resolve(parts_root)
    if fs.get_file_info(parts_path).type == pafs.FileType.Directory:
        fs.delete_dir(parts_path)
    return spark.read.parquet(path)
