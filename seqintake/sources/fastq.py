"""Decoding gzip FASTQ files into one row per read."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqintake.sources.blocks import RANGE_BYTES, blocks, open_at, owned_lines

READ_SCHEMA = ("sheet_id string, sample_name string, read_idx long, mate int, name string, seq string, "
               "qual string")
BATCH_BYTES = 1 << 20


def _reads(runs: list[tuple[dict, int, list[bytes]]]) -> pa.RecordBatch:
    """The reads of runs of lines, four to a read; anything else is an error.

    A run is the file it comes from, the number of its first read there and its lines.
    """
    sizes = np.array([len(lines) // 4 for _, _, lines in runs])
    ends = np.cumsum(sizes)
    run = np.repeat(np.arange(len(runs)), sizes)
    number = np.arange(len(run)) + np.repeat([first for _, first, _ in runs] - (ends - sizes), sizes)
    every = [line for _, _, lines in runs for line in lines]
    header, seq, plus, qual = (pc.utf8_rtrim(pa.array(every[i::4], pa.binary()).cast(pa.string()), "\r") for i in range(4))
    for bad, problem in ((pc.invert(pc.and_(pc.starts_with(header, "@"), pc.starts_with(plus, "+"))), "is malformed"),
                         (pc.not_equal(pc.binary_length(seq), pc.binary_length(qual)), "has not as many qualities as bases")):
        at = pc.index(bad, True).as_py()
        if at >= 0:
            raise ValueError(f"{runs[run[at]][0]['path']}: record {number[at]} {problem}")
    of = lambda name, kind: pa.array([file[name] for file, _, _ in runs], kind).take(pa.array(run))
    return pa.RecordBatch.from_pydict({
        "sheet_id": of("sheet_id", pa.string()), "sample_name": of("sample_name", pa.string()), "read_idx": pa.array(number, pa.int64()),
        "mate": of("mate", pa.int32()), "name": pc.utf8_slice_codeunits(header, 1), "seq": seq, "qual": qual})


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads of all blocks; those of small files share a batch, since a batch costs as much as many reads."""
    waiting, size = [], 0
    for batch in batches:
        for block in batch.to_pylist():
            with open_at(block["path"], block["start"]) as stream:
                for number, lines in owned_lines(stream, block["start"], block["size"], block["lines_before"], group=4):
                    if len(lines) % 4:
                        raise ValueError(f"{block['path']}: truncated or malformed record {(number + len(lines)) // 4}")
                    waiting.append((block, number // 4, lines))
                    size += sum(map(len, lines))
                    if size >= BATCH_BYTES:
                        yield _reads(waiting)
                        waiting, size = [], 0
    if waiting:
        yield _reads(waiting)


def read_fastq(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Reads of gzip FASTQ files: ``sheet_id, sample_name, read_idx, mate, name, seq, qual``.

    ``files`` lists ``path, sheet_id, sample_name, mate``. Files beyond
    ``range_bytes`` that consist of several gzip members, such as those of
    ``write_fastq``, are read by several tasks. ``read_idx`` counts a file's
    records from 0. A truncated record fails the task instead of producing a row.
    """
    named = files.select("path", "sheet_id", "sample_name", "mate")
    parts = named.join(blocks(files.select(F.col("path").alias("uri")), range_bytes).withColumnRenamed("uri", "path"), "path")
    n = max(1, files.sparkSession.sparkContext.defaultParallelism)
    return parts.filter("lines IS NULL OR lines > 0").repartition(n, "path", "start").mapInArrow(_decode, READ_SCHEMA)
