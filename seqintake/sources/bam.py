"""Decoding BAM files into an alignments table.

A BAM file is a series of gzip members; the decompressed stream holds a header
and then length-prefixed alignment records. Only the fields the intake needs are
decoded: read name, flag, bases and qualities.

Large files are read in blocks of members. Records don't start where members do,
so each task looks for the first offset from which a chain of plausible records
runs, and the guess is accepted only if the block before ends exactly there.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqintake.session import materialize
from seqintake.sources.blocks import RANGE_BYTES, blocks, open_at

# Base codes of the 4-bit packed sequence, values 0..15 in order.
BASES = "=ACMGRSVTWYHKDBN"
BATCH_BYTES = 4 << 20
FIXED = 36  # bytes of a record before its name, the length prefix included
ALIGNMENT_SCHEMA = "path string, record_idx long, qname string, flag int, seq string, qual string"
BLOCKS = "uri string, start long, size long, first long, over long, records long"

_LETTERS = np.frombuffer(BASES.encode(), np.uint8)


def _read_exact(stream: BinaryIO, n: int) -> bytes:
    data = stream.read(n)
    if len(data) != n:
        raise ValueError("truncated BAM stream")
    return data


def _header_size(stream: BinaryIO) -> int:
    """Reads the header and returns its length."""
    if _read_exact(stream, 4) != b"BAM\x01":
        raise ValueError("not a BAM stream")
    (text,) = struct.unpack("<i", _read_exact(stream, 4))
    _read_exact(stream, text)
    (references,) = struct.unpack("<i", _read_exact(stream, 4))
    size = 12 + text
    for _ in range(references):
        (name,) = struct.unpack("<i", _read_exact(stream, 4))
        _read_exact(stream, name + 4)
        size += 8 + name
    return size


def _plausible(data: bytes, at: int) -> int | None:
    """Where the record at ``at`` ends, if its fields agree with each other."""
    size, ref, pos, name, _, _, cigar, _, seq = struct.unpack_from("<iiiBBHHHi", data, at)
    if ref < -1 or pos < -1 or name < 2 or seq < 0 or size < FIXED - 4 + name + 4 * cigar + (seq + 1) // 2 + seq:
        return None
    text = data[at + FIXED:at + FIXED + name]
    return at + 4 + size if len(text) < name or text[-1] == 0 and all(32 < c < 127 for c in text[:-1]) else None


def _guess(stream: BinaryIO, chain: int = 5) -> int:
    """The first offset from which plausible records follow each other."""
    data, wanted = b"", 1 << 20
    while True:
        more = stream.read(wanted - len(data))
        data += more
        for first in range(len(data) - FIXED):
            at = first
            for _ in range(chain):
                at = _plausible(data, at)
                if at is None or at + FIXED > len(data):
                    break
            if at is not None and (at + FIXED <= len(data) or not more or at < len(data)):
                return first
        if not more:
            return len(data)
        wanted *= 4


def _walked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts the records that start in each block, and how far the last one reaches beyond it."""
    for pdf in batches:
        out = []
        for block in pdf.itertuples(index=False):
            with open_at(block.uri, block.start) as stream:
                if not block.start:
                    first = at = _header_size(stream)
                elif pd.isna(block.first):
                    first = _guess(stream)
                    stream.close()
                    stream = open_at(block.uri, block.start)
                    _skip(stream, min(first, block.size))
                    at = first
                else:
                    first = at = int(block.first)
                    _skip(stream, min(first, block.size))
                count = 0
                while at < block.size:
                    head = stream.read(4)
                    if not head:
                        break
                    (size,) = struct.unpack("<i", head)
                    at, count = at + 4 + size, count + 1
                    if at < block.size:
                        _skip(stream, size)
            out.append((block.uri, block.start, block.size, first, at - block.size, count))
        yield pd.DataFrame(out, columns=["uri", "start", "size", "first", "over", "records"])


def _skip(stream: BinaryIO, n: int) -> None:
    while n > 0 and (data := stream.read(min(n, BATCH_BYTES))):
        n -= len(data)


def record_blocks(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Where the records of each block start and how many come before: ``uri, start, size, first, before``."""
    parts = blocks(files, range_bytes)
    order = Window.partitionBy("uri").orderBy("start")
    n = max(1, files.sparkSession.sparkContext.defaultParallelism)
    unknown = F.lit(None).cast("long")
    walked = materialize(parts.filter("size IS NOT NULL").select("uri", "start", "size", unknown.alias("first"))
                         .repartition(n, "uri", "start").mapInPandas(_walked, BLOCKS), "bam-blocks")
    while True:
        expected = walked.withColumn("expected", F.lag("over").over(order))
        wrong = expected.filter("expected IS NOT NULL AND expected != first")
        if wrong.isEmpty():
            break
        again = wrong.select("uri", "start", "size", F.col("expected").alias("first")).repartition(n, "uri", "start").mapInPandas(_walked, BLOCKS)
        walked = materialize(walked.join(wrong.select("uri", "start"), ["uri", "start"], "left_anti").unionByName(again), "bam-blocks")
    counted = walked.select("uri", "start", "size", "first", (F.sum("records").over(order) - F.col("records")).alias("before"))
    whole = parts.filter("size IS NULL").select("uri", "start", "size", unknown.alias("first"), F.lit(0).cast("long").alias("before"))
    return counted.unionByName(whole)


def _slices(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of all slices its slice's start and its place in the slice."""
    ends = np.cumsum(lengths)
    return np.repeat(starts, lengths), np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)


def _strings(text: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(text.astype(np.uint8).tobytes())).cast(pa.string())


def _number(data: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    return sum(data[at + i].astype(np.int64) << (8 * i) for i in range(width))


def _decoded(data: np.ndarray, starts: np.ndarray) -> dict[str, pa.Array]:
    """The fields of the records at ``starts``, for all of them at once."""
    name, cigar, flag, bases = data[starts + 12].astype(np.int64), _number(data, starts + 16, 2), _number(data, starts + 18, 2), _number(data, starts + 20, 4)
    names, place = _slices(starts + FIXED, name - 1)
    seq_at = starts + FIXED + name + 4 * cigar
    base, i = _slices(seq_at, bases)
    packed = data[base + i // 2]
    seq = _LETTERS[np.where(i % 2, packed & 15, packed >> 4)]
    qual_at = seq_at + (bases + 1) // 2
    quals, j = _slices(qual_at, bases)
    scores = data[quals + j]
    absent = (bases == 0) | (data[np.minimum(qual_at, len(data) - 1)] == 0xFF)
    return {"qname": _strings(data[names + place], name - 1), "flag": pa.array(flag.astype(np.int32)),
            "seq": pc.if_else(pa.array(bases == 0), "*", _strings(seq, bases)),
            "qual": pc.if_else(pa.array(absent), "*", _strings(np.minimum(scores, 93) + 33, bases))}


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            with open_at(block["uri"], block["start"]) as stream:
                at = block["first"] if block["start"] else _header_size(stream)
                if block["start"]:
                    _skip(stream, at)
                number, data, more = block["before"], b"", True
                while more:
                    text = stream.read(BATCH_BYTES)
                    data, more = data + text, bool(text)
                    starts, place = [], 0
                    while place + 4 <= len(data) and (block["size"] is None or at < block["size"]):
                        end = place + 4 + int.from_bytes(data[place:place + 4], "little", signed=True)
                        if end > len(data):
                            break
                        starts.append(place)
                        at, place = at + end - place, end
                    if starts:
                        fields = _decoded(np.frombuffer(data, np.uint8), np.array(starts))
                        yield pa.RecordBatch.from_pydict({"path": pa.array([block["path"]] * len(starts)),
                                                          "record_idx": np.arange(number, number + len(starts)), **fields})
                        number += len(starts)
                    data = data[place:]
                    if block["size"] is not None and at >= block["size"]:
                        break
                else:
                    if data:
                        raise ValueError(f"{block['uri']}: truncated BAM record")


def read_bam(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Alignments of BAM files: ``path, record_idx, qname, flag, seq, qual``.

    ``files`` lists ``path`` (the name reported) and ``uri`` (where the file
    is stored). Files beyond ``range_bytes`` are decoded by several tasks.
    ``record_idx`` is the record's position in the file.
    """
    parts = files.select("path", "uri").join(record_blocks(files, range_bytes), "uri")
    n = max(1, files.sparkSession.sparkContext.defaultParallelism)
    return parts.repartition(n, "uri", "start").mapInArrow(_decode, ALIGNMENT_SCHEMA)
