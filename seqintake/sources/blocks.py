"""Splitting large text and gzip files into blocks that tasks can read on their own.

Plain files are cut anywhere. A gzip file may consist of many members, each of
which can be decompressed by itself: files that ``write_fastq`` wrote, BAM files
and everything compressed by bgzip do. Tasks look for members in equal ranges of
a file, and those found in one range make a block. A gzip file of one member
stays one block.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqintake.sinks.files import resolve

RANGE_BYTES = 32 << 20
READ_BYTES = 1 << 18
MAGIC = b"\x1f\x8b\x08"


def _is_gzip(uri: str) -> bool:
    files, path = resolve(uri)
    with files.open_input_stream(path, compression=None) as stream:
        return stream.read(len(MAGIC)) == MAGIC


def open_at(uri: str, start: int) -> BinaryIO:
    """The file's text from the block that begins at ``start`` to the file's end."""
    files, path = resolve(uri)
    stream = files.open_input_file(path)
    zipped = stream.read(len(MAGIC)) == MAGIC
    stream.seek(start)
    return gzip.GzipFile(fileobj=stream) if zipped else io.BufferedReader(stream)


def members(stream: BinaryIO, at: int, end: int) -> Iterator[tuple[int, int, int]]:
    """Size and number of line ends of each gzip member that starts from ``at`` to before ``end``, and where the next one starts."""
    stream.seek(at)
    data = stream.read(READ_BYTES)
    while data and at < end:
        member, size, lines = zlib.decompressobj(31), 0, 0
        while not member.eof:
            if not data:
                raise EOFError("truncated gzip member")
            text = member.decompress(data)
            size, lines = size + len(text), lines + text.count(b"\n")
            at += len(data) - len(member.unused_data)
            data = member.unused_data or stream.read(READ_BYTES)
        yield size, lines, at


def _first_member(stream: BinaryIO, at: int, end: int) -> int | None:
    """Where the first gzip member from ``at`` to before ``end`` starts; bytes that only look like one don't decompress."""
    while at < end:
        stream.seek(at)
        data = stream.read(min(READ_BYTES, end - at) + len(MAGIC) - 1)
        found = data.find(MAGIC)
        if found < 0:
            at += max(1, len(data) - len(MAGIC) + 1)
            continue
        at += found
        try:
            next(members(stream, at, at + 1))
            return at
        except (zlib.error, EOFError, StopIteration):
            at += 1
    return None


def _measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The block of each range: its place in the file, the size of its text and its number of line ends."""
    for pdf in batches:
        blocks = []
        for row in pdf.itertuples(index=False):
            files, path = resolve(row.uri)
            with files.open_input_file(path) as stream:
                if not _is_gzip(row.uri):
                    stream.seek(row.start)
                    left, lines = row.end - row.start, 0
                    while left and (data := stream.read(min(left, READ_BYTES))):
                        left, lines = left - len(data), lines + data.count(b"\n")
                    blocks.append((row.uri, row.length, row.start, row.end, row.end - row.start, lines))
                    continue
                start = _first_member(stream, row.start, row.end) if row.start else 0
                if start is not None:
                    found = list(members(stream, start, row.end))
                    if found:
                        blocks.append((row.uri, row.length, start, found[-1][2], sum(m[0] for m in found), sum(m[1] for m in found)))
        yield pd.DataFrame(blocks, columns=["uri", "length", "start", "next", "size", "lines"])


def _lengths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        found = [resolve(uri) for uri in pdf["uri"]]
        yield pdf.assign(length=[files.get_file_info(path).size or 0 for files, path in found])


def blocks(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The blocks of all files that ``files`` lists by ``uri``: ``uri, start, size, lines, lines_before, last``.

    ``size`` is the length of a block's text and ``lines_before`` the number of
    line ends in the file's earlier blocks. Files within one range aren't
    measured: they are one block whose ``size`` and ``lines`` are null. If the
    blocks of a file don't join up, the file is one block too.
    """
    parallel = max(1, files.sparkSession.sparkContext.defaultParallelism)
    sized = files.select("uri").distinct().repartition(parallel, "uri").mapInPandas(_lengths, "uri string, length long")
    ranges = sized.filter(F.col("length") > range_bytes).select(
        "uri", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    measured = ranges.withColumn("end", F.least("length", F.col("start") + range_bytes)).repartition(parallel, "uri", "start") \
        .mapInPandas(_measured, "uri string, length long, start long, next long, size long, lines long")
    order = Window.partitionBy("uri").orderBy("start")  # one row per range of a file
    chained = measured.withColumns({
        "joined": F.col("start") == F.coalesce(F.lag("next").over(order), F.lit(0)),
        "lines_before": F.sum("lines").over(order) - F.col("lines"), "last": F.lead("start").over(order).isNull()})
    joined = F.min("joined").over(Window.partitionBy("uri")) & (F.max("next").over(Window.partitionBy("uri")) == F.col("length"))
    judged = chained.withColumn("joined", joined)
    whole = sized.filter(F.col("length") <= range_bytes).select("uri").unionByName(judged.filter("NOT joined").select("uri").distinct())
    unknown = F.lit(None).cast("long")
    return judged.filter("joined").select("uri", "start", "size", "lines", "lines_before", "last").unionByName(
        whole.select("uri", F.lit(0).cast("long").alias("start"), unknown.alias("size"), unknown.alias("lines"),
                     F.lit(0).cast("long").alias("lines_before"), F.lit(True).alias("last")))


def owned_lines(stream: BinaryIO, start: int, size: int | None, lines_before: int, group: int = 1) -> Iterator[tuple[int, list[bytes]]]:
    """The lines of a block in runs, each with the number of its first line.

    A line belongs to the block that holds the line end before it, so the last
    one may reach into the next block. Runs hold whole groups of ``group`` lines,
    and a group belongs to the block of its first line.
    """
    at, number = 0, 0
    if start:
        at, number = len(stream.readline()), lines_before + 1
        while number % group and at <= size:
            at, number = at + len(stream.readline()), number + 1
    waiting: list[bytes] = []
    while size is None or at <= size:
        text = stream.read(READ_BYTES * 8 if size is None else min(READ_BYTES * 8, size - at))
        text += stream.readline()
        if not text:
            break
        at += len(text)
        waiting += text.removesuffix(b"\n").split(b"\n")
        whole = len(waiting) // group * group
        if whole:
            yield number, waiting[:whole]
            number, waiting = number + whole, waiting[whole:]
    if waiting:
        waiting += [line for line in (stream.readline() for _ in range(group - len(waiting))) if line]
        yield number, [line.removesuffix(b"\n") for line in waiting]
