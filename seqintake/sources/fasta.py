"""Decoding plain or gzip FASTA files into one row per record."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqintake.sources.blocks import RANGE_BYTES, blocks, open_at, owned_lines

PIECES = "uri string, start long, record long, at long, header string, seq string, whole boolean"


def _filled(block) -> Iterator[tuple[int, list[str]]]:
    size = None if pd.isna(block.size_) else int(block.size_)
    with open_at(block.uri, block.start) as stream:
        for number, lines in owned_lines(stream, block.start, size, block.lines_before):
            yield number, [line.decode().rstrip("\r") for line in lines]


def _count_headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        counts = [sum(line.startswith(">") for _, lines in _filled(block) for line in lines) for block in pdf.itertuples(index=False)]
        yield pdf[["uri", "start"]].assign(headers=counts)


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cuts runs of lines at headers. A piece is whole if its record starts and ends in the same run."""
    for pdf in batches:
        for block in pdf.itertuples(index=False):
            record = 0  # headers of this block so far; lines before the first belong to the last record of an earlier block
            for number, lines in _filled(block):
                cuts = [i for i, line in enumerate(lines) if line.startswith(">")]
                pieces = [(record, number, None, "".join(lines[:cuts[0] if cuts else None]), False)]
                for i, end in zip(cuts, [*cuts[1:], None]):
                    record += 1
                    pieces.append((record, number + i, lines[i][1:], "".join(lines[i + 1:end]), end is not None))
                yield pd.DataFrame([(block.uri, block.start, *piece) for piece in pieces if piece[2] is not None or piece[3]],
                                   columns=["uri", "start", "record", "at", "header", "seq", "whole"])


def read_fasta(spark: SparkSession, root: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every FASTA record of the files below ``root``: ``path, record_idx, header, seq``.

    ``path`` is relative to ``root``; ``record_idx`` counts records from 0
    within a file. Blank lines are ignored and the case of bases is kept. Files
    beyond ``range_bytes`` are read in blocks by several tasks, and only records
    that don't lie within one run of lines are put together afterwards.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    base = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toString()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select(F.col("path").alias("uri"))
    parts = blocks(files, range_bytes).withColumnRenamed("size", "size_").repartition(max(1, spark.sparkContext.defaultParallelism), "uri", "start")
    counts = parts.filter("NOT (start = 0 AND last)").mapInPandas(_count_headers, "uri string, start long, headers long")
    before = counts.select("uri", "start", (F.sum("headers").over(Window.partitionBy("uri").orderBy("start")) - F.col("headers")).alias("before"))
    pieces = parts.mapInPandas(_parse, PIECES).join(before, ["uri", "start"], "left").withColumn(
        "record_idx", F.coalesce("before", F.lit(0)) + F.col("record") - 1).filter("record_idx >= 0")
    joined = pieces.filter("NOT whole").groupBy("uri", "record_idx").agg(
        F.max("header").alias("header"), F.array_sort(F.collect_list(F.struct("at", "seq"))).alias("parts")) \
        .select("uri", "record_idx", "header", F.array_join(F.col("parts.seq"), "").alias("seq"))
    records = pieces.filter("whole").select("uri", "record_idx", "header", "seq").unionByName(joined)
    return records.select(F.substring("uri", len(base) + 2, 1 << 20).alias("path"), "record_idx", "header", "seq")
