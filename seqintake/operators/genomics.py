"""What reads and returned genomes say about the target genome: coverage and mutations.

Both compare with the whole target in every task, so it must be of a bounded
length, as those of viruses and bacteria are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqintake.functions.kmers import K, target_windows, window_codes
from seqintake.operators.reads import TARGET_PATH, target_sequence

LONGEST_TARGET = 20_000_000
BASES = np.frombuffer(b"ACGT", np.uint8)


def single_target(genomes: DataFrame, path: str = TARGET_PATH) -> str:
    """The target's only record, in capitals; an error if there are several or it is too long to send to every task."""
    found = target_sequence(genomes, path).select(F.upper("seq").alias("seq"))
    sizes = [r.n for r in found.select(F.length("seq").alias("n")).take(2)]
    if len(sizes) != 1 or sizes[0] > LONGEST_TARGET:
        raise ValueError(f"{path} must hold one record of up to {LONGEST_TARGET} bases")
    return found.first().seq


def _covered_stretches(target: str):
    """For each read, the stretches of the target it covers: one more read from ``at`` on, one less behind them."""
    codes, places = target_windows(target)

    def of_read(seq: bytes) -> tuple[np.ndarray, np.ndarray]:
        own = np.unique(window_codes(seq))
        low, high = np.searchsorted(codes, own, "left"), np.searchsorted(codes, own, "right")
        counts = high - low
        hits = np.unique(places[np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())])
        if not len(hits):
            return hits, hits
        gaps = np.flatnonzero(np.diff(hits) > K)
        return hits[np.append(0, gaps + 1)], hits[np.append(gaps, len(hits) - 1)] + K

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stretches = [of_read(seq or b"") for seq in batch["seq"].cast(pa.binary()).to_pylist()]
            rows = np.repeat(np.arange(len(stretches)), [2 * len(starts) for starts, _ in stretches])
            at = np.concatenate([np.concatenate(s) for s in stretches] + [np.empty(0, np.int64)]).astype(np.int64)
            change = np.concatenate([np.repeat([1, -1], len(starts)) for starts, _ in stretches] + [np.empty(0, np.int64)]).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"sheet_id": batch["sheet_id"].take(pa.array(rows)), "sample_name": batch["sample_name"].take(pa.array(rows)),
                                              "at": at, "change": change})
    return run


def target_coverage(samples: DataFrame, reads: DataFrame, target: str) -> DataFrame:
    """How much of the target each sample's reads cover.

    ``samples`` lists ``sheet_id, sample_name``, ``reads`` their reads with
    ``seq``. A read covers every place of the target where 15 of its adjacent
    bases occur on either strand. Returns ``reads, covered, mean_depth,
    gap_start, gap_length`` per sample; the gap is the longest stretch that no
    read covers, the first of equals, from 1.
    """
    key, length = ["sheet_id", "sample_name"], len(target)
    counts = reads.groupBy(*key).agg(F.count("*").alias("reads"))
    changes = reads.select(*key, "seq").mapInArrow(_covered_stretches(target), "sheet_id string, sample_name string, at long, change long") \
        .groupBy(*key, "at").agg(F.sum("change").alias("change")).filter("change != 0")  # at most one row per place of the target
    start = samples.select(*key, F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("change"))
    order = Window.partitionBy(*key).orderBy("at")
    runs = start.unionByName(changes).groupBy(*key, "at").agg(F.sum("change").alias("change")).select(
        *key, "at", F.sum("change").over(order).alias("depth"), (F.coalesce(F.lead("at").over(order), F.lit(length)) - F.col("at")).alias("width"))
    gap = F.max(F.when((F.col("depth") == 0) & (F.col("width") > 0), F.struct("width", -F.col("at"))))
    found = runs.groupBy(*key).agg(F.sum(F.when(F.col("depth") > 0, F.col("width")).otherwise(0)).alias("covered"),
                                   F.sum(F.col("depth") * F.col("width")).alias("depths"), gap.alias("gap"))
    return found.join(counts, key, "left").select(
        *key, F.coalesce("reads", F.lit(0)).cast("long").alias("reads"), F.col("covered").cast("int"), (F.col("depths") / float(length)).alias("mean_depth"),
        (1 - F.col("gap.col2")).cast("int").alias("gap_start"), F.coalesce("gap.width", F.lit(0)).cast("int").alias("gap_length"))


def _differences(target: str):
    """For each genome, its mutated bases, and where stretches start and end that can't be read."""
    reference = np.frombuffer(target.encode(), np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at, alt, change = [], [], [], []
            for i, seq in enumerate(batch["seq"].cast(pa.binary()).to_pylist()):
                own = np.frombuffer(seq.upper(), np.uint8)
                readable = np.isin(own, BASES)
                mutated = np.flatnonzero(readable & np.isin(reference, BASES) & (own != reference))
                edges = np.diff(np.concatenate([[0], ~readable, [0]]).astype(np.int64))
                borders = np.flatnonzero(edges)
                rows.append(np.full(len(mutated) + len(borders), i))
                at += [mutated, borders]
                alt += [*own[mutated].tobytes().decode(), *[None] * len(borders)]
                change += [np.zeros(len(mutated), np.int64), edges[borders]]
            yield pa.RecordBatch.from_pydict({
                "month": batch["month"].take(pa.array(np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64))),
                "position": np.concatenate([*at, np.empty(0, np.int64)]).astype(np.int32) + np.int32(1),
                "alt": pa.array(alt, pa.string()), "change": np.concatenate([*change, np.empty(0, np.int64)]).astype(np.int64)})
    return run


def mutation_trends(genomes: DataFrame, target: str) -> DataFrame:
    """How common each mutation is by month: ``month, position, ref, alt, genomes, readable, share``.

    ``genomes`` holds ``month, seq`` of genomes as long as the target. Only
    A, C, G and T count, in either case; ``readable`` is the number of the
    month's genomes with one of them at the position.
    """
    found = genomes.select("month", "seq").mapInArrow(_differences(target), "month date, position int, alt string, change long")
    counts = found.groupBy("month", "position", "alt").agg(F.count("*").alias("genomes"), F.sum("change").alias("change"))
    # Running sums over at most a few rows per month and position.
    unreadable = F.sum("change").over(Window.partitionBy("month").orderBy("position").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    months = genomes.groupBy("month").agg(F.count("*").alias("all"))
    return counts.withColumn("unreadable", unreadable).filter("alt IS NOT NULL").join(months, "month").select(
        "month", "position", F.substring(F.lit(target), F.col("position"), F.lit(1)).alias("ref"), "alt", "genomes",
        (F.col("all") - F.col("unreadable")).alias("readable")).withColumn("share", F.col("genomes") / F.col("readable"))
