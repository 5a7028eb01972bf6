"""Importance resampling towards the word distribution of a target text.

Every run of consecutive words of a document is a feature, and each feature
falls into one of a fixed number of buckets. A bucket's gain is the log ratio
of its frequency in the target texts to that in all documents, and a document
weighs as much as the gains of its features. Gumbel noise on the weights turns
the highest scores into a draw without replacement in proportion to the ratio.

Tasks intern the features of a batch in an open-addressed table, so a bucket is
worked out once per distinct feature and only slot numbers are kept for every
occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from seqintake.llm.frames import checkpointed, table
from seqintake.llm.words import portions, summed

BATCH_BYTES = 4 << 20
# Letters, digits and all bytes beyond ASCII make up words; capitals count as small letters.
_TO_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


class Interned(NamedTuple):
    """Distinct features of a batch: the slot of each occurrence, and each slot's bucket and count."""

    slots: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


def interned(features: list[bytes], buckets: int) -> Interned:
    """Gather equal features in an open-addressed table keyed by their 64-bit hashes.

    A slot belongs to the feature that claims it first. Others that arrive there
    share it if hash and bytes agree, and else try the next slot.
    """
    n = len(features)
    size = 1 << (2 * n + 1).bit_length()  # at most half full
    hashes = np.fromiter(map(xxh64_intdigest, features), np.uint64, n)
    values = np.empty(n, object)
    values[:] = features
    owners = np.full(size, -1)
    slots = (hashes & np.uint64(size - 1)).astype(np.int64)
    waiting = np.arange(n)
    while len(waiting):
        at = slots[waiting]
        free = owners[at] < 0
        owners[at[free]] = waiting[free]
        owner = owners[at]
        same = hashes[owner] == hashes[waiting]
        same[same] = values[owner[same]] == values[waiting[same]]
        waiting = waiting[~same]
        slots[waiting] = (slots[waiting] + 1) & (size - 1)
    used = np.flatnonzero(owners >= 0)
    of_slot = np.zeros(size, np.int64)
    of_slot[used] = [crc32(features[owner]) % buckets for owner in owners[used]]
    return Interned(slots, of_slot, np.bincount(slots, minlength=size))


def _features(texts: pa.Array, n: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The features of all rows in order, the rows' bounds among them, and each row's number of words."""
    features, bounds, words = [], [0], []
    for text in texts.cast(pa.large_binary()).to_pylist():
        own = (text or b"").translate(_TO_WORDS).split()
        words.append(len(own))
        features += own
        for length in range(2, n + 1):
            features += [b" ".join(own[i:i + length]) for i in range(len(own) - length + 1)]
        bounds.append(len(features))
    return features, np.array(bounds), np.array(words, np.int64)


def bucket_counts(texts: DataFrame, n: int, buckets: int) -> np.ndarray:
    """How many features of all rows of ``text`` fall into each bucket."""
    def count(batch: pa.RecordBatch) -> np.ndarray:
        found = interned(_features(batch["text"], n)[0], buckets)
        return np.bincount(found.buckets, weights=found.counts, minlength=buckets).astype(np.int64)
    return summed(texts.select("text"), count, buckets)


def gains(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed frequencies, rounded down."""
    raw_all, target_all, buckets = int(raw.sum()), int(target.sum()), len(raw)
    return np.array([math.floor(1000 * math.log((t + 1) * (raw_all + buckets) / ((s + 1) * (target_all + buckets))))
                     for t, s in zip(target.tolist(), raw.tolist())], np.int64)


def weighed(documents: DataFrame, gain: np.ndarray, n: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, BATCH_BYTES):
            features, bounds, words = _features(batch["text"], n)
            found = interned(features, len(gain))
            sums = np.concatenate([[0], np.cumsum(gain[found.buckets][found.slots])])
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_words": words, "n_features": np.diff(bounds),
                                              "weight": sums[bounds[1:]] - sums[bounds[:-1]]})
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def gumbel_noise(seed: int) -> Column:
    """Thousandths of Gumbel noise that depends on the seed and ``doc_id`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def positions(frame: DataFrame, order: list[Column]) -> DataFrame:
    """``frame`` with each row's ``position`` in the whole order, from 1.

    Rows are dealt by ranges of the order, so no task sorts more than its share.
    Only the number of rows of each range passes through the driver.
    """
    tied = F.col("_row").asc()  # lets equal rows fall into different ranges
    dealt = checkpointed(frame.withColumn("_row", F.monotonically_increasing_id())
                         .repartitionByRange(*order, tied).sortWithinPartitions(*order, tied).drop("_row"))
    within = F.monotonically_increasing_id()  # the partition's number above 33 bits, the row's below
    placed = dealt.withColumn("_range", F.shiftright(within, 33)).withColumn("position", within.bitwiseAND((1 << 33) - 1) + 1)
    before, starts = 0, []
    for row in placed.groupBy("_range").count().orderBy("_range").collect():
        starts.append((row["_range"], before))
        before += row["count"]
    offsets = frame.sparkSession.createDataFrame(starts, "_range long, _before long")
    return placed.join(F.broadcast(offsets), "_range").withColumn("position", F.col("position") + F.col("_before")).drop("_range", "_before")


def resampled(documents: DataFrame, target: DataFrame, n: int = 1, buckets: int = 10_000, percent: int = 10,
              least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents (``doc_id, text``) so that they resemble ``target`` (``text``).

    Returns ``doc_id, n_features, weight, score, rank`` of every document. Drawn
    ones are ranked from 1, equal scores by the smaller id; the others' rank is
    null. Features are runs of up to ``n`` words. Documents with fewer than
    ``least_words`` words, null and empty texts included, are never drawn and
    don't count towards the share. Rows without id have no score and aren't
    drawn. Repeated rows are drawn one by one. Without target texts all
    features weigh by their rarity alone.
    """
    gain = gains(bucket_counts(target, n, buckets), bucket_counts(documents, n, buckets))
    scored = weighed(documents, gain, n).withColumn("score", F.col("weight") + gumbel_noise(seed))
    scored = scored.withColumn("eligible", F.col("score").isNotNull() & (F.col("n_words") >= least_words))
    ranked = positions(checkpointed(scored), [F.desc("eligible"), F.desc("score"), F.asc("doc_id")])
    drawn = ranked.filter("eligible").count() * percent // 100
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("eligible") & (F.col("position") <= drawn), F.col("position")).alias("rank"))


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of ``documents`` that resembles the texts of ``benchmark``."""
    return resampled(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
