"""Quality filtering by importance resampling.

Two generative models, bags of hashed n-grams, describe good text and the raw
corpus. A document's importance is the ratio of its likelihoods under the two.
Documents are then drawn without replacement in proportion to importance: each
log ratio gets Gumbel noise, and the largest sums win.

The n-grams are single words, pairs of words, word endings and pairs of
endings, so that odd punctuation and markup tell even in unknown words. Ratios
are averaged over a document, because sums would only measure its length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from seqintake.llm.frames import checkpointed, table
from seqintake.llm.words import ngrams, portions, summed, word_hashes

CELLS = 1 << 16  # for each of the four kinds of n-gram
TEXT_BYTES = 1 << 20  # texts hashed at once; their n-grams take many times as much memory
LABELLED_ROWS = 20_000
SHARPNESS = 100.0  # n-grams that an average document counts for against the noise
CAUTION = 20.0  # n-grams of neutral weight added to every document
EVIDENCE = 10.0  # n-grams seen before a cell's ratio counts in full
KEPT_GOOD = 0.995


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cells of all n-grams, kind by kind, with the rows' bounds among them."""
    (words, endings), bounds = word_hashes(texts, parts=(-2,))
    kinds = [(words, bounds), ngrams(words, bounds, 2), (endings, bounds), ngrams(endings, bounds, 2)]
    for kind, (hashes, ends) in enumerate(kinds):
        yield (hashes >> np.uint64(48)).astype(np.int64) + kind * CELLS, ends


def _count(batch: pa.RecordBatch) -> np.ndarray:
    return sum(np.bincount(cells, minlength=4 * CELLS) for cells, _ in _grams(batch["text"]))


def log_ratios(good: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """For each cell the log of its count in good text over the count expected from raw text.

    ``EVIDENCE`` is added to both, so cells that say little are neutral.
    """
    good, raw = good.reshape(4, -1).astype(float), raw.reshape(4, -1).astype(float)
    expected = raw * (good.sum(axis=1, keepdims=True) / np.maximum(1, raw.sum(axis=1, keepdims=True)))
    return np.log((good + EVIDENCE) / (expected + EVIDENCE)).ravel()


def weighed(documents: DataFrame, ratios: np.ndarray, column: str = "log_ratio") -> DataFrame:
    """``documents`` with each text's mean log ratio; null where a text has no words."""
    schema = StructType([f for f in documents.schema if f.name != column] + [StructField(column, DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, TEXT_BYTES):
            total, n = np.zeros(len(batch)), np.zeros(len(batch))
            for cells, bounds in _grams(batch["text"]):
                sums = np.concatenate([[0.0], np.cumsum(ratios[cells])])
                total += sums[bounds[1:]] - sums[bounds[:-1]]
                n += np.diff(bounds)
            columns = {name: batch[name] for name in batch.schema.names if name != column}
            yield pa.RecordBatch.from_pydict(columns | {column: pa.array(total / (n + CAUTION), mask=n == 0)})
    return documents.mapInArrow(run, schema)


def threshold(scores: np.ndarray, good: np.ndarray) -> float:
    """The score that best parts good from bad rows among those that keep ``KEPT_GOOD`` of the good ones."""
    order = np.argsort(scores, kind="stable")
    lost, caught = np.cumsum(good[order]), np.cumsum(~good[order])
    allowed = np.flatnonzero(lost <= (1 - KEPT_GOOD) * max(1, good.sum()))
    if not len(allowed) or not caught[-1]:
        return -np.inf
    best = allowed[np.argmax(caught[allowed] / caught[-1] - lost[allowed] / max(1, lost[-1]))]
    return float(scores[order[best]] + scores[order[min(best + 1, len(order) - 1)]]) / 2


def nth_largest(keys: DataFrame, column: str, n: int, bins: int = 4096) -> float:
    """The ``n``-th largest value of a column, found by counting in ever finer bins."""
    low, high = keys.agg(F.min(column), F.max(column)).first()
    if low is None or n < 1:
        return float("inf")
    above = 0
    while high > low:
        part = (high - low) / bins
        number = F.least(F.lit(bins - 1), F.floor((F.col(column) - low) / part))
        counts = {r[0]: r[1] for r in keys.filter(F.col(column).between(low, high)).groupBy(number).count().collect()}
        for i in range(bins - 1, -1, -1):
            if above + counts.get(i, 0) >= n:
                break
            above += counts.get(i, 0)
        inside = keys.filter(F.col(column).between(low, high) & (number == i))
        if counts.get(i, 0) <= bins:
            return sorted((r[0] for r in inside.select(column).collect()), reverse=True)[max(0, min(counts.get(i, 0), n - above) - 1)]
        low, high = inside.agg(F.min(column), F.max(column)).first()
    return low


def _unused(name: str, columns: Sequence[str]) -> str:
    while name.lower() in (c.lower() for c in columns):
        name += "_"
    return name


def resampler(documents: DataFrame, labels: DataFrame, share: float | None = None, sharpness: float = SHARPNESS):
    """Fits the models and returns a function that draws the accepted rows of ``documents``.

    ``documents`` has ``doc_id, text`` and any other columns; ``labels`` has
    ``doc_id, quality`` (1 good, 0 bad). Of up to ``LABELLED_ROWS`` labelled rows
    one half models good text, the other sets the level that parts good from
    bad; the raw model counts all documents. ``share`` of the documents with
    words are drawn, by default as many as score above that level. The lower
    ``sharpness``, the more the noise decides; the default draws few documents
    far below the level. Without good labels all documents with words are drawn.
    Texts without words never are. Rows that repeat an id and text are drawn together.
    """
    sample = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").dropDuplicates(["doc_id"]) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS).select("doc_id", "quality")
    texts = documents.select("doc_id", "text")
    labelled = checkpointed(texts.join(F.broadcast(sample), "doc_id"))  # the sample has a fixed bound
    raw = summed(texts.select("text"), _count, 4 * CELLS, size=TEXT_BYTES)
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    ratios = log_ratios(summed(labelled.filter((half == 0) & (F.col("quality") == 1)).select("text"), _count, 4 * CELLS, size=TEXT_BYTES), raw)
    known = weighed(labelled.filter(half == 1), ratios).filter("log_ratio IS NOT NULL").select("log_ratio", "quality").toPandas()
    level = threshold(known["log_ratio"].to_numpy(), known["quality"].to_numpy() == 1)

    def draw(frame: DataFrame, keep: list[str], ratio: str, key: str) -> DataFrame:
        uniform = (F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 40)) + 0.5) / float(1 << 40)
        return (weighed(frame, ratios, ratio).filter(F.col(ratio).isNotNull())
                .withColumn(key, F.col(ratio) * sharpness - F.log(-F.log(uniform))).select(*keep, ratio, key))

    def drawn(frame: DataFrame) -> DataFrame:
        ratio, key = _unused("log_ratio", frame.columns), _unused("drawn_at", frame.columns)
        return draw(frame, frame.columns, ratio, key).filter(F.col(key) >= last).select(*frame.columns)

    scores = checkpointed(draw(texts, ["doc_id"], "log_ratio", "drawn_at"))
    wanted = scores.filter(F.col("log_ratio") >= level).count() if share is None else round(share * scores.count())
    last = nth_largest(scores, "drawn_at", wanted)
    return scores.filter(F.col("drawn_at") >= last), drawn


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of ``documents`` that importance resampling accepts, with their log ratios."""
    return resampler(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))[0]
