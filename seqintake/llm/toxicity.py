"""Toxicity scores from a convolutional text classifier trained in numpy.

A word's vector is the mean of hashed embeddings of the word and its first few
bytes, so inflected forms share what their stem has learnt. Filters of several
widths slide over the word vectors, each filter's highest response anywhere in
the text is kept, and a logistic layer turns those into a score. Texts of any
length are read whole.

Words and stems that occur in few labelled texts keep a zero vector, so they
are neither learnt by heart nor a source of noise later.

The score at which a text counts as toxic is calibrated for each language.
The language is guessed from common words of the text itself, and each
language's threshold is moved to 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqintake.llm.frames import table
from seqintake.llm.words import portions, word_hashes

ROW_BITS = 19
WIDTH = 8
FILTERS = 8
SPANS = (1, 2, 3)
STEMS = (4, 5, 6)
LABELLED_ROWS = 4_000  # of each class
LEAST_TEXTS = 3
STEPS = 500
BATCH = 32
PIECE_WORDS = 1 << 17

COMMON_WORDS = {
    "de": "der die das und ist nicht ein eine mit von den zu auf",
    "en": "the of and to in is that it for was with as this",
    "es": "el los las del que en por con para una su se",
    "fr": "le les des et est une dans que pour sur qui au du",
}


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, embedding rows and bounds of the words of a column."""
    hashes, bounds = word_hashes(texts, STEMS)
    return hashes[0], np.stack([(h >> np.uint64(64 - ROW_BITS)).astype(np.int32) for h in hashes], axis=1), bounds


def _languages(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The number of each row's language in ``COMMON_WORDS``, or -1."""
    hits = []
    for common in COMMON_WORDS.values():
        known = word_hashes(pa.array([common]))[0][0]
        hits.append(np.diff(np.concatenate([[0], np.cumsum(np.isin(hashes, known))])[bounds]))
    return np.where(np.max(hits, axis=0) > 0, np.argmax(hits, axis=0), -1)


def _responses(projected: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Responses of all filters at every word, from the words' products with all filter parts.

    ``left`` counts the words from each one to the end of its text; a filter
    that reaches further sees nothing there.
    """
    out, at = [], 0
    for span in SPANS:
        total = projected[:, at:at + FILTERS].copy()
        for j in range(1, span):
            part = projected[j:, at + j * FILTERS:at + (j + 1) * FILTERS]
            np.add(total[:-j], part, out=total[:-j], where=(left[:-j] > j)[:, None])
        out.append(total)
        at += span * FILTERS
    return np.concatenate(out, axis=1)


@dataclass
class Network:
    rows: np.ndarray
    filters: np.ndarray  # WIDTH x (filter parts)
    bias: np.ndarray
    weights: np.ndarray
    offset: float = 0.0
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(COMMON_WORDS) + 1))

    @classmethod
    def fresh(cls, rng: np.random.Generator, known: np.ndarray) -> Network:
        """Random but for the embedding rows that are not ``known``, which are zero."""
        n = len(SPANS) * FILTERS
        return cls(rng.normal(0, 0.1, (1 << ROW_BITS, WIDTH)).astype(np.float32) * known[:, None],
                   rng.normal(0, 0.5, (WIDTH, sum(SPANS) * FILTERS)).astype(np.float32),
                   np.zeros(n, np.float32), rng.normal(0, 0.5, n).astype(np.float32))

    def logits(self, hashes: np.ndarray, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Scores before the logistic function."""
        _, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        parts = self.rows[rows[first]].mean(axis=1) @ self.filters if len(first) else np.zeros((0, self.filters.shape[1]), np.float32)
        left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(word))
        best = np.full((len(bounds) - 1, len(self.bias)), 0, np.float32)
        for at in range(0, len(word), PIECE_WORDS):
            end = min(at + PIECE_WORDS, len(word))
            more = min(end + max(SPANS) - 1, len(word))
            docs = np.arange(np.searchsorted(bounds, at, "right") - 1, np.searchsorted(bounds, end, "left"))
            docs = docs[np.diff(bounds)[docs] > 0]
            responses = _responses(parts[word[at:more]], left[at:more])[:end - at] + self.bias
            found = np.maximum.reduceat(responses, np.maximum(bounds[docs] - at, 0))
            best[docs] = np.maximum(best[docs], found)
        return best @ self.weights + self.offset

    def scores(self, texts: pa.Array) -> np.ndarray:
        hashes, rows, bounds = _words(texts)
        shifted = self.logits(hashes, rows, bounds) - self.thresholds[_languages(hashes, bounds)]
        return np.where(np.diff(bounds) > 0, 1 / (1 + np.exp(-np.clip(shifted.astype(np.float64), -30, 30))), 0.0)


def _threshold(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the gap that leaves the fewest rows, weighted by class, on the wrong side."""
    order = np.argsort(logits)
    missed = np.concatenate([[0], np.cumsum(toxic[order])]) / max(1, toxic.sum())
    wrong = (~toxic).sum() - np.concatenate([[0], np.cumsum(~toxic[order])])
    loss = missed + 2 * wrong / max(1, (~toxic).sum())
    best = np.flatnonzero(loss <= loss.min() + 1e-9)
    edges = np.concatenate([[logits.min() - 1], np.sort(logits), [logits.max() + 1]])
    return float((edges[best[0]] + edges[best[-1] + 1]) / 2)


def trained(texts: pa.Array, toxic: np.ndarray, seed: int = 3) -> Network:
    """A network fitted to labelled texts; a fifth of them set the thresholds."""
    rng = np.random.default_rng(seed)
    hashes, rows, bounds = _words(texts)
    seen = np.zeros(1 << ROW_BITS, np.int32)
    for start, end in zip(bounds[:-1], bounds[1:]):
        seen[np.unique(rows[start:end])] += 1
    known = seen >= LEAST_TEXTS
    net = Network.fresh(rng, known)
    if not toxic.any() or toxic.all():
        net.weights[:] = 0
        net.offset = 5.0 if len(toxic) and toxic.all() else -5.0
        return net
    held = rng.random(len(toxic)) < 0.2
    pools = [np.flatnonzero(~held & (toxic == side) & (np.diff(bounds) > 0)) for side in (False, True)]
    pools = [p if len(p) else np.flatnonzero(toxic == side) for p, side in zip(pools, (False, True))]
    squares = [np.full_like(p, 1e-6) for p in (net.rows, net.filters, net.bias, net.weights)]
    for step in range(STEPS):
        rate = 0.1 * (1 - step / STEPS) + 0.005
        chosen = np.concatenate([rng.choice(p, BATCH // 2) for p in pools])
        wanted = np.repeat([0.0, 1.0], BATCH // 2)
        used = [rows[bounds[d]:bounds[d + 1]] for d in chosen]
        vectors = [net.rows[u].mean(axis=1) if len(u) else np.zeros((1, WIDTH), np.float32) for u in used]
        places, best = [], []
        for x in vectors:
            responses = _responses(x @ net.filters, np.arange(len(x), 0, -1)) + net.bias
            places.append(responses.argmax(axis=0))
            best.append(responses.max(axis=0))
        best = np.maximum(np.array(best), 0)
        error = 1 / (1 + np.exp(-np.clip(best @ net.weights + net.offset, -30, 30))) - wanted
        net.offset -= rate * float(error.mean())
        slope = error[:, None] * net.weights * (best > 0) / BATCH
        steps = [np.zeros_like(net.filters), slope.sum(axis=0), error @ best / BATCH + 1e-4 * net.weights]
        touched, pushes = [], []
        for u, x, place, g in zip(used, vectors, places, slope):
            at = column = 0
            for span in SPANS:
                for j in range(span):
                    part = slice(at + j * FILTERS, at + (j + 1) * FILTERS)
                    where, push = place[column:column + FILTERS] + j, g[column:column + FILTERS]
                    inside = where < len(u)
                    steps[0][:, part][:, inside] += (x[where[inside]] * push[inside, None]).T
                    touched.append(u[where[inside]].ravel())
                    pushes.append(np.repeat(push[inside, None] * net.filters[:, part].T[inside] / u.shape[1], u.shape[1], axis=0))
                at += span * FILTERS
                column += FILTERS
        touched, row = np.unique(np.concatenate(touched), return_inverse=True)
        change = np.zeros((len(touched), WIDTH), np.float32)
        np.add.at(change, row, np.concatenate(pushes))
        squares[0][touched] += change ** 2
        net.rows[touched] -= rate * known[touched, None] * change / np.sqrt(squares[0][touched])
        for value, change, square in zip((net.filters, net.bias, net.weights), steps, squares[1:]):
            square += change ** 2
            value -= rate * change / np.sqrt(square)
    logits, language = net.logits(hashes, rows, bounds), _languages(hashes, bounds)
    check = held if toxic[held].sum() >= 5 else np.ones(len(toxic), bool)
    net.thresholds[:] = _threshold(logits[check], toxic[check])
    for number in range(len(COMMON_WORDS)):
        own = check & (language == number)
        if toxic[own].sum() >= 20 and (~toxic[own]).sum() >= 20:
            net.thresholds[number] = _threshold(logits[own], toxic[own])
    return net


def fit(documents: DataFrame, labels: DataFrame) -> Network:
    """Train on up to ``LABELLED_ROWS`` rows of each class, drawn by a hash of the id.

    ``labels`` has ``doc_id, toxic``; null ids and labels are left out.
    """
    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").dropDuplicates(["doc_id"]).select("doc_id", "toxic")
    parts = [known.filter(F.col("toxic") == side).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS) for side in (0, 1)]
    sample = F.broadcast(parts[0].unionByName(parts[1]))  # has a fixed bound
    rows = documents.select("doc_id", "text").join(sample, "doc_id").orderBy("doc_id", "text").select("text", "toxic").toArrow()
    return trained(rows["text"].combine_chunks(), rows["toxic"].to_numpy() == 1)


def scored(documents: DataFrame, network: Network) -> DataFrame:
    """``doc_id, score`` for every row: 0 to 1, higher for likelier toxic texts.

    Null texts and texts without words score 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "score": pa.array(network.scores(batch["text"]))})
    texts = documents.select("doc_id", "text")
    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document of ``documents``; a fifth of the labels is held out by the checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = table(spark, tables_dir, "documents")
    network = fit(documents, table(spark, tables_dir, "labels").filter(~held_out))
    return scored(documents, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
