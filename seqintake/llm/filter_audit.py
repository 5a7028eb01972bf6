"""How text filters interact: what each removes, alone and in every order.

Five filters give 32 subsets. A document becomes a 32-bit word in which bit
``s`` says whether it survives subset ``s``. Adding the words up bit by bit
yields the survivors of every subset, from which the outcome of all 120 orders
follows without reading the documents again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqintake.llm.frames import checkpointed, table
from seqintake.llm.words import portions

SHORT, REPETITIVE, SHOUTING, SYMBOLS, COPY = 1, 2, 4, 8, 16
FILTERS = "ABCDE"  # names of the five failures above, in the same order
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Bit s of word f: a document that fails the filters f survives the subset s.
_WORDS = np.array([sum(1 << s for s in range(32) if not s & f) for f in range(32)], np.uint32)
COUNTED = ("everything", "good", "toxic")


def failures(documents: DataFrame, least_words: int = 100, least_distinct: int = 80, most_capitals: int = 10,
             symbols: bytes = b"#$%&*|") -> DataFrame:
    """``doc_id, part, fails, digest`` per document: the filters its own text fails, and the text's digest.

    A text fails if it has under ``least_words`` words, under ``least_distinct``
    percent distinct words, over ``most_capitals`` percent capital ASCII letters,
    or any of ``symbols``. Null texts are empty, a null ``lang`` is the part ''.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            fails, digests = [], []
            for text in batch["text"].cast(pa.large_binary()).to_pylist():
                text = text or b""
                words = text.split()  # at ASCII white space
                points = len(text.decode())
                capitals = len(text) - len(text.translate(None, CAPITALS))
                fails.append(SHORT * (len(words) < least_words)
                             | REPETITIVE * (100 * len(set(words)) < least_distinct * len(words))
                             | SHOUTING * (100 * capitals > most_capitals * points)
                             | SYMBOLS * (len(text.translate(None, symbols)) < len(text)))
                digests.append(hashlib.sha256(text).digest()[:16])
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "part": batch["part"], "fails": pa.array(fails, pa.int32()),
                                              "digest": pa.array(digests, pa.binary())})
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text").mapInArrow(
        run, f"doc_id {kind}, part string, fails int, digest binary")


def copies_marked(rows: DataFrame) -> DataFrame:
    """``rows`` with ``COPY`` among the failures where a smaller id has the same text.

    Rows find out by looking up their own id among the smallest ids of all
    texts, so the copies of one text are spread over many tasks.
    """
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, ["digest", "doc_id"], "left").withColumn(
        "fails", F.when(copy, F.col("fails").bitwiseOR(COPY)).otherwise(F.col("fails"))).drop("digest", "first")


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Carry-save adders turn three words into one of sums and one of carries, for
    all bit positions at once; carries are added up the same way at twice the weight.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            carries.append((a & b) | (c & (a ^ b)))
            words = np.concatenate([a ^ b ^ c, words[3 * third:]])
        for word in words:
            counts += weight * ((word >> np.arange(32, dtype=np.uint32)) & 1).astype(np.int64)
        words = np.concatenate(carries) if carries else words[:0]
        weight *= 2
    return counts


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Survivors of every subset, by part, among all, good and toxic rows of each batch."""
    for batch in batches:
        parts = batch["part"].dictionary_encode()
        codes, words = parts.indices.to_numpy(), _WORDS[batch["fails"].to_numpy()]
        order = np.argsort(codes, kind="stable")
        bounds = np.searchsorted(codes[order], np.arange(len(parts.dictionary) + 1))
        labels = {name: batch[name].to_numpy(zero_copy_only=False)[order] for name in COUNTED[1:]}
        labels["everything"], words = np.ones(len(words), bool), words[order]
        yield pa.RecordBatch.from_pydict({"part": parts.dictionary} | {name: pa.array(
            [positional_counts(words[a:b][labels[name][a:b]]) for a, b in zip(bounds[:-1], bounds[1:])], pa.list_(pa.int64()))
            for name in COUNTED})


def _outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each part's survivor counts as one row per order and step."""
    for batch in batches:
        for row in batch.to_pylist():
            left, good, toxic = (np.array([cell[name] for cell in row["subsets"]]) for name in COUNTED)
            steps, by_filter = [], dict.fromkeys(FILTERS, 0)
            for order in permutations(FILTERS):
                before = 0
                for step, name in enumerate(order, 1):
                    own = 1 << FILTERS.index(name)
                    after = before | own
                    removed = int(left[before] - left[after])
                    by_filter[name] += removed
                    steps.append({
                        "part": row["part"], "filter_order": "".join(order), "step": step, "kept": int(left[after]), "removed": removed,
                        "redundant": int(left[0] - left[own]) - removed, "unique_fails": int(left[31 - own] - left[31]),
                        "good_lost": int(good[before] - good[after]), "toxic_lost": int(toxic[before] - toxic[after])})
                    before = after
            out = pa.RecordBatch.from_pylist([s | {"shapley": by_filter[s["filter_order"][s["step"] - 1]]} for s in steps])
            yield out.set_column(2, "step", out["step"].cast(pa.int32()))


def audit(documents: DataFrame, labels: DataFrame, **limits) -> DataFrame:
    """One row per part, order of the filters and step, with what that step does.

    ``documents`` has ``doc_id, text, lang``, ``labels`` has ``doc_id, quality,
    toxic``; ``limits`` are those of ``failures``. Documents without label are
    neither good nor toxic; of several labels one that says so is enough. Rows
    that repeat an id count each, and are no copies of one another. An empty
    table has no parts and no rows.
    """
    known = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    rows = copies_marked(checkpointed(failures(documents, **limits))).join(known, "doc_id", "left").select(
        "part", "fails", *[F.coalesce(name, F.lit(False)).alias(name) for name in COUNTED[1:]])
    counts = rows.mapInArrow(_survivors, "part string, " + ", ".join(f"{name} array<long>" for name in COUNTED))
    subsets = counts.select("part", F.posexplode(F.arrays_zip(*COUNTED)).alias("subset", "n")).groupBy("part", "subset").agg(
        *[F.sum(f"n.{name}").alias(name) for name in COUNTED])
    whole = subsets.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("subset", *COUNTED))).alias("subsets"))
    return whole.mapInArrow(_outcomes, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                                       "unique_fails long, good_lost long, toxic_lost long, shapley long")


def audit_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five text filters removes from ``documents``, by language, in every order."""
    return audit(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
