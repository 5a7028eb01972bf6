"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation (three rounds of random signs and a fast Hadamard
transform) turns every unit vector; its bucket is the signed axis that it then
lies closest to. Each of several tables has its own rotation. A query probes,
in every table, the buckets of the axes nearest to it, and all vectors found
there are compared exactly on the original components.

Buckets have no cap. A bucket is split into blocks of a bounded number of
vectors, each block returns its nearest ``k`` to every query that probes it,
and the queries go to all blocks of a bucket.

A query that finds fewer than ``k`` vectors this way is compared with all
vectors, again in blocks, so a short list means that there are no more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqintake.llm.frames import checkpointed, table

TABLES = 12
PROBES = 12
BLOCK_ROWS = 4096
SEED = 17


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the vectors that can be searched.

    Rows without id or vector, vectors holding null or non-finite components
    and zero vectors are left out. Rows that share an id count once, with the
    smallest of their vectors.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .filter(F.exists("embedding", lambda x: x != 0))
            .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, whose length is a power of two."""
    n, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(n, -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return rows


def axes(vectors: np.ndarray, number: int, probes: int) -> np.ndarray:
    """For each vector the ``probes`` nearest signed axes of table ``number``, nearest first.

    Axis ``2 * i`` points along component ``i`` of the rotated vector, ``2 * i + 1`` against it.
    """
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    signs = np.random.default_rng([SEED, number]).choice([-1.0, 1.0], (3, width))
    turned = np.zeros((len(vectors), width))
    turned[:, :vectors.shape[1]] = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    for s in signs:
        turned = hadamard(turned * s) / np.sqrt(width)
    nearness = np.stack([turned, -turned], axis=2).reshape(len(vectors), -1)
    return np.argsort(-nearness, axis=1, kind="stable")[:, :probes]


def _probe(width: int, tables: int, probes: int):
    def run(batches):
        for rows in batches:
            matrix = _matrix(rows["embedding"], width)
            for number in range(tables):
                found = axes(matrix, number, probes)
                yield pd.DataFrame({"bucket": (found + number * (4 * width)).ravel(),
                                    "vec_id": np.repeat(rows["vec_id"].to_numpy(), found.shape[1]),
                                    "embedding": rows["embedding"].repeat(found.shape[1]).to_numpy()})
    return run


def _compare(width: int, k: int):
    def meet(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(block) and len(queries):
            ids, rows = block["vec_id"].to_numpy(), _matrix(block["embedding"], width)
            asked, norms = _matrix(queries["embedding"], width), (rows ** 2).sum(axis=1)
            for query_id, q in zip(queries["vec_id"], asked):
                near = norms - 2 * (rows @ q)
                near[ids == query_id] = np.inf
                last = np.partition(near, k - 1)[k - 1] if len(near) > k else np.inf
                # rounding may blur the order here, so all rows near the boundary are measured exactly
                kept = np.flatnonzero((near <= last + 1e-9 * (norms.max() + q @ q)) & (near < np.inf))
                exact = np.sqrt(((rows[kept] - q) ** 2).sum(axis=1))
                order = np.lexsort((ids[kept], exact))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[kept][order], "score": exact[order]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return meet


def _compare_all(vectors: DataFrame, queries: DataFrame, width: int, k: int) -> DataFrame:
    """``query_id, vec_id, score``: at least the ``k`` nearest of all vectors to each query.

    Both sides are cut into blocks, and every block of one meets every block of the other.
    """
    counts = [max(1, -(-side.count() // BLOCK_ROWS)) for side in (vectors, queries)]
    own = [f"int(pmod(xxhash64(vec_id), {n}))" for n in counts]
    every = [f"explode(sequence(0, {n - 1}))" for n in counts]
    index = vectors.select(F.expr(own[0]).alias("block"), F.expr(every[1]).alias("part"), "vec_id", "embedding")
    asked = queries.select(F.expr(every[0]).alias("block"), F.expr(own[1]).alias("part"), "vec_id", "embedding")
    return (index.groupBy("block", "part").cogroup(asked.groupBy("block", "part"))
            .applyInPandas(_compare(width, k), "query_id long, vec_id long, score double"))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query.

    ``score`` is the Euclidean distance of the original vectors in double
    precision. A query never finds its own id and ties go to the smaller id.
    Both inputs come from ``usable``; shorter vectors count as padded with
    zeros, and an empty side gives an empty result.
    """
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    width = max(width, queries.agg(F.max(F.size("embedding"))).first()[0] or 1)
    kind = vectors.schema["embedding"].dataType.simpleString()
    schema = f"bucket int, vec_id long, embedding {kind}"
    stored = checkpointed(vectors.mapInPandas(_probe(width, tables, 1), schema))
    # one row per table and axis: a number set by the vectors' width, not by their count
    blocks = stored.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    blocks = checkpointed(blocks)
    index = (stored.join(F.broadcast(blocks), "bucket")
             .select(F.col("bucket"), F.expr("int(pmod(xxhash64(vec_id), blocks))").alias("block"), "vec_id", "embedding"))
    asked = (queries.mapInPandas(_probe(width, tables, probes), schema).join(F.broadcast(blocks), "bucket")
             .select(F.col("bucket"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"), "vec_id", "embedding"))
    found = (index.groupBy("bucket", "block").cogroup(asked.groupBy("bucket", "block"))
             .applyInPandas(_compare(width, k), "query_id long, vec_id long, score double"))
    found = checkpointed(_ranked(found, k))
    full = found.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = checkpointed(queries.join(full, "vec_id", "left_anti"))
    if short.isEmpty():
        return found
    whole = _ranked(_compare_all(vectors, short, width, k), k)
    return found.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(whole)


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors found for every hundredth vector of ``embeddings``."""
    vectors = checkpointed(usable(table(spark, tables_dir, "embeddings")))
    return nearest(vectors, vectors.filter(F.col("vec_id") % 100 == 0), 10)
