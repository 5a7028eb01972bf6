"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers and stored column-wise as bitmaps: slice
``j`` of dimension ``d`` has one bit per vector, bit ``j`` of its value. A
query's scores are never computed vector by vector. Bitmap adders sum the
slices that the query's own bits select, which gives the slices of all scores
at once. The best rows are then chosen from the most significant score slice
down; rows that are still equal after the last slice tie exactly at the
boundary, and the smallest ids among them are taken.

The index is cut into blocks of a bounded number of rows. Every block of
queries meets every block of the index, each meeting returns at most ``k``
rows a query, and a ranking over those gives the result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqintake.llm.frames import checkpointed, table

INDEX_ROWS = 8192
QUERY_ROWS = 512


def quantised(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id, values`` with each component ``x`` as ``floor(scale * x)``.

    Rows without id or vector, and vectors holding null or non-finite
    components, are left out. Rows that share an id count once, with the
    smallest of their vectors.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * float(scale))).alias("values"))
            .groupBy("vec_id").agg(F.min("values").alias("values")))


def _matrix(values: pd.Series, width: int = 0) -> np.ndarray:
    """Rows of integers; shorter vectors are padded with zeros."""
    width = max([width, *(len(v) for v in values)])
    out = np.zeros((len(values), width), np.int64)
    for i, v in enumerate(values):
        out[i, :len(v)] = v
    return out


def _slice_block(rows: pd.DataFrame) -> pd.DataFrame:
    """One index row from the vectors of a block."""
    rows = rows.sort_values("vec_id")
    values = _matrix(rows["values"])
    least = values.min(axis=0)
    values -= least
    bits = max(1, int(values.max(initial=0)).bit_length())
    padded = np.zeros((-(-len(rows) // 64) * 64, values.shape[1]), np.int64)
    padded[:len(rows)] = values
    slices = np.stack([np.packbits(((padded >> j) & 1).astype(np.uint8).T, axis=1, bitorder="little")
                       for j in range(bits)])
    return pd.DataFrame({"block": rows["block"].iloc[:1].to_numpy(), "bits": [bits], "ids": [rows["vec_id"].to_numpy()],
                         "least": [least], "slices": [slices.tobytes()]})


def _add(planes: list[list[np.ndarray]]) -> list[np.ndarray]:
    """The sum of weighted bitmaps as bitmaps: ``planes[w]`` holds stacks of bitmaps that weigh ``2**w``."""
    sums, carried, w = [], [], 0
    while w < len(planes) or carried:
        stack = np.concatenate([*carried, *(planes[w] if w < len(planes) else [])])
        carried = []
        while len(stack) > 2:
            n = len(stack) // 3
            a, b, c = stack[:n], stack[n:2 * n], stack[2 * n:3 * n]
            half = a ^ b
            carried.append((a & b) | (half & c))
            stack = np.concatenate([half ^ c, stack[3 * n:]])
        if len(stack) == 2:
            carried.append(stack[:1] & stack[1:])
            stack = stack[:1] ^ stack[1:]
        sums.append(stack[0])
        w += 1
    return sums


def _rows_of(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _select(sums: list[np.ndarray], rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` rows of the bitmap ``rows`` with the highest sums, ties to the first rows."""
    sure, open_ = np.zeros_like(rows), rows
    for plane in reversed(sums):
        with_bit = open_ & plane
        n = int(np.bitwise_count(sure | with_bit).sum())
        if n > k:
            open_ = with_bit
        else:
            sure = sure | with_bit
            open_ = open_ & ~plane
            if n == k:
                return _rows_of(sure)
    taken = _rows_of(sure)
    return np.concatenate([taken, _rows_of(open_)[:k - len(taken)]])


class IndexBlock:
    """A block of the index, ready to answer queries."""

    def __init__(self, ids, least, bits: int, slices: bytes):
        self.ids, self.least, self.bits = np.asarray(ids), np.asarray(least), bits
        width = len(self.least)
        planes = np.frombuffer(slices, np.uint64).reshape(bits, width, -1) if width else \
            np.zeros((bits, 0, -(-len(self.ids) // 64)), np.uint64)
        self.planes = np.concatenate([planes, ~planes], axis=1)  # complements serve negative factors
        alive = np.zeros(planes.shape[2] * 64, np.uint8)
        alive[:len(self.ids)] = 1
        self.alive = np.packbits(alive, bitorder="little").view(np.uint64)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows other than the query's own."""
        width = len(self.least)
        factors = np.zeros(width, np.int64)
        factors[:min(width, len(query))] = query[:width]
        size, negative = np.abs(factors), factors < 0
        # factor * value = |factor| * complement - |factor| * (2**bits - 1) for a negative factor
        rest = int((factors * self.least).sum()) - int(size[negative].sum()) * ((1 << self.bits) - 1)
        top = int(size.max(initial=0)).bit_length()
        planes: list[list[np.ndarray]] = [[] for _ in range(top + self.bits)]
        for i in range(top):
            used = np.flatnonzero((size >> i) & 1)
            used = used + width * negative[used]
            for j in range(self.bits):
                planes[i + j].append(self.planes[j, used])
        rows = self.alive.copy()
        at = int(np.searchsorted(self.ids, query_id))
        if at < len(self.ids) and self.ids[at] == query_id:
            rows[at >> 6] &= ~(np.uint64(1) << np.uint64(at & 63))
        sums = _add([p or [np.zeros((1, len(rows)), np.uint64)] for p in planes])
        found = _select(sums, rows, k)
        score = np.full(len(found), rest, np.int64)
        for w, plane in enumerate(sums):
            score += ((plane[found >> 6] >> (found & 63).astype(np.uint64)) & np.uint64(1)).astype(np.int64) << w
        return self.ids[found], score


def _search(k: int):
    def meet(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(index):
            block = IndexBlock(*index[["ids", "least", "bits", "slices"]].iloc[0])
            for query_id, values in zip(queries["vec_id"], queries["values"]):
                ids, scores = block.best(int(query_id), np.asarray(values, np.int64), k)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    return meet


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products.

    Both inputs hold ``vec_id`` and integer ``values`` as ``quantised`` gives
    them; scores must fit in 64 bits. A query never finds its own id, ties go
    to the smaller id, and fewer than ``k`` vectors give fewer rows. Vectors
    shorter than others count as padded with zeros. An empty side gives an
    empty result.
    """
    blocks = max(1, -(-vectors.count() // INDEX_ROWS))
    packs = max(1, -(-queries.count() // QUERY_ROWS))
    index = (vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
             .groupBy("block").applyInPandas(
                 _slice_block, "block int, bits int, ids array<long>, least array<long>, slices binary"))
    index = checkpointed(index).withColumn("pack", F.explode(F.sequence(F.lit(0), F.lit(packs - 1))))
    asked = (queries.withColumn("pack", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(packs)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    found = (index.groupBy("block", "pack").cogroup(asked.groupBy("block", "pack"))
             .applyInPandas(_search(k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest products for every twentieth vector of ``embeddings``."""
    vectors = checkpointed(quantised(table(spark, tables_dir, "embeddings")))
    return top_products(vectors, vectors.filter(F.col("vec_id") % 20 == 0), 20)
