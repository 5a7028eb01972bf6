"""Skew-safe numbering of rows within groups.

A plain ``row_number().over(Window.partitionBy(g).orderBy(o))`` sends every
row of a group to one task. One sample may hold a large share of all reads and
one sheet a large share of all rows, so numbering is done in buckets instead:

1. each row gets a bucket ``floor(fine / width)`` of its fine order column;
2. rows are counted per (group, coarse keys, bucket) with a partial aggregate;
3. a prefix sum over those counts gives each bucket's first number (that
   window sees one row per bucket, not per row);
4. rows are numbered within their bucket, which holds at most ``width``
   distinct fine values, and the bucket offset is added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 16


def number_within(
    df: DataFrame,
    group: Sequence[str],
    coarse: Sequence[str],
    fine: str,
    out: str,
    tiebreak: Sequence[str] = (),
    width: int = DEFAULT_WIDTH,
    start: int = 0,
    dense: bool = False,
) -> DataFrame:
    """Add ``out``: the rank from ``start`` within ``group`` ordered by
    ``coarse`` columns (few distinct values per group), then ``fine``
    (nulls first), then ``tiebreak``. Group and coarse columns must not be
    null; ``fine`` must be a non-negative integer or null.

    With ``dense=True`` rows equal in ``coarse`` and ``fine`` share a number
    and numbers have no gaps; otherwise every row gets its own number.
    """
    group, coarse, tiebreak = list(group), list(coarse), list(tiebreak)
    bucket = "_nw_bucket"
    b = df.withColumn(bucket, F.floor(F.coalesce(F.col(fine), F.lit(-1)) / F.lit(width)))
    keys = group + coarse + [bucket]
    if dense:
        counts = b.groupBy(*keys).agg(F.count_distinct(F.coalesce(F.col(fine), F.lit(-1))).alias("_nw_n"))
    else:
        counts = b.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nw_n"))
    order = [F.col(c).asc_nulls_first() for c in coarse] + [F.col(bucket).asc()]
    w = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.withColumn("_nw_off", F.sum("_nw_n").over(w) - F.col("_nw_n")).drop("_nw_n")
    joined = b.join(offsets, on=keys, how="inner")
    inner = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(
        F.col(fine).asc_nulls_first(), *[F.col(t).asc_nulls_first() for t in tiebreak]
    )
    rank = F.dense_rank().over(inner) if dense else F.row_number().over(inner)
    return joined.withColumn(out, (F.col("_nw_off") + rank - 1 + start).cast("long")).drop(bucket, "_nw_off")
