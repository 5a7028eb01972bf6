"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a target number of words. A document should then appear
``target / source size`` times, which is seldom a whole number. The whole part
is certain; what remains is the chance of one more copy. Pivotal rounding
settles these chances in pairs: words move at random from one document's
chance to the other's until one of them is sure to be copied or not, and the
other goes on to the next pair. Every document keeps its chance, and a
source's words end up within one document of its target.

The pairs form a reduction tree. Blocks of a bounded number of documents are
settled side by side, each passes on at most one open document, and those form
the blocks of the next level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqintake.llm.frames import checkpointed, table

BLOCK_ROWS = 256
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float, least: float = 0.0) -> DataFrame:
    """``source, source_size, documents, target`` from documents' ``source, size``.

    Sources in code-point order, null last, take the weights in turn. Together
    the targets make ``share`` times all words. No target is below ``least``
    or above ``most`` times its source; what a source cannot take is shared
    among the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    # From here there is one row per source. A source is full once the common level, in words per unit of
    # weight, passes its room divided by its weight, so in that order the level follows from running sums.
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (nth % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    words = F.sum("source_size").over(everything)
    level = (words * (share - least) - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(
        filling.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("weight", weight)
            .withColumn("room", F.col("source_size") * (most - least))
            .withColumn("full_at", F.col("room") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .withColumn("target", F.col("source_size") * least
                        + F.least(F.col("room"), F.coalesce(F.col("level") * F.col("weight"), F.col("room"))))
            .select("source", "source_size", "documents", "target"))


PIVOT = """
aggregate(
  slice(members, 2, size(members)),
  named_struct('open', members[0], 'settled', slice(members, 1, 0)),
  (state, b) -> aggregate(
    array(named_struct(
      'a', state.open, 'b', b,
      'to_b', least(state.open.chance * state.open.size, (1 - b.chance) * b.size),
      'to_a', least(b.chance * b.size, (1 - state.open.chance) * state.open.size),
      'draw', pmod(xxhash64(state.open.doc_id, b.doc_id, {level}), 1000003) / 1000003D)),
    state,
    (s, m) -> {settle}))
"""


def _settle(level: int) -> Column:
    """Settles the sorted ``members`` of a block from first to last; the last open one stays open."""
    def member(side: str, chance: str) -> str:
        return (f"named_struct('doc_id', m.{side}.doc_id, 'size', m.{side}.size, 'whole', m.{side}.whole, "
                f"'chance', {chance})")

    def state(done: str, done_chance: str, open_: str, open_chance: str) -> str:
        return (f"named_struct('open', {member(open_, open_chance)}, "
                f"'settled', concat(s.settled, array({member(done, done_chance)})))")

    # Words go to b with the probability to_a / (to_a + to_b), which leaves both chances as they were on average.
    settle = f"""CASE
      WHEN m.a.chance <= 0D OR m.a.chance >= 1D THEN {state('a', 'm.a.chance', 'b', 'm.b.chance')}
      WHEN m.draw * (m.to_a + m.to_b) < m.to_a THEN CASE
        WHEN m.a.chance * m.a.size <= (1 - m.b.chance) * m.b.size
        THEN {state('a', '0D', 'b', 'least(1D, m.b.chance + m.to_b / m.b.size)')}
        ELSE {state('b', '1D', 'a', 'greatest(0D, m.a.chance - m.to_b / m.a.size)')} END
      ELSE CASE
        WHEN m.b.chance * m.b.size <= (1 - m.a.chance) * m.a.size
        THEN {state('b', '0D', 'a', 'least(1D, m.a.chance + m.to_a / m.a.size)')}
        ELSE {state('a', '1D', 'b', 'greatest(0D, m.b.chance - m.to_a / m.b.size)')} END
    END"""
    return F.expr(PIVOT.format(level=level, settle=settle))


def mix(documents: DataFrame, weights: Sequence[float], share: float, most: int, least: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, source, size, source_size, target, copies, taken`` for
    every row of ``documents`` (``doc_id, source, text``): ``size`` in words
    (null texts have none), the source's target as in ``source_targets``, and
    ``taken = copies * size`` with ``copies`` between ``least`` and ``most``.
    The draws depend on ids alone, so reruns agree. Documents without words
    are taken ``least`` times. Rows that share an id are rounded one by one.
    """
    sizes = checkpointed(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = checkpointed(source_targets(sizes, weights, share, most, least))
    wanted = F.coalesce(F.try_divide("target", "source_size"), F.lit(float(least)))
    rows = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
            .withColumn("whole", F.when(F.col("size") == 0, least).otherwise(F.floor(wanted)))
            .withColumn("chance", F.when(F.col("size") == 0, 0.0).otherwise(wanted - F.col("whole"))))
    keep = ["source", "source_size", "target"]
    member = F.struct("doc_id", F.col("size").cast("double").alias("size"), F.col("whole").cast("int").alias("whole"), "chance")
    settled = []
    open_ = rows.select(*keep, F.col("documents").alias("left"), member.alias("member"))
    largest = targets.agg(F.max("documents")).first()[0] or 0
    level = 0
    while largest > 1:
        blocks = F.ceil(F.col("left") / BLOCK_ROWS)
        done = checkpointed(
            open_.withColumn("block", F.pmod(F.xxhash64("member.doc_id", F.lit(level)), blocks))
            .groupBy(*keep, blocks.alias("left"), "block")
            .agg(F.array_sort(F.collect_list("member")).alias("members"))
            .select(*keep, "left", _settle(level).alias("state")))
        settled.append(done.select(*keep, F.explode("state.settled").alias("member")))
        open_ = done.select(*keep, "left", F.col("state.open").alias("member"))
        largest = -(-largest // BLOCK_ROWS)
        level += 1
    last_draw = F.pmod(F.xxhash64("member.doc_id", F.lit(-1)), F.lit(1000003)) / 1000003.0
    decided = open_.select(*keep, F.col("member").withField(
        "chance", (last_draw < F.col("member.chance")).cast("double")).alias("member"))
    for part in settled:
        decided = decided.unionByName(part)
    copies = (F.col("member.whole") + F.col("member.chance")).cast("int")
    return decided.select(
        "member.doc_id", "source", F.col("member.size").cast("long").alias("size"), "source_size", "target",
        copies.alias("copies"), (copies * F.col("member.size")).cast("long").alias("taken"))


def repeated(documents: DataFrame, mixed: DataFrame) -> DataFrame:
    """``documents`` with each row as often as ``mixed`` takes its id; rows that share an id fare alike."""
    copies = mixed.groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    return (documents.join(copies, documents["doc_id"].eqNullSafe(copies["doc_id"])).drop(copies["doc_id"])
            .withColumn("_copies", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).drop("_copies"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to 150% of their words, with no source more than doubled."""
    return mix(table(spark, tables_dir, "documents"), (5, 2, 1), share=1.5, most=2)
