"""URL filtering by rules and by trust that spreads over the link graph.

Rules allow or block hosts and path prefixes. A page that no rule fits is
judged by its host: trust starts at the hosts whose pages the rules allow and
follows links forward, distrust starts at the hosts whose pages are blocked and
follows links backward, since linking to bad hosts is a bad sign. Both are
personalised PageRanks over one weighted edge table of hosts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqintake.llm.frames import checkpointed, table

DAMPING = 0.85
SETTLED = 1e-3  # share of the starting scores that may still be on its way
ROUNDS_AT_ONCE = 4
HOT_SHARE = 1000  # a host with more than a thousandth of all pages is hot, so there are at most as many
LINK = r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def located(pages: DataFrame) -> DataFrame:
    """Adds ``host`` and ``path`` of each ``url``; both are empty where it is null or has no ``://``."""
    rest = F.expr("CASE WHEN locate('://', url) > 0 THEN substring(url, locate('://', url) + 3) ELSE '' END")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), CAPITALS, SMALL)
    return pages.withColumns({"host": host, "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)})


def _fits(rule: str) -> Column:
    domain, slash, path = rule.partition("/")
    return (((F.col("host") == domain) | F.col("host").endswith(f".{domain}"))
            & F.col("path").startswith(slash + path))


def ruled(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Adds the longest fitting ``rule`` and its ``ruling``; both are null where none fits.

    A rule is ``(ruling, domain/path)``. It fits its host and all subdomains
    if the page's path starts with the rule's.
    """
    longest_first = sorted(rules, key=lambda r: -len(r[1]))
    pick = lambda part: F.coalesce(*(F.when(_fits(r[1]), F.lit(r[part])) for r in longest_first),
                                   F.lit(None).cast("string"))
    return pages.withColumns({"rule": pick(1), "ruling": pick(0)})


def host_links(pages: DataFrame) -> DataFrame:
    """``host, linked, links`` from pages with ``host`` and ``html``.

    Counts links to other hosts. A host and its parent domain also count as
    linked both ways, once, because one owner answers for both.
    """
    named = pages.filter(F.col("host") != "")
    links = (named.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("linked"))
             .withColumn("linked", F.translate("linked", CAPITALS, SMALL)).filter("host != linked"))
    parent = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    family = named.select("host").distinct().select("host", parent.alias("linked")).filter("linked != ''")
    return (links.unionByName(family).unionByName(family.select(F.col("linked").alias("host"), F.col("host").alias("linked")))
            .groupBy("host", "linked").agg(F.count("*").alias("links")))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``host, trust, distrust`` after propagation from ``host, trust, distrust`` seeds.

    Every round passes on what arrived in the last one, less the damping, until
    next to nothing moves. Hosts that neither reaches have no row.
    """
    edges = links.select(F.lit("trust").alias("kind"), F.col("host").alias("giver"), F.col("linked").alias("taker"), "links") \
        .unionByName(links.select(F.lit("distrust").alias("kind"), F.col("linked").alias("giver"), F.col("host").alias("taker"), "links"))
    totals = edges.groupBy("kind", "giver").agg(F.sum("links").alias("all_links"))
    given = F.create_map(F.lit("trust"), F.col("trust").cast("double"), F.lit("distrust"), F.col("distrust").cast("double"))
    scores = checkpointed(seeds.select("host", F.explode(given).alias("kind", "moving")).filter("moving > 0")
                          .withColumn("score", F.col("moving") * (1 - DAMPING)))
    # A host also hands its score on to itself, so a round reads the last one's scores only once.
    own = edges.select("kind", F.col("taker").alias("giver")).unionByName(scores.select("kind", F.col("host").alias("giver"))).distinct()
    edges = checkpointed(edges.join(totals, ["kind", "giver"])
                         .select("kind", "giver", "taker", (F.col("links") / F.col("all_links") * DAMPING).alias("part"), F.lit(0.0).alias("kept"))
                         .unionByName(own.select("kind", "giver", F.col("giver").alias("taker"), F.lit(0.0).alias("part"), F.lit(1.0).alias("kept"))))
    left = scores.agg(F.sum("moving")).first()[0] or 0.0
    enough = SETTLED * left
    while left > enough:
        for _ in range(ROUNDS_AT_ONCE):
            arrived = F.col("moving") * F.col("part")
            scores = (scores.withColumnRenamed("host", "giver").join(edges, ["kind", "giver"]).filter("moving > 0 OR kept > 0")
                      .select(F.col("taker").alias("host"), "kind", arrived.alias("moving"),
                              (F.col("score") * F.col("kept") + arrived * (1 - DAMPING)).alias("score"))
                      .groupBy("host", "kind").agg(F.sum("moving").alias("moving"), F.sum("score").alias("score")))
        scores = checkpointed(scores)
        left = scores.agg(F.sum("moving")).first()[0] or 0.0
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every page.

    The verdict is the rule's, else that of the host: ``block`` where distrust
    outweighs trust by a margin that is wider for hosts with few pages, since
    those rest on little evidence, else ``allow``. Pages without host are
    allowed. Repeated pages are judged alike.
    """
    placed = ruled(located(pages.select("page_id", "url", "html")), rules)
    part = lambda ruling: F.avg(F.when(F.col("ruling") == ruling, 1.0).otherwise(0.0))
    seeds = checkpointed(placed.filter("host != ''").groupBy("host").agg(
        part("allow").alias("trust"), part("block").alias("distrust"), F.count("*").alias("pages")))
    hosts = checkpointed(spread(host_links(placed), seeds).join(seeds.select("host", "pages"), "host").select(
        "host", "trust", "distrust", "pages", (F.col("distrust") > F.col("trust") * (1 + 1 / F.col("pages"))).alias("bad")))
    hot = F.col("pages") * HOT_SHARE > (seeds.agg(F.sum("pages")).first()[0] or 0)
    no_host = F.struct(F.lit("").alias("host"), *(F.lit(None).cast(hosts.schema[c].dataType).alias(c) for c in hosts.columns[1:]))
    few = F.broadcast(hosts.filter(hot).unionByName(placed.sparkSession.range(1).select(no_host.alias("row")).select("row.*")))
    placed = placed.drop("html")
    scored = placed.join(few, "host").unionByName(
        placed.join(few.select("host"), "host", "left_anti").join(hosts.filter(~hot), "host", "left"))
    return (scored
            .select("page_id", "host", "path", "rule",
                    F.coalesce("ruling", F.when(F.col("bad"), "block"), F.lit("allow")).alias("verdict"),
                    F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust")))


RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page of ``pages``."""
    return judge(table(spark, tables_dir, "pages"), RULES)
