"""Lookup sources: permitted tags per organisation and country geography."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_allowed_tags(permitted_tags: DataFrame) -> DataFrame:
    """Raw allow-list lines to ``(organisation, tag)``.

    Trailing spaces, tabs and carriage returns are removed; leading white
    space and case are kept. An organisation whose lines are all blank gets a
    single ``tag = null`` row: an empty list that permits nothing.
    """
    trimmed = permitted_tags.select(
        "organisation",
        F.regexp_replace(F.col("line"), r"[ \t\r\n]+$", "").alias("tag"),
    )
    tagged = trimmed.withColumn("tag", F.when(F.col("tag") != "", F.col("tag")))
    per_org = tagged.groupBy("organisation").agg(F.count("tag").alias("_n"))
    real = tagged.filter(F.col("tag").isNotNull()).distinct()
    empty = per_org.filter(F.col("_n") == 0).select("organisation", F.lit(None).cast("string").alias("tag"))
    return real.unionByName(empty)


def allowed_tag_lists(permitted_tags: DataFrame) -> DataFrame:
    """One row per organisation with a list: ``organisation, allowed ARRAY<STRING>``."""
    return read_allowed_tags(permitted_tags).groupBy("organisation").agg(
        F.collect_set("tag").alias("allowed")
    )


def read_geography(countries: DataFrame, subdivisions: DataFrame) -> DataFrame:
    """Countries joined to their subdivision names: ``alpha_3, alpha_2, region``.

    A country without subdivisions keeps one row with a null region;
    subdivisions of unknown countries are dropped.
    """
    subs = subdivisions.select("alpha_2", F.col("name").alias("region"))
    return countries.select("alpha_3", "alpha_2").join(subs, "alpha_2", "left").select(
        "alpha_3", "alpha_2", "region"
    )


USER_DETAILS_SCHEMA = ("userOrgDtl array<struct<userName: string, organisation: string, "
                       "tags: array<struct<tagName: string>>>>")


def allowed_tags_from_user_details(details: DataFrame) -> DataFrame:
    """Allow-lists from user-details JSON documents: ``organisation, tag``.

    ``details`` holds one JSON text per row in column ``document``; the first
    organisation entry of each document supplies the organisation and its
    tags. An organisation whose entry lists no tags gets ``tag = null`` (an
    empty list), as with raw allow-list lines.
    """
    first = details.select(F.from_json("document", USER_DETAILS_SCHEMA).alias("d")) \
        .select(F.get(F.col("d.userOrgDtl"), 0).alias("o")).filter(F.col("o").isNotNull())
    tags = first.select(F.col("o.organisation").alias("organisation"),
                        F.explode_outer(F.transform("o.tags", lambda t: t["tagName"])).alias("tag"))
    return tags.distinct()
