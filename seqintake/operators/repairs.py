"""Correction of the mechanical faults of sample sheets.

Only the spelling of a cell is corrected, never its meaning: white space around
it, the case of keywords, countries written by name, regions without their
accents, repeated tags and times after dates. Correcting a corrected sheet
changes nothing.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from seqintake.functions.cells import CELL_COLUMNS, cell
from seqintake.operators.rules import DATE_SQL, ENUMS

# All characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))


def _plain(text: str | None) -> str | None:
    if text is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M")).lower()


@F.pandas_udf(StringType())
def plain(texts: pd.Series) -> pd.Series:
    """Texts in lower case without accents; Spark has no function that decomposes characters."""
    return texts.map(_plain)


def trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def tidy_tags(tags: Column) -> Column:
    """``tags`` without empty and repeated pieces; the first of each stays.

    A piece that goes can leave white space at an end, and trimming that can
    make another piece empty or repeated, so this goes on until nothing changes.
    """
    pieces = lambda text: F.split(text, ":", -1)
    once = lambda text: trimmed(F.array_join(F.array_distinct(F.filter(pieces(text), lambda piece: piece != "")), ":"))
    state = lambda text, before: F.struct(text.alias("text"), (text == before).alias("settled"))
    return F.aggregate(pieces(tags), F.struct(tags.alias("text"), F.lit(False).alias("settled")),
                       lambda s, _: F.when(s["settled"], s).otherwise(state(once(s["text"]), s["text"])), lambda s: s["text"])


def country_spellings(countries: DataFrame) -> DataFrame:
    """``spelling, alpha_3``: codes and names in lower case that mean one country only."""
    spellings = countries.select("alpha_3", F.explode(F.array_distinct(F.array(F.lower("alpha_3"), F.lower("name")))).alias("spelling"))
    return spellings.groupBy("spelling").agg(F.count("*").alias("n"), F.first("alpha_3").alias("alpha_3")) \
        .filter("n = 1 AND spelling IS NOT NULL").drop("n")


def region_spellings(countries: DataFrame, subdivisions: DataFrame) -> DataFrame:
    """``country, plain_region, names``: a country's subdivision names that differ only in case and accents."""
    names = subdivisions.filter("name IS NOT NULL").join(countries.select("alpha_2", F.col("alpha_3").alias("country")), "alpha_2")
    return names.groupBy("country", plain("name").alias("plain_region")).agg(F.collect_set("name").alias("names"))


def repaired(rows: DataFrame, countries: DataFrame, subdivisions: DataFrame) -> DataFrame:
    """Sheet ``rows`` with corrected cells, and their former ones in the struct ``before``.

    Empty cells stay as they are. All other columns of ``rows`` are kept.
    """
    cells = rows.withColumn("before", F.struct(*CELL_COLUMNS)).withColumns({c: trimmed(cell(c)) for c in CELL_COLUMNS})
    fixed = {column: F.coalesce(*(F.when(F.lower(column) == word.lower(), word) for word in words), column) for column, words in ENUMS.items()}
    fixed |= {"tags": tidy_tags(F.col("tags")),
              "collection_date": F.when(F.expr(DATE_SQL).isNotNull(), F.substring("collection_date", 1, 10)).otherwise(F.col("collection_date"))}
    cells = cells.withColumns(fixed).withColumn("spelling", F.lower("country")) \
        .join(country_spellings(countries), "spelling", "left") \
        .withColumns({"country": F.coalesce("alpha_3", "country"), "plain_region": plain("region")}) \
        .join(region_spellings(countries, subdivisions), ["country", "plain_region"], "left")
    known = F.array_contains("names", F.col("region"))
    cells = cells.withColumn("region", F.when(~known & (F.size("names") == 1), F.get("names", F.lit(0))).otherwise(F.col("region")))
    return cells.select(*[F.coalesce(F.col(c), F.col("before")[c]).alias(c) if c in CELL_COLUMNS else F.col(c) for c in rows.columns], "before")


def changed_cells(repaired_rows: DataFrame) -> DataFrame:
    """``sheet_id, row_idx, column, old_value, new_value`` of each cell whose text :func:`repaired` changed."""
    changes = [F.when(F.col(c) != F.col("before")[c], F.struct(
        F.lit(c).alias("column"), F.col("before")[c].alias("old_value"), F.col(c).alias("new_value"))) for c in CELL_COLUMNS]
    return repaired_rows.select("sheet_id", "row_idx", F.explode(F.array_compact(F.array(*changes))).alias("change")) \
        .select("sheet_id", "row_idx", "change.*")
