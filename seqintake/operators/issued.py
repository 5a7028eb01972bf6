"""Identifiers issued by the service for cleaned samples, matched by the digests of their files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqintake.operators.validation import MIN_FILE_BYTES

REPLY = "batch struct<guid: string, samples: array<struct<hash: string, guid: string>>>"
MATES = {"reads": 0, "reads_1": 1, "reads_2": 2}


def latest_replies(replies: DataFrame) -> DataFrame:
    """Each sheet's latest good reply: ``sheet_id, anon_batch, issued`` with the issued ``hash, guid`` pairs.

    ``replies`` holds ``reply_id, sheet_id, http_code, body, received_at``. Errors
    and bodies of another shape are no replies.
    """
    parsed = replies.filter("http_code < 400").withColumn("batch", F.from_json("body", REPLY)["batch"])
    good = parsed.filter("batch.guid IS NOT NULL AND batch.samples IS NOT NULL")
    latest = good.groupBy("sheet_id").agg(F.max_by("batch", F.struct("received_at", "reply_id")).alias("batch"))
    return latest.select("sheet_id", F.col("batch.guid").alias("anon_batch"), F.col("batch.samples").alias("issued"))


def sample_digests(cleaned: DataFrame) -> DataFrame:
    """Per sample, the digest it is known by (that of ``reads_1`` or ``reads``) and its usable file types."""
    first = F.col("file_type").isin("reads", "reads_1")
    return cleaned.groupBy("sheet_id", "sample_name").agg(
        F.max(F.when(first, F.col("md5"))).alias("digest"),
        F.collect_set(F.when(F.col("length") >= MIN_FILE_BYTES, F.col("file_type"))).alias("usable"))


def attach_issued_ids(samples: DataFrame, cleaned: DataFrame, replies: DataFrame) -> DataFrame:
    """``samples`` (``sheet_id, sample_name`` and others) with ``digest, usable, anon_batch, guid``.

    ``guid`` is that of the last entry of the sheet's latest good reply whose
    hash equals the sample's digest; null without one.
    """
    latest = latest_replies(replies)
    entries = latest.select("sheet_id", F.posexplode("issued").alias("at", "entry")).groupBy(
        "sheet_id", F.col("entry.hash").alias("digest")).agg(F.max_by("entry.guid", "at").alias("guid"))
    return (samples.join(sample_digests(cleaned), ["sheet_id", "sample_name"], "left")
            .join(entries, ["sheet_id", "digest"], "left")
            .join(latest.drop("issued"), "sheet_id", "left"))


def issue_report(rows: DataFrame, cleaned: DataFrame, replies: DataFrame) -> DataFrame:
    """Whether each row can be submitted under its issued identifier, and if not, why.

    ``rows`` are prepared rows of valid sheets. Adds ``anon_batch,
    anon_sample_name, issue, submitted, files``. ``issue`` is the first that
    holds of: a cleaned file is missing or tiny (``not cleaned``), the sheet has
    no good reply (``no reply``), the reply lacks the sample's digest
    (``unmatched``), or another row got the same identifier (``collision``). A
    sheet is submitted only if none of its rows has an issue.
    """
    paired = F.col("instrument_platform") == "Illumina"
    needed = F.when(paired, F.array(F.lit("reads_1"), F.lit("reads_2"))).otherwise(F.array(F.lit("reads")))
    found = attach_issued_ids(rows, cleaned, replies)
    shared = found.filter("guid IS NOT NULL").groupBy("sheet_id", "guid").agg((F.count("*") > 1).alias("shared"))
    issue = (F.when(F.coalesce(F.size(F.array_except(needed, "usable")), F.lit(1)) > 0, "not cleaned")
             .when(F.col("anon_batch").isNull(), "no reply").when(F.col("guid").isNull(), "unmatched").when(F.col("shared"), "collision"))
    judged = found.join(shared, ["sheet_id", "guid"], "left").withColumn("issue", issue)
    open_ = judged.filter("issue IS NOT NULL").select("sheet_id").distinct().withColumn("held_back", F.lit(True))
    name = F.when(F.col("issue").isNull(), F.col("guid"))
    files = F.transform(needed, lambda kind: F.concat("guid", F.lit("."), kind, F.lit(".fastq.gz")))
    return judged.join(open_, "sheet_id", "left").withColumns({
        "anon_sample_name": name, "submitted": F.col("held_back").isNull(), "files": F.when(F.col("held_back").isNull(), files),
    }).drop("digest", "usable", "guid", "shared", "held_back")
