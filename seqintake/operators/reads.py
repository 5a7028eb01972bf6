"""Read-level operators: BAM records to reads, mate collation, the target filter and renumbering."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqintake.functions import kmers as KM
from seqintake.operators.layout import PAIRED_BAM, SINGLE_BAM
from seqintake.operators.ranking import number_within
from seqintake.session import materialize

SECONDARY_OR_SUPPLEMENTARY = 0x900
FIRST, SECOND, REVERSE = 0x40, 0x80, 0x10
MIN_COVERED = 50
MIN_FRACTION = 0.5
TARGET_PATH = "reference/target.fasta"


def _bit(flag: Column, bit: int) -> Column:
    return (flag.bitwiseAND(F.lit(bit))) != 0


def reverse_complement(seq: Column) -> Column:
    """Bases reversed with A<->T and C<->G swapped; N and other letters kept."""
    return F.reverse(F.translate(seq, "ACGT", "TGCA"))


def original_orientation(df: DataFrame) -> DataFrame:
    """Undo the aligner's reverse-complementing of records with flag bit 0x10."""
    rev = _bit(F.col("flag"), REVERSE)
    return df.withColumns({
        "seq": F.when(rev & (F.col("seq") != "*"), reverse_complement(F.col("seq"))).otherwise(F.col("seq")),
        "qual": F.when(rev & (F.col("qual") != "*"), F.reverse(F.col("qual"))).otherwise(F.col("qual")),
    })


def bam_alignments(rows: DataFrame, alignments: DataFrame, layout: str) -> DataFrame:
    """Alignment records of the BAM files named by prepared rows of ``layout`` sheets."""
    named = rows.filter((F.col("layout") == layout) & F.col("bam").isNotNull()) \
        .select(F.concat(F.col("base_dir"), F.lit("/"), F.col("bam")).alias("path"))
    return alignments.join(named.distinct(), "path", "left_semi")


def _primary(alignments: DataFrame) -> DataFrame:
    return alignments.filter(F.col("flag").bitwiseAND(F.lit(SECONDARY_OR_SUPPLEMENTARY)) == 0)


def _mate(flag: Column) -> Column:
    first, second = _bit(flag, FIRST), _bit(flag, SECOND)
    return F.when(first & ~second, F.lit(1)).when(second & ~first, F.lit(2))


def collate_mates(alignments: DataFrame) -> DataFrame:
    """Per template ``(path, qname)`` the first mate-1 and mate-2 record, without a global sort.

    ``path, qname, record_1, record_2, n_records``; a hash aggregate, so each
    template's records meet in one task whatever the file order.
    """
    p = _primary(alignments).withColumn("_mate", _mate(F.col("flag")))
    return p.groupBy("path", "qname").agg(
        F.min(F.when(F.col("_mate") == 1, F.col("record_idx"))).alias("record_1"),
        F.min(F.when(F.col("_mate") == 2, F.col("record_idx"))).alias("record_2"),
        F.count(F.lit(1)).alias("n_records"),
    )


def alignments_to_paired_reads(alignments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Paired records to mate-1 and mate-2 reads in original orientation.

    Returns ``(reads, unmated)``: reads are ``path, qname, mate, name, seq,
    qual, record_idx`` with names suffixed ``/1`` and ``/2``; ``unmated``
    counts per path the records of templates lacking a mate, which are dropped.
    """
    p = original_orientation(_primary(alignments)).withColumn("_mate", _mate(F.col("flag"))) \
        .filter(F.col("_mate").isNotNull())
    rec = F.struct("record_idx", "seq", "qual")
    t = p.groupBy("path", "qname").agg(
        F.min_by(rec, F.when(F.col("_mate") == 1, F.col("record_idx"))).alias("_r1"),
        F.min_by(rec, F.when(F.col("_mate") == 2, F.col("record_idx"))).alias("_r2"),
        F.count(F.lit(1)).alias("_n"),
        F.max((F.col("_mate") == 1).cast("int")).alias("_has1"),
        F.max((F.col("_mate") == 2).cast("int")).alias("_has2"),
    )
    mated = (F.col("_has1") == 1) & (F.col("_has2") == 1)
    unmated = t.filter(~mated).groupBy("path").agg(F.sum("_n").alias("unmated_records"))
    both = t.filter(mated).select(
        "path", "qname",
        F.explode(F.array(
            F.struct(F.lit(1).alias("mate"), F.col("_r1").alias("r")),
            F.struct(F.lit(2).alias("mate"), F.col("_r2").alias("r")),
        )).alias("m"),
    )
    reads = both.select(
        "path", "qname", F.col("m.mate").alias("mate"),
        F.concat(F.col("qname"), F.when(F.col("m.mate") == 1, F.lit("/1")).otherwise(F.lit("/2"))).alias("name"),
        F.col("m.r.seq").alias("seq"), F.col("m.r.qual").alias("qual"),
        F.col("m.r.record_idx").alias("record_idx"),
    )
    return reads, unmated


def alignments_to_single_reads(alignments: DataFrame) -> DataFrame:
    """Single-end records (both or neither mate bit) to reads in original order; no shuffle."""
    flag = F.col("flag")
    single = _bit(flag, FIRST) == _bit(flag, SECOND)
    p = original_orientation(_primary(alignments).filter(single))
    return p.select("path", "record_idx", F.col("qname").alias("name"), "seq", "qual")


# ---------------------------------------------------------------- target filter

def target_sequence(genomes: DataFrame, path: str | None = TARGET_PATH) -> DataFrame:
    """All records of the target file, or of all files without a ``path``, one row each."""
    return (genomes.filter(F.col("path") == path) if path else genomes).select("seq")


def _target_pages(batches):
    for pdf in batches:
        pages = KM.packed_pages(KM.target_pages(pdf["seq"]))
        yield pd.DataFrame({"page": list(pages), "bits": list(pages.values())})


def _merged_pages(batches):
    merged = {}
    for pdf in batches:
        for page, packed in zip(pdf["page"], pdf["bits"]):
            bits = np.frombuffer(zlib.decompress(packed), np.uint8)
            merged[page] = merged[page] | bits if page in merged else bits
    pages = KM.packed_pages(merged)
    yield pd.DataFrame({"page": list(pages), "bits": list(pages.values())})


def target_table(genomes: DataFrame, path: str | None = TARGET_PATH) -> KM.KmerTable:
    """The k-mers of all records at ``path``, from partial tables that tasks build and merge.

    Its size is bounded whatever the target's: at most 128 MiB, and little for a small one.
    """
    target = target_sequence(genomes, path)
    schema = "page int, bits binary"
    pages = target.mapInPandas(_target_pages, schema).repartition("page").mapInPandas(_merged_pages, schema).collect()
    if not pages and target.filter("seq != ''").isEmpty():
        raise ValueError(f"no target sequence at {path}")
    return KM.KmerTable({r["page"]: bytes(r["bits"]) for r in pages})


def coverage_udf(pages_broadcast):
    """A pandas UDF scoring reads against the k-mer table of broadcast pages."""
    @F.pandas_udf("int")
    def covered(seq: pd.Series) -> pd.Series:
        shared = pages_broadcast.value  # stays with the Python process, so its tasks unpack the table once
        if "table" not in shared:
            shared["table"] = KM.KmerTable(shared["pages"])
        return KM.covered_bases(seq, shared["table"])
    return covered


def passes(covered: Column, length: Column) -> Column:
    return (covered >= F.lit(MIN_COVERED)) | (covered.cast("double") >= F.lit(MIN_FRACTION) * length)


def score_reads(reads: DataFrame, genomes: DataFrame, table: KM.KmerTable | None = None) -> DataFrame:
    """Add ``length``, ``covered`` and ``passed`` to every read, where it lies.

    ``table`` is the target's, if it is known already. Reads that have their scores keep them.
    """
    if "passed" in reads.columns:
        return reads
    bc = reads.sparkSession.sparkContext.broadcast({"pages": (table or target_table(genomes)).pages})
    scored = reads.withColumns({"length": F.length("seq").cast("int"), "covered": coverage_udf(bc)(F.col("seq"))})
    return scored.withColumn("passed", passes(F.col("covered"), F.col("length")))


def keep_target_reads(reads: DataFrame, genomes: DataFrame, table=None) -> DataFrame:
    """Long single reads (mate 0) scored on both strands: ``..., length, covered, kept``."""
    s = score_reads(reads.filter(F.col("mate") == 0), genomes, table)
    return s.select("sheet_id", "sample_name", "read_idx", "length", "covered", F.col("passed").alias("kept"))


def keep_target_pairs(reads: DataFrame, genomes: DataFrame, table=None) -> DataFrame:
    """Short pairs (mates 1 and 2): both kept when either mate passes.

    Scores are computed where the reads lie; only the small score rows are
    shuffled to bring mates together.
    """
    s = score_reads(reads.filter(F.col("mate").isin(1, 2)), genomes, table)
    return s.groupBy("sheet_id", "sample_name", "read_idx").agg(
        F.max(F.when(F.col("mate") == 1, F.col("covered"))).alias("covered_1"),
        F.max(F.when(F.col("mate") == 2, F.col("covered"))).alias("covered_2"),
        F.bool_or(F.col("passed")).alias("kept"),
    )


def kept_templates(reads: DataFrame, genomes: DataFrame, table=None) -> DataFrame:
    """``sheet_id, sample_name, read_idx, kept`` for every template, single or paired.

    All reads are scored in one pass, whose small score rows are stored.
    """
    scored = materialize(score_reads(reads, genomes, table).select(
        "sheet_id", "sample_name", "read_idx", "mate", "length", "covered", "passed"), "read-scores")
    single = keep_target_reads(scored, genomes).select("sheet_id", "sample_name", "read_idx", "kept")
    pairs = keep_target_pairs(scored, genomes).select("sheet_id", "sample_name", "read_idx", "kept")
    return single.unionByName(pairs)


def template_names(templates: DataFrame) -> DataFrame:
    """New names of the kept templates, 1..n per sample in read order: ``sheet_id, sample_name, read_idx, new_name``.

    Ranks come from :func:`seqintake.operators.ranking.number_within`, so a
    sample holding a large share of all reads is numbered in bounded buckets.
    """
    kept = templates.filter(F.col("kept")).select("sheet_id", "sample_name", "read_idx").distinct()
    ranked = number_within(kept, ["sheet_id", "sample_name"], [], "read_idx", "_rank", start=1, dense=True)
    return ranked.select("sheet_id", "sample_name", "read_idx", F.col("_rank").cast("string").alias("new_name"))


def renumber_reads(reads: DataFrame, templates: DataFrame) -> DataFrame:
    """The keys of all reads of kept templates with their ``new_name``; mates share a name."""
    return reads.select("sheet_id", "sample_name", "read_idx", "mate").join(
        template_names(templates), ["sheet_id", "sample_name", "read_idx"])


# ---------------------------------------------------------------- per-sample cleaning

def sample_reads(rows: DataFrame, reads: DataFrame, alignments: DataFrame) -> DataFrame:
    """All reads offered for the samples of prepared ``rows``:
    ``sheet_id, sample_name, read_idx, mate, name, seq, qual``.

    FASTQ sheets take their reads from ``reads``; BAM sheets convert the
    records of the sample's BAM, numbering templates by their first record.
    """
    samples = rows.filter(F.col("sample_name").isNotNull()).select("sheet_id", "sample_name", "layout", "base_dir",
                                                                   "bam")
    fastq = reads.join(samples.filter(~F.col("layout").isin(PAIRED_BAM, SINGLE_BAM))
                       .select("sheet_id", "sample_name").distinct(), ["sheet_id", "sample_name"], "left_semi")
    owner = samples.filter(F.col("bam").isNotNull()).select(
        "sheet_id", "sample_name", "layout", F.concat(F.col("base_dir"), F.lit("/"), F.col("bam")).alias("path"))
    paired_recs = alignments.join(owner.filter(F.col("layout") == PAIRED_BAM).select("path").distinct(),
                                  "path", "left_semi")
    pr, _ = alignments_to_paired_reads(paired_recs)
    first_rec = pr.groupBy("path", "qname").agg(F.min("record_idx").alias("read_idx"))
    paired = pr.join(first_rec, ["path", "qname"]).join(owner.filter(F.col("layout") == PAIRED_BAM), "path") \
        .select("sheet_id", "sample_name", "read_idx", "mate", "name", "seq", "qual")
    single_recs = alignments.join(owner.filter(F.col("layout") == SINGLE_BAM).select("path").distinct(),
                                  "path", "left_semi")
    single = alignments_to_single_reads(single_recs).join(owner.filter(F.col("layout") == SINGLE_BAM), "path") \
        .select("sheet_id", "sample_name", F.col("record_idx").alias("read_idx"), F.lit(0).alias("mate"),
                "name", "seq", "qual")
    return fastq.select("sheet_id", "sample_name", "read_idx", "mate", "name", "seq", "qual") \
        .unionByName(paired).unionByName(single)


def clean_samples(rows: DataFrame, offered: DataFrame, genomes: DataFrame, table=None) -> tuple[DataFrame, DataFrame]:
    """Per-sample outcome of cleaning and the template verdicts it rests on.

    Returns ``(outcome, templates)``. ``outcome`` has one row per sample of
    ``rows``: ``reads_in`` templates offered, ``reads_kept``, ``status`` and
    ``sheet_failed`` (some sample of the same sheet kept nothing).
    """
    templates = kept_templates(offered, genomes, table)
    return sample_outcomes(rows, templates), templates


def sample_outcomes(rows: DataFrame, templates: DataFrame) -> DataFrame:
    """The outcome of :func:`clean_samples` from template verdicts that are known already."""
    counts = templates.groupBy("sheet_id", "sample_name").agg(
        F.count(F.lit(1)).alias("reads_in"), F.count_if(F.col("kept")).alias("reads_kept"))
    samples = rows.filter(F.col("sample_name").isNotNull()).select("sheet_id", "sample_name").distinct()
    out = samples.join(counts, ["sheet_id", "sample_name"], "left").na.fill(0, ["reads_in", "reads_kept"])
    out = out.withColumn("status", F.when(F.col("reads_kept") > 0, "ok").otherwise("failed"))
    failed = out.groupBy("sheet_id").agg(F.bool_or(F.col("status") == "failed").alias("sheet_failed"))
    return out.join(failed, "sheet_id").select(
        "sheet_id", "sample_name", F.col("reads_in").cast("long"), F.col("reads_kept").cast("long"),
        "status", "sheet_failed")


def cleaning_failure_documents(rows: DataFrame, outcome: DataFrame, files: DataFrame) -> DataFrame:
    """``{"submission": {"status": "failure", "samples": [{sample, error}]}}`` per failed sheet.

    There is one entry per cleaned file (``sheet_id, sample_name, mate, path``)
    of each sample left without reads: all first mates in row order, then all second ones.
    """
    bad = outcome.filter(F.col("status") == "failed").select("sheet_id", "sample_name")
    name = F.element_at(F.split("path", "/"), -1)
    entry = F.struct("mate", "row_idx", F.col("sample_name").alias("sample"),
                     F.concat(name, F.lit(" is too small (< 100 bytes)")).alias("error"))
    items = files.join(bad, ["sheet_id", "sample_name"]).join(rows.select("sheet_id", "sample_name", "row_idx"), ["sheet_id", "sample_name"]) \
        .groupBy("sheet_id").agg(F.array_sort(F.collect_list(entry)).alias("samples"))
    samples = F.transform("samples", lambda s: s.dropFields("mate", "row_idx"))
    doc = F.struct(F.struct(F.lit("failure").alias("status"), samples.alias("samples")).alias("submission"))
    return items.select("sheet_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"))
