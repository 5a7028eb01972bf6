"""Sheet validation: every check, the union of their errors, stage gating and reports.

The stages a sheet passes through, with the first failing one reported alone:

0. the sheet file exists and its first line is UTF-8;
1. structure: rows present, current layout, a key column, keys filled and
   unique (only the first failing rule of this stage is reported);
2. field rules: required columns, empty cells, characters, keywords, dates,
   geography, platform and tags;
3. BAM files named by a BAM sheet exist and are not tiny;
4. read files and layout: FASTQ files exist, file names, extra columns,
   repeated paths, region within country, platform against layout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqintake.functions.cells import FILE_COLUMNS, LEGACY_COLUMNS, REQUIRED_COLUMNS
from seqintake.operators.layout import PAIRED_BAM, PAIRED_FASTQ, SINGLE_BAM, SINGLE_FASTQ, prepared_rows, sheet_info
from seqintake.operators.ranking import number_within
from seqintake.operators.rules import (
    K1_STAGE1,
    K1_STAGE4,
    ERROR_COLUMNS,
    RuleSet,
    default_rules,
    evaluate_row_rules,
    evaluate_sheet_rules,
)
from seqintake.session import materialize
from seqintake.sources.lookups import allowed_tag_lists

MIN_FILE_BYTES = 100


@dataclass
class Inputs:
    """The tables validation reads; lookups may be left out by checks that do not need them."""

    sheets: DataFrame
    sheet_rows: DataFrame
    files: DataFrame | None = None
    countries: DataFrame | None = None
    subdivisions: DataFrame | None = None
    permitted_tags: DataFrame | None = None
    stored_sheets: DataFrame | None = None  # sheet_id of sheets that exist; by default those among ``files``


# ---------------------------------------------------------------- lookups

def annotate_lookups(rows: DataFrame, inp: Inputs) -> DataFrame:
    """Attach lookup results to each row with broadcast left joins.

    Adds ``_country_a2`` (alpha-2 of a known country code), ``_region_known``,
    ``_region_in_country`` and ``_allowed`` (the organisation's allow-list).
    A missing lookup table leaves its columns null.
    """
    if inp.countries is not None:
        c = inp.countries.select(F.col("alpha_3").alias("country"), F.col("alpha_2").alias("_country_a2"))
        rows = rows.join(c, "country", "left")
    else:
        rows = rows.withColumn("_country_a2", F.lit(None).cast("string"))
    if inp.subdivisions is not None:
        names = inp.subdivisions.select(F.col("name").alias("region")).distinct().withColumn(
            "_region_known", F.lit(True))
        pairs = inp.subdivisions.select(F.col("name").alias("region"), F.col("alpha_2").alias("_country_a2")) \
            .distinct().withColumn("_region_in_country", F.lit(True))
        rows = rows.join(names, "region", "left")
        rows = rows.join(pairs, ["region", "_country_a2"], "left")
    else:
        rows = rows.withColumns({"_region_known": F.lit(None).cast("boolean"),
                                 "_region_in_country": F.lit(None).cast("boolean")})
    if inp.permitted_tags is not None:
        lists = allowed_tag_lists(inp.permitted_tags).withColumnRenamed("allowed", "_allowed")
        rows = rows.join(lists, "organisation", "left")
    else:
        rows = rows.withColumn("_allowed", F.lit(None).cast("array<string>"))
    return rows


# ---------------------------------------------------------------- header rules

def _sheet_error(df: DataFrame, stage: int, k1: int, k2, error) -> DataFrame:
    k2c = k2 if not isinstance(k2, int) else F.lit(k2)
    return df.select(
        "sheet_id", F.lit(stage).alias("stage"), F.lit(k1).alias("k1"), k2c.cast("int").alias("k2"),
        F.lit(None).cast("long").alias("row_idx"), F.lit(None).cast("string").alias("sample"),
        error.alias("error"), F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("column"),
    )


def check_empty_sheet(info: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    present = sheet_rows.select("sheet_id").distinct()
    empty = info.join(present, "sheet_id", "left_anti")
    return _sheet_error(empty, 1, K1_STAGE1["empty_sheet"], 0, F.lit("no samples in upload CSV")) \
        .withColumn("rule", F.lit("check_empty_sheet"))


def check_legacy_header(info: DataFrame) -> DataFrame:
    legacy = F.array(*[F.lit(c) for c in LEGACY_COLUMNS])
    bad = info.filter(F.size(F.array_except(legacy, F.col("header"))) == 0)
    return _sheet_error(bad, 1, K1_STAGE1["legacy_header"], 0,
                        F.lit("upload CSV in old format; please provide in new format")) \
        .withColumn("rule", F.lit("check_legacy_header"))


def check_key_column(info: DataFrame) -> DataFrame:
    bad = info.filter(~F.array_contains(F.col("header"), "sample_name"))
    return _sheet_error(bad, 1, K1_STAGE1["key_column"], 0, F.lit("no sample_name column in upload CSV")) \
        .withColumn("rule", F.lit("check_key_column"))


def check_required_columns(info: DataFrame) -> DataFrame:
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    missing = info.select("sheet_id", F.posexplode(
        F.filter(required, lambda c: ~F.array_contains(F.col("header"), c))).alias("k2", "col"))
    return _sheet_error(missing, 2, 0, F.col("k2"),
                        F.concat(F.lit("column "), F.col("col"), F.lit(" missing from upload CSV"))) \
        .withColumn("rule", F.lit("check_required_columns"))


def check_file_columns(info: DataFrame) -> DataFrame:
    """Sheets whose header names no read files: the columns that a pair of FASTQ files would need."""
    needed = F.array(F.lit("fastq1"), F.lit("fastq2"))
    missing = info.filter(~F.array_contains("header", "bam") & ~F.array_contains("header", "fastq")).select("sheet_id", F.posexplode(
        F.filter(needed, lambda c: ~F.array_contains(F.col("header"), c))).alias("k2", "col"))
    return _sheet_error(missing, 2, 0, F.col("k2") + len(REQUIRED_COLUMNS),
                        F.concat(F.lit("column "), F.col("col"), F.lit(" missing from upload CSV"))) \
        .withColumn("rule", F.lit("check_file_columns"))


def allowed_columns(layout):
    base = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    return (
        F.when(layout == PAIRED_FASTQ, F.concat(base, F.array(F.lit("fastq1"), F.lit("fastq2"))))
        .when(layout == SINGLE_FASTQ, F.concat(base, F.array(F.lit("fastq"))))
        .when(layout.isin(PAIRED_BAM, SINGLE_BAM), F.concat(base, F.array(F.lit("bam"))))
    )


def check_unexpected_columns(info: DataFrame) -> DataFrame:
    with_layout = info.filter(F.col("layout").isNotNull())
    extra = with_layout.select("sheet_id", F.posexplode(F.filter(
        F.array_distinct(F.col("header")),
        lambda c: ~F.array_contains(allowed_columns(F.col("layout")), c))).alias("k2", "col"))
    return _sheet_error(extra, 4, K1_STAGE4["unexpected"], F.col("k2"),
                        F.concat(F.lit("unexpected column "), F.col("col"), F.lit(" found in upload CSV"))) \
        .withColumn("rule", F.lit("check_unexpected_columns"))


# ---------------------------------------------------------------- file rules

def file_cells(rows: DataFrame) -> DataFrame:
    """One row per row and file column of the sheet's layout:
    ``sheet_id, row_idx, sample_name, base_dir, column, cell``."""
    exploded = rows.select("sheet_id", "row_idx", "sample_name", "base_dir",
                           *FILE_COLUMNS, F.explode("file_columns").alias("column"))
    value = F.lit(None).cast("string")
    for c in FILE_COLUMNS:
        value = F.when(F.col("column") == c, F.col(c)).otherwise(value)
    return exploded.select("sheet_id", "row_idx", "sample_name", "base_dir", "column", value.alias("cell"))


def named_files(files: DataFrame, paths: DataFrame) -> DataFrame:
    """The inventory rows (``path, length``) of the given paths only.

    The inventory of all stored files can be far larger than the set of paths
    the sheets name. A semi join against the distinct named paths (broadcast
    when small) reduces it while it is scanned, so the outer join that follows
    never shuffles the whole inventory.
    """
    return files.select("path", "length").join(paths.select("path").distinct(), "path", "left_semi")


def check_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Missing, absent or tiny read files; stage 3 for BAM, 4 for FASTQ."""
    fc = file_cells(rows).withColumn("path", F.concat(F.col("base_dir"), F.lit("/"), F.col("cell")))
    inv = named_files(files, fc.select("path"))
    j = fc.join(inv, "path", "left")
    error = (
        F.when(F.col("cell").isNull(), F.concat(F.col("column"), F.lit(" not specified")))
        .when(F.col("length").isNull(), F.concat(F.col("cell"), F.lit(" does not exist")))
        .when(F.col("length") < MIN_FILE_BYTES, F.concat(F.col("cell"), F.lit(" is too small (< 100 bytes)")))
    )
    k2 = F.lit(None).cast("int")
    for i, c in enumerate(FILE_COLUMNS):
        k2 = F.when(F.col("column") == c, F.lit(i)).otherwise(k2)
    out = j.withColumn("error", error).filter(F.col("error").isNotNull())
    return out.select(
        "sheet_id",
        F.when(F.col("column") == "bam", F.lit(3)).otherwise(F.lit(4)).alias("stage"),
        F.lit(K1_STAGE4["files"]).alias("k1"), k2.alias("k2"), "row_idx",
        F.col("sample_name").alias("sample"), "error", F.lit("check_files").alias("rule"), "column",
    )


def check_unique_files(rows: DataFrame) -> DataFrame:
    """Read-file paths named by more than one row within one column of a sheet."""
    fc = file_cells(rows).filter(F.col("cell").isNotNull())
    counts = fc.groupBy("sheet_id", "column", "cell").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    dup = fc.join(counts, ["sheet_id", "column", "cell"])
    k2 = F.lit(None).cast("int")
    for i, c in enumerate(FILE_COLUMNS):
        k2 = F.when(F.col("column") == c, F.lit(i)).otherwise(k2)
    return dup.select(
        "sheet_id", F.lit(4).alias("stage"), F.lit(K1_STAGE4["unique_files"]).alias("k1"), k2.alias("k2"),
        "row_idx", F.col("sample_name").alias("sample"),
        F.concat(F.col("column"), F.lit(" must be unique in the upload CSV")).alias("error"),
        F.lit("check_unique_files").alias("rule"), "column",
    )


# ---------------------------------------------------------------- audit (stage 0)

def audit_sheets(sheets: DataFrame, files: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Sheets whose file is absent, or whose ``header_bytes`` are not UTF-8 after one BOM.

    ``stored`` lists the ``sheet_id`` of files that exist, if ``files`` doesn't tell.
    """
    if stored is None:
        stored = named_files(files, sheets.select(F.col("sheet_id").alias("path"))).select(F.col("path").alias("sheet_id"))
    stored = stored.withColumn("_exists", F.lit(True))
    j = sheets.select("sheet_id", "header_bytes").join(stored, "sheet_id", "left")
    hb = F.col("header_bytes")
    bom = F.lit(bytes([0xEF, 0xBB, 0xBF]))
    body = F.when(F.substring(hb, 1, 3) == bom, F.expr("substring(header_bytes, 4)")).otherwise(hb)
    error = (
        F.when(F.col("_exists").isNull(), F.lit("upload CSV does not exist"))
        .when(hb.isNotNull() & ~F.is_valid_utf8(body.cast("string")), F.lit("upload CSV is not UTF-8"))
    )
    out = j.withColumn("error", error).filter(F.col("error").isNotNull())
    return _sheet_error(out, 0, 0, 0, F.col("error")).withColumn("rule", F.lit("audit_sheets"))


# ---------------------------------------------------------------- assembling

@dataclass
class Prepared:
    info: DataFrame
    rows: DataFrame


def prepare(inp: Inputs, lookups: bool = True, write: bool = True) -> Prepared:
    """Readable sheets and their annotated rows; the rows are written once as a table.

    The rows feed many rule branches; writing them cuts the lineage so every
    branch scans one table instead of repeating the joins. The per-sheet frame
    is a small aggregate and is simply recomputed. ``write=False`` keeps the
    rows lazy, for callers that read them once.
    """
    info = sheet_info(inp.sheets, inp.sheet_rows)
    rows = prepared_rows(inp.sheets, inp.sheet_rows, info)
    if lookups:
        rows = annotate_lookups(rows, inp)
    return Prepared(info, materialize(rows, "sheet-cells") if write else rows)


def rule_errors(p: Prepared, rules: RuleSet) -> DataFrame:
    return evaluate_row_rules(p.rows, rules.row_rules).unionByName(
        evaluate_sheet_rules(p.rows, rules.sheet_rules))


def collect_errors(inp: Inputs, as_of: str | None, rules: RuleSet | None = None, prepared: Prepared | None = None
                   ) -> DataFrame:
    """Every error of every rule for every sheet, ungated, numbered in reporting order.

    Columns: ``sheet_id, stage, position, row_idx, sample, error`` plus the
    ordering keys ``k1, k2``.
    """
    rules = rules if rules is not None else default_rules(as_of)
    p = prepared if prepared is not None else prepare(inp)
    parts = [
        audit_sheets(inp.sheets, inp.files, inp.stored_sheets),
        check_empty_sheet(p.info, inp.sheet_rows),
        check_legacy_header(p.info),
        check_key_column(p.info),
        check_required_columns(p.info),
        check_file_columns(p.info),
        check_unexpected_columns(p.info),
        rule_errors(p, rules),
        check_files(p.rows, inp.files),
        check_unique_files(p.rows),
    ]
    errors = parts[0]
    for part in parts[1:]:
        errors = errors.unionByName(part.select(*ERROR_COLUMNS))
    return number_errors(materialize(errors, "sheet-errors"))


def number_errors(errors: DataFrame, out: str = "position") -> DataFrame:
    return number_within(errors, ["sheet_id"], ["stage", "k1", "k2"], "row_idx", out, tiebreak=["error"])


def gate_stages(errors: DataFrame) -> DataFrame:
    """Keep each sheet's first failing stage; at stage 1 only its first failing rule.

    The kept errors form one contiguous run of positions, so renumbering is a
    subtraction of the run's first position, found by one per-sheet aggregate.
    """
    gate_k1 = F.when(F.col("stage") == 1, F.col("k1")).otherwise(F.lit(-1))
    g = errors.withColumn("_gate", F.struct(F.col("stage"), gate_k1.alias("k1")))
    first = g.groupBy("sheet_id").agg(F.min(F.struct("_gate", "position")).alias("_first"))
    j = g.join(first, "sheet_id").filter(F.col("_gate") == F.col("_first._gate"))
    return j.withColumn("position", (F.col("position") - F.col("_first.position")).cast("int")) \
        .drop("_gate", "_first")


def read_file_names(rows: DataFrame) -> DataFrame:
    """The read files each row names, or will name once its BAM is converted."""
    stem = F.substring_index(F.col("bam"), ".bam", 1)
    lay = F.col("layout")
    return rows.withColumn(
        "files",
        F.when(lay == PAIRED_FASTQ, F.array("fastq1", "fastq2"))
        .when(lay == SINGLE_FASTQ, F.array("fastq"))
        .when(lay == PAIRED_BAM, F.array(F.concat(stem, F.lit("_1.fastq.gz")), F.concat(stem, F.lit("_2.fastq.gz"))))
        .when(lay == SINGLE_BAM, F.array(F.concat(stem, F.lit(".fastq.gz")))),
    )


def validate_sheets(inp: Inputs, as_of: str | None, rules: RuleSet | None = None) -> DataFrame:
    """Per sheet, either its samples with their read files or its first failing stage's errors.

    Columns: ``sheet_id, status, position, sample, files, error``.
    """
    p = prepare(inp)
    gated = gate_stages(collect_errors(inp, as_of, rules, p))
    failures = gated.select(
        "sheet_id", F.lit("failure").alias("status"), F.col("position").cast("int").alias("position"),
        "sample", F.lit(None).cast("array<string>").alias("files"), "error",
    )
    failed = gated.select("sheet_id").distinct()
    rows = p.rows.join(failed, "sheet_id", "left_anti")
    ok = number_within(read_file_names(rows), ["sheet_id"], [], "row_idx", "position")
    completed = ok.select(
        "sheet_id", F.lit("completed").alias("status"), F.col("position").cast("int").alias("position"),
        F.col("sample_name").alias("sample"), "files", F.lit(None).cast("string").alias("error"),
    )
    return failures.unionByName(completed)


def validation_report(validated: DataFrame) -> DataFrame:
    """One nested result per sheet: ``sheet_id, status, samples`` in position order."""
    items = F.struct("position", "sample", "files", "error")
    per = validated.groupBy("sheet_id", "status").agg(F.array_sort(F.collect_list(items)).alias("_items"))
    return per.select(
        "sheet_id", "status",
        F.transform("_items", lambda x: F.struct(
            x["sample"].alias("sample"), x["files"].alias("files"), x["error"].alias("error"))).alias("samples"),
    )


def validation_documents(report: DataFrame) -> DataFrame:
    """JSON text per sheet, ``{"validation": {"status", "samples"}}``, nulls kept.

    Completed sheets list ``{sample, files}``, failed ones ``{sample, error}``.
    """
    completed = F.transform("samples", lambda x: F.struct(x["sample"].alias("sample"), x["files"].alias("files")))
    failed = F.transform("samples", lambda x: F.struct(x["sample"].alias("sample"), x["error"].alias("error")))
    doc_ok = F.struct(F.struct(F.col("status").alias("status"), completed.alias("samples")).alias("validation"))
    doc_bad = F.struct(F.struct(F.col("status").alias("status"), failed.alias("samples")).alias("validation"))
    opts = {"ignoreNullFields": "false"}
    return report.select(
        "sheet_id",
        F.when(F.col("status") == "completed", F.to_json(doc_ok, opts)).otherwise(F.to_json(doc_bad, opts))
        .alias("document"),
    )


def completed_rows(inp: Inputs, as_of: str | None, validated: DataFrame | None = None) -> DataFrame:
    """Prepared rows (cells as null when empty) of sheets that validate as completed."""
    validated = validated if validated is not None else validate_sheets(inp, as_of)
    done = validated.filter(F.col("status") == "completed").select("sheet_id").distinct()
    info = sheet_info(inp.sheets, inp.sheet_rows)
    return prepared_rows(inp.sheets, inp.sheet_rows, info).join(done, "sheet_id", "left_semi")
