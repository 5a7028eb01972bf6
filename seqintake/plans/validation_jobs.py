"""Validation jobs over a folder of intake tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs and returns
a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqintake.functions.cells import normalise_cells
from seqintake.operators import repairs
from seqintake.operators import validation as V
from seqintake.operators.layout import detect_layout as _detect_layout
from seqintake.operators.rules import (
    K1_CUSTOM,
    RowRule,
    RuleSet,
    SheetRule,
    default_rules,
    condition,
    render_message,
)
from seqintake.session import materialize, run_dir
from seqintake.sinks import stores
from seqintake.tables import Tables

AS_OF = "2026-12-31"

ROW_OUT = ["sheet_id", "row_idx", "sample", "error"]
ROW_OUT_STAGED = ["sheet_id", "row_idx", "sample", "error", "stage"]


def inputs(t: Tables, lookups: bool = True) -> V.Inputs:
    if not lookups:
        return V.Inputs(t.sheets, t.sheet_rows, t.files)
    return V.Inputs(t.sheets, t.sheet_rows, t.files, t.countries, t.subdivisions, t.permitted_tags)


def _rule_check(spark, tables_dir, names, out=ROW_OUT, lookups=True, stages=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    rules = default_rules(AS_OF).only(*names)
    if stages is not None:
        rules = RuleSet([r for r in rules.row_rules if r.stage in stages],
                        [r for r in rules.sheet_rules if r.stage in stages])
    one_kind = not rules.row_rules or not rules.sheet_rules
    p = V.prepare(inputs(t), lookups=lookups, write=not one_kind)
    return V.rule_errors(p, rules).select(*out)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty cells in columns that must be filled (stage 2 fields, stage 4 file columns)."""
    return _rule_check(spark, tables_dir, ["check_not_null"], ROW_OUT_STAGED, lookups=False)


def check_charset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells holding characters outside their column's allowed set."""
    return _rule_check(spark, tables_dir, ["check_charset"], ROW_OUT_STAGED, lookups=False)


def check_enum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells outside their column's fixed keywords."""
    return _rule_check(spark, tables_dir, ["check_enum"], lookups=False)


def check_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collection dates on or before 2019-01-01 or after the as-of date."""
    return _rule_check(spark, tables_dir, ["check_date_range"], lookups=False)


def check_date_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheets with a missing, unreadable or timed collection date."""
    return _rule_check(spark, tables_dir, ["check_date_only"], lookups=False)


def check_single_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheets naming more than one platform; an empty cell counts as a value."""
    return _rule_check(spark, tables_dir, ["check_single_platform"], lookups=False)


def check_duplicate_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose tag list repeats a tag."""
    return _rule_check(spark, tables_dir, ["check_duplicate_tags"], lookups=False)


def check_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with an empty sample name."""
    return _rule_check(spark, tables_dir, ["check_null_keys"], lookups=False)


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheets in which a sample name repeats."""
    return _rule_check(spark, tables_dir, ["check_unique_keys"], lookups=False)


def check_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read-file names with the wrong ending for the sheet's layout."""
    return _rule_check(spark, tables_dir, ["check_suffix"], lookups=False)


def check_layout_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheets whose platform disagrees with their read-file layout."""
    return _rule_check(spark, tables_dir, ["check_layout_platform"], lookups=False)


def check_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country cells that are not a known alpha-3 code."""
    return _rule_check(spark, tables_dir, ["check_country"])


def check_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region cells matching no known subdivision name."""
    return _rule_check(spark, tables_dir, ["check_region"])


def check_region_in_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheets in which some region does not belong to the row's country."""
    return _rule_check(spark, tables_dir, ["check_region_in_country"])


def check_allowed_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose tags are not all on the organisation's allow-list."""
    return _rule_check(spark, tables_dir, ["check_allowed_tags"])


def check_empty_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheets with a header but no data rows."""
    t = Tables(spark, tables_dir)
    info = V.sheet_info(t.sheets, t.sheet_rows)
    return V.check_empty_sheet(info, t.sheet_rows).select(*ROW_OUT)


def check_legacy_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheets in the retired legacy layout."""
    t = Tables(spark, tables_dir)
    return V.check_legacy_header(t.sheets.filter(F.col("header").isNotNull())).select(*ROW_OUT)


def check_key_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheets without a sample_name column."""
    t = Tables(spark, tables_dir)
    return V.check_key_column(t.sheets.filter(F.col("header").isNotNull())).select(*ROW_OUT)


def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each required column missing from a sheet's header."""
    t = Tables(spark, tables_dir)
    return V.check_required_columns(t.sheets.filter(F.col("header").isNotNull())).select(*ROW_OUT)


def check_unexpected_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header columns the sheet's layout does not allow."""
    t = Tables(spark, tables_dir)
    return V.check_unexpected_columns(V.sheet_info(t.sheets, t.sheet_rows)).select(*ROW_OUT)


def check_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read-file cells that are empty, name no stored file, or a file under 100 bytes."""
    t = Tables(spark, tables_dir)
    p = V.prepare(inputs(t, lookups=False), lookups=False, write=False)
    return V.check_files(p.rows, t.files).select(*ROW_OUT_STAGED)


def check_unique_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read-file paths named more than once within one column of a sheet."""
    t = Tables(spark, tables_dir)
    p = V.prepare(inputs(t, lookups=False), lookups=False, write=False)
    return V.check_unique_files(p.rows).select(*ROW_OUT)


def audit_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected sheets whose file is absent or not UTF-8."""
    t = Tables(spark, tables_dir)
    return V.audit_sheets(t.sheets, t.files).select("sheet_id", "stage", "error")


def detect_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each readable sheet's read-file layout, platform and file columns."""
    t = Tables(spark, tables_dir)
    return _detect_layout(t.sheets, t.sheet_rows)


def fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty optional cells (run, control, region, district) become ''."""
    t = Tables(spark, tables_dir)
    cols = ["run_number", "control", "region", "district"]
    rows = normalise_cells(t.sheet_rows.select("sheet_id", "row_idx", *cols), cols)
    return rows.na.fill("", subset=cols)


def render_errors(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Violations of the cell rules as (rule, column, value), rendered to messages."""
    t = Tables(spark, tables_dir)
    rules = default_rules(as_of).only("check_not_null", "check_charset", "check_enum", "check_suffix")
    p = V.prepare(inputs(t, lookups=False), lookups=False)
    kinds = [F.when(condition(r), F.struct(
        F.lit(r.column).alias("_column"), F.lit(r.kind).alias("_rule"), F.col(r.column).alias("_value")))
        for r in rules.row_rules]
    v = p.rows.select("sheet_id", "row_idx", "sample_name",
                      F.explode(F.array_compact(F.array(*kinds))).alias("v")).select(
        "sheet_id", "row_idx", "sample_name", "v.*")
    return v.select("sheet_id", "row_idx", F.col("sample_name").alias("sample"),
                    render_message("_rule", "_column", "_value").alias("error"))


def collect_errors(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every rule's errors for every sheet, ungated, in reporting order."""
    t = Tables(spark, tables_dir)
    e = V.collect_errors(inputs(t), as_of)
    return e.select("sheet_id", "stage", F.col("position").cast("int").alias("position"),
                    "row_idx", "sample", "error")


def gate_stages(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Only each sheet's first failing stage (and stage 1's first failing rule)."""
    t = Tables(spark, tables_dir)
    g = V.gate_stages(V.collect_errors(inputs(t), as_of))
    return g.select("sheet_id", "stage", F.col("position").cast("int").alias("position"),
                    "row_idx", "sample", "error")


def validate_sheets(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, root: str | None = None) -> DataFrame:
    """End-to-end validation: per sheet its samples and files, or its first failing stage's errors.

    One JSON document per sheet goes below ``root``, by default a new folder.
    """
    validated = materialize(V.validate_sheets(inputs(Tables(spark, tables_dir)), as_of), "validated")
    stores.write_documents(V.validation_documents(V.validation_report(validated)), f"{root or run_dir(spark, 'validation')}/documents")
    return validated


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested validation result per sheet."""
    return V.validation_report(validate_sheets(spark, tables_dir))


def repair_sheets(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, root: str | None = None) -> DataFrame:
    """Correct the mechanical faults of rejected sheets and validate them again.

    Lists every corrected cell and whether its sheet now passes. Below ``root``,
    by default a new folder, ``sheets`` holds the corrected sheets as CSV and
    ``errors`` what is still wrong with them. The original sheets stay as they are.
    """
    t = Tables(spark, tables_dir)
    inp = inputs(t)
    root = root or run_dir(spark, "repairs")
    rejected = V.collect_errors(inp, as_of).select("sheet_id").distinct()
    rows = materialize(repairs.repaired(t.sheet_rows.join(rejected, "sheet_id", "left_semi"), t.countries, t.subdivisions), "repaired-rows")
    changes = repairs.changed_cells(rows)
    touched = materialize(changes.select("sheet_id").distinct(), "repaired-sheets")
    inp.sheets = t.sheets.join(touched, "sheet_id", "left_semi")
    inp.sheet_rows = rows.drop("before").join(touched, "sheet_id", "left_semi")
    stores.write_sheets(inp.sheets, inp.sheet_rows, f"{root}/sheets")
    validated = materialize(V.validate_sheets(inp, as_of), "revalidated")
    validated.filter("status = 'failure'").select("sheet_id", "position", "sample", "error").write.parquet(f"{root}/errors")
    verdicts = validated.groupBy("sheet_id").agg(F.bool_and(F.col("status") == "completed").alias("passes"))
    return changes.join(verdicts, "sheet_id")


SHEET_ERROR_ROW_RULES = {"check_not_null", "check_charset", "check_enum", "check_date_range",
                         "check_duplicate_tags", "check_country"}


def sheet_errors(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Which sheets can be submitted, and what is wrong with the others.

    Core field rules with stage gating: a repeated sample name (stage 1)
    hides the field rules (stage 2). A clean sheet gives one row with a null
    error.
    """
    t = Tables(spark, tables_dir)
    rules = default_rules(as_of)
    subset = RuleSet(
        [r for r in rules.row_rules if r.stage == 2 and r.name in SHEET_ERROR_ROW_RULES],
        [r for r in rules.sheet_rules if r.name in ("check_unique_keys", "check_single_platform")],
    )
    p = V.prepare(V.Inputs(t.sheets, t.sheet_rows, countries=t.countries))
    errs = V.rule_errors(p, subset)
    first = errs.groupBy("sheet_id").agg(F.min("stage").alias("_first"))
    kept = errs.join(first, "sheet_id").filter(F.col("stage") == F.col("_first"))
    with_rows = p.rows.select("sheet_id").distinct()
    clean = with_rows.join(first, "sheet_id", "left_anti").select(
        "sheet_id", F.lit(None).cast("string").alias("sample"), F.lit(None).cast("string").alias("error"))
    return kept.select("sheet_id", "sample", "error").unionByName(clean)


def custom_rules() -> tuple[list[RowRule], list[SheetRule]]:
    """Two caller rules: a batch label longer than 32 characters, and more than one country per sheet."""
    row = RowRule(
        name="batch_length", stage=2, k1=K1_CUSTOM, k2=0, column="batch",
        applies="array_contains(header, 'batch')",
        fails="batch IS NOT NULL AND length(batch) > 32",
        message="'batch is too long'",
    )
    sheet = SheetRule(
        name="one_country", stage=2, k1=K1_CUSTOM + 1, k2=0, column="country",
        applies=lambda: F.array_contains(F.col("header"), "country"),
        fails=lambda: F.count_distinct("country") > 1,
        message="country must be unique",
    )
    return [row], [sheet]


def custom_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caller rules added as data report exactly like the built-in ones."""
    t = Tables(spark, tables_dir)
    rows, sheets = custom_rules()
    p = V.prepare(inputs(t, lookups=False), lookups=False)
    return V.rule_errors(p, RuleSet(rows, sheets)).select(*ROW_OUT)
