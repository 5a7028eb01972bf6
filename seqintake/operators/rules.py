"""Validation rules as data, compiled to Spark expressions.

A rule set is a list of :class:`RowRule` and :class:`SheetRule` objects. All
row rules of a set are evaluated in one projection that builds an array of
violations per row and explodes it; all sheet rules in one per-sheet
aggregate. Lookups (countries, subdivisions, allow-lists) are attached to the
rows beforehand by broadcast joins, so every rule is a plain ``Column``.

Each rule carries its stage and an ordering pair ``(k1, k2)``; with ``row_idx``
it fixes where an error is reported within its sheet.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqintake.functions.cells import FIELD_ORDER, FILE_COLUMNS, REQUIRED_COLUMNS

# Characters each column may hold; the text is also shown in the message.
CHARSETS = {
    "batch": "A-Za-z0-9._-",
    "run_number": "A-Za-z0-9._-",
    "sample_name": "A-Za-z0-9._-",
    "tags": "A-Za-z0-9:_-",
    "district": r"\sA-Za-z0-9:_-",
    "file": "A-Za-z0-9/._-",
}

# Fixed keywords of the enumerated columns.
ENUMS = {
    "control": ["positive", "negative"],
    "host": ["human"],
    "specimen_organism": ["SARS-CoV-2"],
    "primer_scheme": ["auto"],
    "instrument_platform": ["Illumina", "Nanopore"],
}

# Required file-name endings per file column.
SUFFIXES = {"fastq1": "_1.fastq.gz", "fastq2": "_2.fastq.gz", "fastq": ".fastq.gz", "bam": ".bam"}

NOT_NULL_STAGE2 = [
    "batch", "collection_date", "country", "tags", "host", "specimen_organism",
    "primer_scheme", "instrument_platform",
]

EARLIEST_DATE = "2019-01-01"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?\z"

# Ordering within stage 2: one slot per column of FIELD_ORDER, then these.
K1_DUPLICATE_TAGS = 20
K1_ALLOWED_TAGS = 21
K1_CUSTOM = 30
# Ordering within a column's slot at stage 2.
K2 = {"not_null": 0, "charset": 1, "enum": 2, "date_before": 3, "date_future": 4, "date_only": 5,
      "country": 6, "region": 7, "single_platform": 8}
# Ordering of rule kinds at stage 4.
K1_STAGE4 = {"files": 0, "not_null": 1, "charset": 2, "suffix": 3, "unexpected": 4, "unique_files": 5,
             "region_in_country": 6, "layout_platform": 7}
# Ordering at stage 1 (the first failing one is reported alone).
K1_STAGE1 = {"empty_sheet": 0, "legacy_header": 1, "key_column": 2, "null_keys": 3, "unique_keys": 4}


def sql_text(value: str) -> str:
    """A Spark SQL string literal holding ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def has_column(name: str) -> str:
    return f"array_contains(header, {sql_text(name)})"


def in_layout(name: str) -> str:
    return f"coalesce(array_contains(file_columns, {sql_text(name)}), false)"


def field_k1(column: str) -> int:
    return 1 + FIELD_ORDER.index(column)


@dataclass(frozen=True)
class RowRule:
    """A check of one row. ``fails`` is true when the row violates it.

    ``applies``, ``fails`` and ``message`` are Spark SQL expressions over the
    prepared row (cells, ``header``, ``layout``, lookup columns), given as
    text or as callables returning a ``Column``.
    """

    name: str
    stage: int
    k1: int
    k2: int
    applies: str | Callable[[], Column]
    fails: str | Callable[[], Column]
    message: str | Callable[[], Column]
    column: str | None = None
    kind: str = "custom"
    keyless: bool = False  # report the row with a null sample


@dataclass(frozen=True)
class SheetRule:
    """A check of a whole sheet. ``applies`` is a row expression (the rule runs
    when any row satisfies it); ``fails`` is an aggregate over the sheet's rows."""

    name: str
    stage: int
    k1: int
    k2: int
    applies: str | Callable[[], Column]
    fails: str | Callable[[], Column]
    message: str
    column: str | None = None


@dataclass
class RuleSet:
    row_rules: list[RowRule] = field(default_factory=list)
    sheet_rules: list[SheetRule] = field(default_factory=list)

    def extended(self, row_rules=(), sheet_rules=()) -> RuleSet:
        """A new rule set with extra caller rules; the built-in ones are unchanged."""
        return RuleSet(self.row_rules + list(row_rules), self.sheet_rules + list(sheet_rules))

    def only(self, *names: str) -> RuleSet:
        return RuleSet([r for r in self.row_rules if r.name in names],
                       [r for r in self.sheet_rules if r.name in names])


# ---------------------------------------------------------------- messages

CONTROL_MESSAGE = (" in the control field is not valid: field must be either empty or contain the one of the "
                   "keywords positive or negative")
PLATFORM_MESSAGE = "instrument_platform can only contain one of the keywords Illumina or Nanopore"


def charset_text(column: str) -> str | None:
    if column in SUFFIXES:
        return CHARSETS["file"]
    return CHARSETS.get(column)


def message_sql(rule: str, column: str | None, value: str) -> str:
    """SQL for the message of a violation whose rule and column are known up front."""
    if rule == "not_null" and column:
        return sql_text(f"{column} cannot be empty")
    if rule == "charset" and charset_text(column or ""):
        return sql_text(f"{column} can only contain characters ({charset_text(column)})")
    if rule == "enum" and column == "control":
        return f"concat({value}, {sql_text(CONTROL_MESSAGE)})"
    if rule == "enum" and column == "instrument_platform":
        return sql_text(PLATFORM_MESSAGE)
    if rule == "enum" and column in ENUMS:
        return sql_text(f"{column} can only contain the keyword {ENUMS[column][0]}")
    if rule == "suffix" and column in SUFFIXES:
        return sql_text(f"{column} must end with {SUFFIXES[column]}")
    return sql_text(f"problem in {column} field" if column else "problem")


KNOWN_VIOLATIONS = (
    [("not_null", c) for c in REQUIRED_COLUMNS + list(SUFFIXES)]
    + [("charset", c) for c in ("batch", "run_number", "sample_name", "tags", "district", *SUFFIXES)]
    + [("enum", c) for c in ENUMS]
    + [("suffix", c) for c in SUFFIXES]
)


def render_message(rule: str, column: str, value: str) -> Column:
    """The readable message of a violation given as data.

    ``rule``, ``column`` and ``value`` name the columns holding the rule kind
    (``not_null``, ``charset``, ``enum``, ``suffix``), the sheet column and the
    cell text. Unknown rules fall back to ``problem in {col} field``, or
    ``problem`` when the column is unknown too.
    """
    branches = " ".join(
        f"WHEN `{rule}` = {sql_text(r)} AND `{column}` = {sql_text(c)} THEN {message_sql(r, c, f'`{value}`')}"
        for r, c in KNOWN_VIOLATIONS)
    return F.expr(f"CASE {branches} WHEN `{column}` IS NOT NULL THEN concat('problem in ', `{column}`, ' field') "
                  f"ELSE 'problem' END")


# ---------------------------------------------------------------- date parsing

DATE_SQL = (f"(CASE WHEN collection_date RLIKE {sql_text(DATE_SHAPE)} "
            f"THEN try_cast(collection_date AS TIMESTAMP_NTZ) END)")


def parsed_date(c: Column) -> Column:
    """``YYYY-MM-DD`` with an optional ``T``/space time, as TIMESTAMP_NTZ; else null."""
    return F.when(c.rlike(DATE_SHAPE), c.try_cast("timestamp_ntz"))


# ---------------------------------------------------------------- built-in rules

def _charset_rule(col: str, stage: int, k1: int, k2: int, applies: str) -> RowRule:
    cls = CHARSETS["file"] if col in FILE_COLUMNS else CHARSETS[col]
    pattern = "^[" + cls + "]+\\z"
    if col == "district":
        pattern = "(?U)" + pattern
    return RowRule(
        name="check_charset", stage=stage, k1=k1, k2=k2, column=col, kind="charset", applies=applies,
        fails=f"`{col}` IS NOT NULL AND NOT `{col}` RLIKE {sql_text(pattern)}",
        message=message_sql("charset", col, f"`{col}`"),
    )


def default_rules(as_of: str | None) -> RuleSet:
    """The built-in rule set; ``as_of`` is the latest allowed collection date (``YYYY-MM-DD``).

    Without it every sheet has its own, in a column ``as_of`` of the sheets.
    """
    latest = f"TIMESTAMP_NTZ '{as_of} 00:00:00'" if as_of else "CAST(as_of AS TIMESTAMP_NTZ)"
    rows: list[RowRule] = []
    sheets: list[SheetRule] = []

    # stage 1
    rows.append(RowRule(
        name="check_null_keys", stage=1, k1=K1_STAGE1["null_keys"], k2=0, column="sample_name",
        kind="null_keys", keyless=True, applies=has_column("sample_name"),
        fails="sample_name IS NULL", message=sql_text("sample_name cannot be empty"),
    ))
    sheets.append(SheetRule(
        name="check_unique_keys", stage=1, k1=K1_STAGE1["unique_keys"], k2=0, column="sample_name",
        applies=has_column("sample_name"),
        fails="count(sample_name) > count(DISTINCT sample_name)",
        message="sample_name must be unique",
    ))

    # stage 2, column by column
    for col in NOT_NULL_STAGE2:
        rows.append(RowRule(
            name="check_not_null", stage=2, k1=field_k1(col), k2=K2["not_null"], column=col, kind="not_null",
            applies=has_column(col), fails=f"`{col}` IS NULL", message=message_sql("not_null", col, f"`{col}`"),
        ))
    for col in ("batch", "run_number", "sample_name", "tags", "district"):
        rows.append(_charset_rule(col, 2, field_k1(col), K2["charset"], has_column(col)))
    for col, words in ENUMS.items():
        allowed = ", ".join(sql_text(w) for w in words)
        rows.append(RowRule(
            name="check_enum", stage=2, k1=field_k1(col), k2=K2["enum"], column=col, kind="enum",
            applies=has_column(col), fails=f"`{col}` IS NOT NULL AND NOT `{col}` IN ({allowed})",
            message=message_sql("enum", col, f"`{col}`"),
        ))
    rows.append(RowRule(
        name="check_date_range", stage=2, k1=field_k1("collection_date"), k2=K2["date_before"],
        column="collection_date", kind="date_before", applies=has_column("collection_date"),
        fails=f"coalesce({DATE_SQL} <= TIMESTAMP_NTZ '{EARLIEST_DATE} 00:00:00', false)",
        message=sql_text("collection_date cannot be before 2019-01-01"),
    ))
    rows.append(RowRule(
        name="check_date_range", stage=2, k1=field_k1("collection_date"), k2=K2["date_future"],
        column="collection_date", kind="date_future", applies=has_column("collection_date"),
        fails=f"coalesce({DATE_SQL} > {latest}, false)",
        message=sql_text("collection_date cannot be in the future"),
    ))
    sheets.append(SheetRule(
        name="check_date_only", stage=2, k1=field_k1("collection_date"), k2=K2["date_only"],
        column="collection_date", applies=has_column("collection_date"),
        fails=f"bool_or(coalesce({DATE_SQL} <> CAST(CAST({DATE_SQL} AS DATE) AS TIMESTAMP_NTZ), true))",
        message="collection_date must be in form YYYY-MM-DD and cannot include the time",
    ))
    rows.append(RowRule(
        name="check_country", stage=2, k1=field_k1("country"), k2=K2["country"], column="country", kind="country",
        applies=has_column("country"), fails="country IS NOT NULL AND _country_a2 IS NULL",
        message="concat(country, ' is not a valid ISO-3166-1 country')",
    ))
    rows.append(RowRule(
        name="check_region", stage=2, k1=field_k1("region"), k2=K2["region"], column="region", kind="region",
        applies=has_column("region"), fails="region IS NOT NULL AND _region_known IS NULL",
        message="concat(region, ' is not a valid ISO-3166-2 region')",
    ))
    sheets.append(SheetRule(
        name="check_single_platform", stage=2, k1=field_k1("instrument_platform"), k2=K2["single_platform"],
        column="instrument_platform", applies=has_column("instrument_platform"),
        fails="count(DISTINCT instrument_platform) + max(CAST(instrument_platform IS NULL AS INT)) <> 1",
        message="instrument_platform must be unique",
    ))
    pieces = "split(tags, ':', -1)"
    rows.append(RowRule(
        name="check_duplicate_tags", stage=2, k1=K1_DUPLICATE_TAGS, k2=0, column="tags", kind="duplicate_tags",
        applies=has_column("tags"),
        fails=f"tags IS NOT NULL AND size(array_distinct({pieces})) < size({pieces})",
        message=sql_text("tags are duplicated"),
    ))
    rows.append(RowRule(
        name="check_allowed_tags", stage=2, k1=K1_ALLOWED_TAGS, k2=0, column="tags", kind="allowed_tags",
        applies=f"{has_column('tags')} AND _allowed IS NOT NULL",
        fails=f"tags IS NULL OR NOT forall({pieces}, t -> array_contains(_allowed, t))",
        message=sql_text("tags do not validate"),
    ))

    # stage 4: the file columns of the layout, then sheet-wide consistency
    for col in FILE_COLUMNS:
        k2 = FILE_COLUMNS.index(col)
        rows.append(RowRule(
            name="check_not_null", stage=4, k1=K1_STAGE4["not_null"], k2=k2, column=col, kind="not_null",
            applies=in_layout(col), fails=f"`{col}` IS NULL", message=message_sql("not_null", col, f"`{col}`"),
        ))
        rows.append(_charset_rule(col, 4, K1_STAGE4["charset"], k2, in_layout(col)))
        rows.append(RowRule(
            name="check_suffix", stage=4, k1=K1_STAGE4["suffix"], k2=k2, column=col, kind="suffix",
            applies=in_layout(col),
            fails=f"`{col}` IS NOT NULL AND NOT endswith(`{col}`, {sql_text(SUFFIXES[col])})",
            message=message_sql("suffix", col, f"`{col}`"),
        ))
    sheets.append(SheetRule(
        name="check_region_in_country", stage=4, k1=K1_STAGE4["region_in_country"], k2=0,
        applies=f"{has_column('country')} AND {has_column('region')}",
        fails="bool_or(_country_a2 IS NULL OR (region IS NOT NULL AND _region_in_country IS NULL))",
        message="specified regions are not valid ISO-3166-2 regions for the specified country",
    ))
    sheets.append(SheetRule(
        name="check_layout_platform", stage=4, k1=K1_STAGE4["layout_platform"], k2=0,
        applies="layout IS NOT NULL",
        fails="bool_or(coalesce(instrument_platform <> platform, true))",
        message="FASTQ file columns and instrument_platform are inconsistent",
    ))
    return RuleSet(rows, sheets)


# ---------------------------------------------------------------- evaluation

ERROR_COLUMNS = ["sheet_id", "stage", "k1", "k2", "row_idx", "sample", "error", "rule", "column"]


def as_column(x: str | Callable[[], Column]) -> Column:
    return F.expr(x) if isinstance(x, str) else x()


def condition(r: RowRule) -> Column:
    """True exactly when the row rule applies to the row and the row violates it."""
    if isinstance(r.applies, str) and isinstance(r.fails, str):
        return F.expr(f"coalesce(({r.applies}) AND ({r.fails}), false)")
    return F.coalesce(as_column(r.applies) & as_column(r.fails), F.lit(False))


def _row_violation(r: RowRule) -> Column:
    column = sql_text(r.column) if r.column else "CAST(NULL AS STRING)"
    if all(isinstance(x, str) for x in (r.applies, r.fails, r.message)):
        return F.expr(
            f"CASE WHEN coalesce(({r.applies}) AND ({r.fails}), false) THEN named_struct("
            f"'stage', {r.stage}, 'k1', {r.k1}, 'k2', {r.k2}, 'error', CAST({r.message} AS STRING), "
            f"'rule', {sql_text(r.name)}, 'column', {column}, 'keyless', {str(r.keyless).lower()}) END")
    return F.when(condition(r), F.struct(
        F.lit(r.stage).alias("stage"), F.lit(r.k1).alias("k1"), F.lit(r.k2).alias("k2"),
        as_column(r.message).cast("string").alias("error"), F.lit(r.name).alias("rule"),
        F.lit(r.column).cast("string").alias("column"), F.lit(r.keyless).alias("keyless")))


def evaluate_row_rules(rows: DataFrame, rules: list[RowRule]) -> DataFrame:
    """All row rules in one projection: one output row per violation."""
    if not rules:
        return _empty_errors(rows)
    v = rows.select("sheet_id", "row_idx", "sample_name",
                    F.explode(F.array_compact(F.array(*[_row_violation(r) for r in rules]))).alias("v"))
    return v.selectExpr(
        "sheet_id", "v.stage AS stage", "v.k1 AS k1", "v.k2 AS k2", "row_idx",
        "CASE WHEN v.keyless THEN CAST(NULL AS STRING) ELSE sample_name END AS sample",
        "v.error AS error", "v.rule AS rule", "v.column AS column",
    )


def evaluate_sheet_rules(rows: DataFrame, rules: list[SheetRule]) -> DataFrame:
    """All sheet rules in one aggregate over each sheet's rows; sheets without rows give nothing."""
    if not rules:
        return _empty_errors(rows)
    aggs = [F.bool_or(as_column(r.applies)).alias(f"_a{i}") for i, r in enumerate(rules)]
    aggs += [F.coalesce(as_column(r.fails), F.lit(False)).alias(f"_f{i}") for i, r in enumerate(rules)]
    per_sheet = rows.groupBy("sheet_id").agg(*aggs)
    cases = ", ".join(
        f"CASE WHEN _a{i} AND _f{i} THEN named_struct('stage', {r.stage}, 'k1', {r.k1}, 'k2', {r.k2}, "
        f"'error', {sql_text(r.message)}, 'rule', {sql_text(r.name)}, "
        f"'column', {sql_text(r.column) if r.column else 'CAST(NULL AS STRING)'}) END"
        for i, r in enumerate(rules))
    v = per_sheet.selectExpr("sheet_id", f"explode(array_compact(array({cases}))) AS v")
    return v.selectExpr(
        "sheet_id", "v.stage AS stage", "v.k1 AS k1", "v.k2 AS k2", "CAST(NULL AS BIGINT) AS row_idx",
        "CAST(NULL AS STRING) AS sample", "v.error AS error", "v.rule AS rule", "v.column AS column",
    )


def _empty_errors(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame(
        [], "sheet_id string, stage int, k1 int, k2 int, row_idx bigint, sample string, error string, "
            "rule string, column string")
