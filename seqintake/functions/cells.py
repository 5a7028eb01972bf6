"""Sheet cells: the known columns and what counts as an empty cell."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that a pandas CSV reader turns into a missing value by default. A cell
# holding exactly one of them (case-sensitive, untrimmed) is empty.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# The 17 cells every sheet row carries, in table order.
CELL_COLUMNS = [
    "batch", "run_number", "sample_name", "fastq1", "fastq2", "fastq", "bam",
    "control", "collection_date", "tags", "country", "region", "district",
    "specimen_organism", "host", "instrument_platform", "primer_scheme",
]

# Columns every sheet header must hold, in the order they are reported.
REQUIRED_COLUMNS = [
    "batch", "run_number", "sample_name", "control", "collection_date", "tags",
    "country", "region", "district", "specimen_organism", "host",
    "instrument_platform", "primer_scheme",
]

# Order in which field rules report their columns (sample sheet schema order).
FIELD_ORDER = [
    "sample_name", "batch", "run_number", "control", "collection_date", "country",
    "region", "district", "tags", "host", "specimen_organism", "primer_scheme",
    "instrument_platform",
]

FILE_COLUMNS = ["fastq1", "fastq2", "fastq", "bam"]

# Header of the retired legacy sheet layout; a header holding all of these is legacy.
LEGACY_COLUMNS = ["name", "specimenOrganism", "collectionDate", "submissionDescription", "instrument_model"]

KEY_COLUMN = "sample_name"


_TOKEN_LIST = ", ".join("'" + t.replace("\\", "\\\\").replace("'", "\\'") + "'" for t in NULL_TOKENS)


def cell(col: str | Column) -> Column:
    """The cell value, or null when the cell is empty."""
    if isinstance(col, str):
        return F.expr(f"CASE WHEN `{col}` IN ({_TOKEN_LIST}) THEN NULL ELSE `{col}` END")
    return F.when(col.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(col)


def is_empty(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.isin(NULL_TOKENS)


def normalise_cells(df, columns=CELL_COLUMNS):
    """Replace empty cells by null in the given columns, keeping other columns."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: cell(c).alias(c) for c in present})
