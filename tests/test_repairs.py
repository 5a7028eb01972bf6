"""Correction of sheets. All cells, sheets and countries are made up for the tests."""

import csv
import random
import unicodedata
from datetime import datetime

from seqintake.functions.cells import CELL_COLUMNS, NULL_TOKENS
from seqintake.operators import repairs
from seqintake.operators.rules import ENUMS
from seqintake.plans import validation_jobs
from tests.helpers import HEADER_PAIRED, intake_tables, rows_frame

COUNTRIES = [("FRA", "FR", "France"), ("GBR", "GB", "United Kingdom"), ("TWO", "T2", "twin"), ("ONE", "T1", "Twin")]
REGIONS = [("FR", "Finistère"), ("FR", "Côte"), ("FR", "Coté"), ("GB", "Oxfordshire"), ("GB", "Oxfordshire")]


def fixed(cells):
    """The corrected cells of one row, in plain Python."""
    plain = lambda s: "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c)).lower()
    out = {c: v.strip() for c, v in cells.items() if v is not None and v not in NULL_TOKENS}
    for column, words in ENUMS.items():
        if column in out:
            out[column] = next((w for w in words if w.lower() == out[column].lower()), out[column])
    if "country" in out:
        codes = [a for a, _, name in COUNTRIES if out["country"].lower() in (a.lower(), name.lower())]
        out["country"] = codes[0] if len(codes) == 1 else out["country"]
    if "region" in out:
        own = {name for a, two, _ in COUNTRIES for c, name in REGIONS if a == out.get("country") and c == two}
        alike = [name for name in own if plain(name) == plain(out["region"])]
        out["region"] = alike[0] if len(alike) == 1 and out["region"] not in own else out["region"]
    while "tags" in out:
        tidy = ":".join(dict.fromkeys(p for p in out["tags"].split(":") if p)).strip()
        if tidy == out["tags"]:
            break
        out["tags"] = tidy
    try:
        datetime.fromisoformat(out.get("collection_date", ""))
        out["collection_date"] = out["collection_date"][:10]
    except ValueError:
        pass
    return {c: out.get(c, v) for c, v in cells.items()}


def test_repairs_match_a_plain_version_and_settle(spark):
    draw = random.Random(9)
    texts = {"control": ["POSITIVE", "negative", "maybe"], "host": ["Human", "HUMAN ", "cat"], "specimen_organism": ["sars-cov-2"],
             "instrument_platform": ["illumina", "\tNANOPORE"], "primer_scheme": ["AUTO"],
             "country": ["france", "FRA", "gbr", "United kingdom ", "twin", "Mars"],
             "region": ["finistere", "FINISTÈRE", "cote", "Côte", "COTÉ", "oxfordshire", "Texas"],
             "tags": ["a::b:a", " a: :", ":", "a :a:a", ": a:a", "b", "NA:NA"],
             "collection_date": ["2023-05-17T10:30", "2023-05-17 10:30:01", "2023-02-31 10:00", "2023-05-17", "17/05/2023"]}
    rows = []
    for i in range(300):
        pick = lambda c: draw.choice([None, "", " ", " NA ", "null", *texts.get(c, [" x y ", " z"]) * 3])
        rows.append(("u", i, {c: pick(c) for c in CELL_COLUMNS}))
    countries = spark.createDataFrame(COUNTRIES + [("NUL", None, None)], "alpha_3 string, alpha_2 string, name string")
    subdivisions = spark.createDataFrame(REGIONS + [("FR", None)], "alpha_2 string, name string")
    once = repairs.repaired(rows_frame(spark, rows), countries, subdivisions)
    assert {r.row_idx: {c: r[c] for c in CELL_COLUMNS} for r in once.collect()} == {i: fixed(cells) for _, i, cells in rows}
    changes = {(r.row_idx, r.column): (r.old_value, r.new_value) for r in repairs.changed_cells(once).collect()}
    assert changes == {(i, c): (v, fixed(cells)[c]) for _, i, cells in rows for c, v in cells.items() if fixed(cells)[c] != v}
    assert repairs.changed_cells(repairs.repaired(once.drop("before"), countries, subdivisions)).count() == 0


def test_rejected_sheets_are_corrected_written_and_validated_again(spark, tmp_path):
    ids = intake_tables(spark, f"{tmp_path}/tables", {
        "fine": ("2024-03-05", {"s1": 4}, {}),
        "mended": ("2024-03-05", {"s1": 4, "s2": 4}, {"country": "france", "region": "finistere", "host": " Human"}),
        "hopeless": ("2024-03-05", {"s1": 4}, {"host": "HUMAN", "country": "Mars", "district": 'a,"b"'})})
    found = validation_jobs.repair_sheets(spark, f"{tmp_path}/tables", root=f"{tmp_path}/out").collect()
    assert {(r.sheet_id, r.row_idx, r.column, r.new_value, r.passes) for r in found} == {
        *((ids["mended"], i, c, v, True) for i in (0, 1) for c, v in (("country", "FRA"), ("region", "Finistère"), ("host", "human"))),
        (ids["hopeless"], 0, "host", "human", False)}
    errors = spark.read.parquet(f"{tmp_path}/out/errors").collect()
    assert {r.sheet_id for r in errors} == {ids["hopeless"]} and "Mars is not a valid ISO-3166-1 country" in {r.error for r in errors}
    sheets = [list(csv.DictReader(p.open(encoding="utf-8"))) for p in (tmp_path / "out/sheets").glob("*/part-*.txt")]
    assert sorted(len(s) for s in sheets) == [1, 2] and all(list(row) == HEADER_PAIRED for s in sheets for row in s)
    assert {(row["sample_name"], row["country"], row["district"]) for s in sheets for row in s} == {
        ("s1", "FRA", ""), ("s2", "FRA", ""), ("s1", "Mars", 'a,"b"')}
