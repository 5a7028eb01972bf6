"""Validation scenarios on small made-up sheets."""

from pyspark.sql import functions as F

from seqintake.operators import identity as I
from seqintake.operators import validation as V
from tests.helpers import HEADER_PAIRED, files_frame, geography, paired_row, rows_frame, sheets_frame

AS_OF = "2026-12-31"


def inputs(spark, sheets, rows, names, tags=None):
    countries, subs = geography(spark)
    files = files_frame(spark, "org/u1", names)
    sheet_files = spark.createDataFrame([(s[0], 500) for s in sheets], "path string, length bigint")
    tag_lines = spark.createDataFrame(tags or [], "organisation string, line string")
    return V.Inputs(sheets_frame(spark, sheets), rows_frame(spark, rows), files.unionByName(sheet_files),
                    countries, subs, tag_lines)


def errors_of(validated, sheet):
    return [(r["sample"], r["error"]) for r in
            validated.filter(F.col("sheet_id") == sheet).orderBy("position").collect()]


def test_each_column_reports_its_rows_in_order_before_the_next_column(spark):
    sid = "org/u1/upload.csv"
    faults = [{"host": None}, {"country": None, "batch": None}, {"collection_date": "2027-03-01"}, {"host": None, "batch": None}]
    rows = [(sid, i, paired_row(f"swab{i}", **fault)) for i, fault in enumerate(faults)]
    v = V.validate_sheets(inputs(spark, [(sid, HEADER_PAIRED, "org")], rows, [f"swab{i}" for i in range(4)]), AS_OF)
    assert errors_of(v, sid) == [
        ("swab1", "batch cannot be empty"), ("swab3", "batch cannot be empty"),
        ("swab2", "collection_date cannot be in the future"),
        ("swab1", "country cannot be empty"),
        ("swab0", "host cannot be empty"), ("swab3", "host cannot be empty"),
    ]


def test_stage_one_reports_only_its_first_failing_rule(spark):
    sid = "org/u1/upload.csv"
    rows = [(sid, 0, paired_row(None)), (sid, 1, paired_row("a")), (sid, 2, paired_row("a"))]
    v = V.validate_sheets(inputs(spark, [(sid, HEADER_PAIRED, "org")], rows, ["a"]), AS_OF)
    assert errors_of(v, sid) == [(None, "sample_name cannot be empty")]


def test_date_bounds(spark):
    sid = "org/u1/upload.csv"
    dates = ["2019-01-01", "2019-01-02", AS_OF, "2027-01-01", "2026-12-31 10:00"]
    rows = [(sid, i, paired_row(f"s{i}", collection_date=d)) for i, d in enumerate(dates)]
    v = V.validate_sheets(inputs(spark, [(sid, HEADER_PAIRED, "org")], rows, [f"s{i}" for i in range(5)]), AS_OF)
    assert errors_of(v, sid) == [
        ("s0", "collection_date cannot be before 2019-01-01"),
        ("s3", "collection_date cannot be in the future"),
        ("s4", "collection_date cannot be in the future"),
        (None, "collection_date must be in form YYYY-MM-DD and cannot include the time"),
    ]


def test_tag_pieces_and_allow_list(spark):
    sid = "org/u1/upload.csv"
    tags = ["a:", "a::", "a:a", "a:A", "b"]
    rows = [(sid, i, paired_row(f"s{i}", tags=t)) for i, t in enumerate(tags)]
    # made-up allow-list lines with trailing white space
    allow = [("org", "a  "), ("org", "A\t"), ("org", "")]
    v = V.validate_sheets(inputs(spark, [(sid, HEADER_PAIRED, "org")], rows, [f"s{i}" for i in range(5)], allow),
                          AS_OF)
    assert errors_of(v, sid) == [
        ("s1", "tags are duplicated"),
        ("s2", "tags are duplicated"),
        ("s0", "tags do not validate"),
        ("s1", "tags do not validate"),
        ("s4", "tags do not validate"),
    ]


def test_clean_sheet_lists_samples_and_files(spark):
    sid = "org/u1/upload.csv"
    rows = [(sid, 1, paired_row("b")), (sid, 0, paired_row("a"))]
    v = V.validate_sheets(inputs(spark, [(sid, HEADER_PAIRED, "org")], rows, ["a", "b"]), AS_OF)
    got = [(r["status"], r["sample"], r["files"]) for r in v.orderBy("position").collect()]
    assert got == [("completed", "a", ["a_1.fastq.gz", "a_2.fastq.gz"]),
                   ("completed", "b", ["b_1.fastq.gz", "b_2.fastq.gz"])]


def test_sheets_do_not_affect_each_other(spark):
    one, two = "org/u1/upload.csv", "org/u2/upload.csv"
    rows = [(one, 0, paired_row("a", host="cat")), (two, 0, paired_row("a"))]
    together = V.validate_sheets(inputs(spark, [(one, HEADER_PAIRED, "org"), (two, HEADER_PAIRED, "org")], rows,
                                        ["a"]), AS_OF)
    alone = V.validate_sheets(inputs(spark, [(one, HEADER_PAIRED, "org")], rows[:1], ["a"]), AS_OF)
    assert errors_of(together, one) == errors_of(alone, one) == [("a", "host can only contain the keyword human")]
    assert together.filter(F.col("sheet_id") == two).first()["status"] == "failure"


def test_runs_number_by_first_appearance(spark):
    sid = "org/u1/upload.csv"
    rows = rows_frame(spark, [(sid, 0, {"run_number": "b"}), (sid, 1, {"run_number": None}),
                              (sid, 2, {"run_number": "a"}), (sid, 3, {"run_number": "b"})])
    got = {r["row_idx"]: r["anon_run_number"] for r in I.attach_run_numbers(rows).collect()}
    assert got == {0: 1, 1: None, 2: 2, 3: 1}
