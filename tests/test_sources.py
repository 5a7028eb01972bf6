"""Lookup sources: allow-lists from user-details documents and file stats from storage."""

from seqintake.session import run_dir
from seqintake.sinks.files import resolve
from seqintake.sources.inventory import stat_files
from seqintake.sources.lookups import allowed_tags_from_user_details, read_allowed_tags


def test_user_details_give_the_first_organisations_tags(spark):
    # made-up user-details documents
    docs = spark.createDataFrame([
        ('{"userOrgDtl": [{"userName": "u", "organisation": "lab1", "tags": [{"tagName": "a"}, {"tagName": "b"}]},'
         ' {"organisation": "other", "tags": [{"tagName": "z"}]}]}',),
        ('{"userOrgDtl": [{"userName": "v", "organisation": "lab2", "tags": []}]}',),
    ], "document string")
    got = sorted((tuple(r) for r in allowed_tags_from_user_details(docs).collect()), key=repr)
    assert got == sorted([("lab1", "a"), ("lab1", "b"), ("lab2", None)], key=repr)


def test_allow_list_lines_are_trimmed_on_the_right(spark):
    lines = spark.createDataFrame([("o", " a \t"), ("o", "a"), ("o", "B "), ("e", "  "), ("e", "")],
                                  "organisation string, line string")
    got = sorted((tuple(r) for r in read_allowed_tags(lines).collect()), key=repr)
    assert got == sorted([("o", " a"), ("o", "a"), ("o", "B"), ("e", None)], key=repr)


def test_stat_sees_empty_and_hidden_files(spark):
    root = run_dir(spark, "t-stat")
    fs, base = resolve(root)
    fs.create_dir(base, recursive=True)
    for name, data in (("empty.fastq.gz", b""), ("_hidden.bam", b"x" * 150)):
        with fs.open_output_stream(f"{base}/{name}", compression=None) as f:
            f.write(data)
    paths = spark.createDataFrame([(n, f"{root}/{n}") for n in ("empty.fastq.gz", "_hidden.bam", "gone.bam")],
                                  "path string, uri string")
    got = {r["path"]: (r["exists"], r["length"]) for r in stat_files(paths).collect()}
    assert got == {"empty.fastq.gz": (True, 0), "_hidden.bam": (True, 150), "gone.bam": (False, None)}


def test_a_wide_sheet_keeps_its_last_cell_whatever_its_uri_looks_like(spark, tmp_path):
    from seqintake.sources.sheets import read_sheets
    (tmp_path / "wide.csv").write_text(",".join([*(f"c{i}" for i in range(299)), "sample_name"]) + "\n" + "x," * 299 + "last\n")
    files = spark.createDataFrame([("u", f"file://{tmp_path}//wide.csv")], "sheet_id string, uri string")
    assert [r.sample_name for r in read_sheets(spark, files).collect()] == ["last"]


def test_sheets_of_any_name_width_and_length_are_read(spark, tmp_path):
    from seqintake.sources.sheets import read_sheets
    names = ["my sheet.csv", "50% é+#.csv", "one bad line.csv"]
    for name in names[:2]:
        (tmp_path / name).write_bytes('\ufeffsample_name,"tags"\r\n\r\n"a, ""b""\nc",x\r\n  \r\nNA,  y \r\n'.encode())
    (tmp_path / names[2]).write_text("sample_name\n" + "\n".join(f"s{i}" for i in range(5000)) + "\nlast" + "," * 100_000 + "\n")
    found = read_sheets(spark, spark.createDataFrame([(n, f"{tmp_path}/{n}") for n in names], "sheet_id string, uri string")).collect()
    for name in names[:2]:
        assert sorted((r.row_idx, r.sample_name, r.tags) for r in found if r.sheet_id == name) == [(0, 'a, "b"\nc', "x"), (1, None, "  y ")]
    assert max((r.row_idx, r.sample_name) for r in found if r.sheet_id == names[2]) == (5000, "last")


def test_object_store_paths_of_spark_are_understood():
    from pyarrow import fs
    files, path = resolve("s3a://bucket/folder/a.csv?region=eu-west-1")
    assert isinstance(files, fs.S3FileSystem) and path == "bucket/folder/a.csv"
