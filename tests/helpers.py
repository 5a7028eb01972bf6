"""Small sheet tables built in tests."""

import csv
import io
import random
from datetime import datetime

from pyspark.sql import functions as F

from seqintake.functions.cells import CELL_COLUMNS

HEADER_PAIRED = ["batch", "run_number", "sample_name", "fastq1", "fastq2", "control", "collection_date", "tags",
                 "country", "region", "district", "specimen_organism", "host", "instrument_platform",
                 "primer_scheme"]
GOOD = {"batch": "plate7", "run_number": "r1", "control": None, "collection_date": "2023-05-17", "tags": "ward3",
        "country": "FRA", "region": "Finistère", "district": None, "specimen_organism": "SARS-CoV-2",
        "host": "human", "instrument_platform": "Illumina", "primer_scheme": "auto"}


def sheets_frame(spark, sheets):
    """``sheets``: list of (sheet_id, header, organisation)."""
    rows = [(sid, sid.rsplit("/", 1)[0], org, "u1", header, bytearray(b"batch")) for sid, header, org in sheets]
    df = spark.createDataFrame(rows, "sheet_id string, base_dir string, organisation string, uploaded_by string, "
                                     "header array<string>, header_bytes binary")
    return df.withColumn("received_at", F.lit("2024-03-05 10:20:30.123456").cast("timestamp"))


def rows_frame(spark, rows):
    """``rows``: list of (sheet_id, row_idx, dict of cells)."""
    data = [(sid, idx, *[cells.get(c) for c in CELL_COLUMNS]) for sid, idx, cells in rows]
    schema = "sheet_id string, row_idx bigint, " + ", ".join(f"{c} string" for c in CELL_COLUMNS)
    return spark.createDataFrame(data, schema).withColumn(
        "other_cells", F.lit(None).cast("array<struct<column:string,value:string>>"))


def paired_row(name, **overrides):
    cells = dict(GOOD, sample_name=name, fastq1=f"{name}_1.fastq.gz", fastq2=f"{name}_2.fastq.gz")
    cells.update(overrides)
    return cells


def files_frame(spark, sheet_dir, names, size=1000):
    paths = [(f"{sheet_dir}/{n}_{m}.fastq.gz", size) for n in names for m in (1, 2)]
    return spark.createDataFrame(paths, "path string, length bigint")


def geography(spark):
    countries = spark.createDataFrame([("FRA", "FR", "France"), ("GBR", "GB", "United Kingdom"),
                                       ("USA", "US", "United States")], "alpha_3 string, alpha_2 string, name string")
    subs = spark.createDataFrame([("FR-29", "FR", "Finistère"), ("GB-OXF", "GB", "Oxfordshire"),
                                  ("US-TX", "US", "Texas")], "code string, alpha_2 string, name string")
    return countries, subs


def intake_tables(spark, folder, sheets):
    """Write all intake tables for ``sheets``: name -> (received, {sample: how many of its reads match the target}, cells).

    Every sample has four read pairs. Returns the sheets' ids. All of it is made up for the tests.
    """
    draw = random.Random(3)
    bases = lambda n: "".join(draw.choice("ACGT") for _ in range(n))
    target = bases(3000)
    ids = {s: f"org/{s}/upload.csv" for s in sheets}
    described, rows, files, reads, contents = [], [], [], [], []
    for s, (received, samples, cells) in sheets.items():
        described.append((ids[s], f"org/{s}", "org", "u1", HEADER_PAIRED, bytearray(b"batch"), datetime.fromisoformat(received)))
        files.append((ids[s], 500))
        text = io.StringIO()
        writer = csv.writer(text)
        writer.writerow(HEADER_PAIRED)
        for i, (name, matching) in enumerate(samples.items()):
            row = paired_row(name, **cells)
            rows.append((ids[s], i, row))
            writer.writerow([row.get(c) or "" for c in HEADER_PAIRED])
            files += [(f"org/{s}/{name}_{m}.fastq.gz", 1000) for m in (1, 2)]
            for r in range(4):
                seq = target[200 * r:200 * r + 120] if r < matching else bases(120)
                reads += [(ids[s], name, r, m, f"read{r}", seq, "I" * 120) for m in (1, 2)]
        contents.append((ids[s], bytearray(text.getvalue().encode())))
    tables = {
        "sheets": spark.createDataFrame(described, "sheet_id string, base_dir string, organisation string, uploaded_by string, "
                                                   "header array<string>, header_bytes binary, received_at timestamp"),
        "sheet_rows": rows_frame(spark, rows),
        "files": spark.createDataFrame(files, "path string, length bigint"),
        "sheet_files": spark.createDataFrame(contents, "sheet_id string, content binary"),
        "reads": spark.createDataFrame(reads, "sheet_id string, sample_name string, read_idx long, mate int, name string, seq string, qual string"),
        "alignments": spark.createDataFrame([], "path string, record_idx bigint, qname string, flag int, seq string, qual string"),
        "genomes": spark.createDataFrame([("reference/target.fasta", 0, "t", target)], "path string, record_idx long, header string, seq string"),
        "permitted_tags": spark.createDataFrame([("org", "ward3")], "organisation string, line string"),
        **dict(zip(("countries", "subdivisions"), geography(spark)))}
    for name, frame in tables.items():
        frame.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return ids
