"""Reports against plain versions. Genomes, reads and sheets are made up for the test."""

import random
from datetime import date

import pytest

from seqintake.functions.kmers import K
from seqintake.operators import genomics
from seqintake.plans import report_jobs
from tests.helpers import intake_tables

DRAW = random.Random(8)
OPPOSITE = str.maketrans("ACGT", "TGCA")


def bases(n):
    return "".join(DRAW.choice("ACGT") for _ in range(n))


def test_coverage_matches_a_plain_version(spark):
    repeat = bases(40)
    target = bases(300) + repeat + bases(100) + repeat + bases(200)
    reads = []
    for i in range(60):
        p, n = DRAW.randrange(len(target) - 100), DRAW.choice([10, 15, 30, 100])
        seq = "".join(c if DRAW.random() > 0.03 else DRAW.choice("ACGTN") for c in target[p:p + n])
        reads.append(("u", f"s{i % 4}", seq[::-1].translate(OPPOSITE) if i % 3 else seq))
    reads += [("u", "s5", repeat), ("u", "s6", bases(50)), ("u", "s7", target)]
    expected = {}
    for sample in ["none", *{s for _, s, _ in reads}]:
        depth = [0] * len(target)
        own = [seq for _, s, seq in reads if s == sample]
        for seq in own:
            words = {strand[i:i + K] for strand in (seq, seq[::-1].translate(OPPOSITE)) for i in range(len(seq) - K + 1)}
            covered = {p + i for p in range(len(target) - K + 1) if target[p:p + K] in words for i in range(K)}
            for p in covered:
                depth[p] += 1
        gaps, start = [], None
        for p, d in enumerate([*depth, 1]):
            if d == 0 and start is None:
                start = p
            elif d and start is not None:
                gaps.append((start - p, start + 1))
                start = None
        longest = min(gaps, default=(0, None))
        expected[sample] = (len(own), sum(d > 0 for d in depth), pytest.approx(sum(depth) / len(target)), longest[1], -longest[0])
    samples = spark.createDataFrame([("u", s) for s in expected], "sheet_id string, sample_name string")
    found = genomics.target_coverage(samples, spark.createDataFrame(reads, "sheet_id string, sample_name string, seq string"), target).collect()
    assert {r.sample_name: tuple(r)[2:] for r in found} == expected


def test_mutations_match_a_plain_version(spark):
    target = bases(50) + "N" + bases(50)
    genomes = []
    for i in range(30):
        seq = "".join(DRAW.choice("ACGTacgtNN-") if DRAW.random() < 0.1 else c for c in target)
        genomes.append((date(2024, 1 + i % 2, 1), seq))
    expected = {}
    for month in {m for m, _ in genomes}:
        own = [seq.upper() for m, seq in genomes if m == month]
        for p, ref in enumerate(target):
            readable = sum(seq[p] in "ACGT" for seq in own)
            for alt in set("ACGT") - {ref}:
                n = sum(seq[p] == alt for seq in own)
                if n and ref != "N":
                    expected[month, p + 1, alt] = (ref, n, readable, pytest.approx(n / readable))
    found = genomics.mutation_trends(spark.createDataFrame(genomes, "month date, seq string"), target).collect()
    assert {(r.month, r.position, r.alt): (r.ref, r.genomes, r.readable, r.share) for r in found} == expected and len(expected) > 20


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reports"))
    ids = intake_tables(spark, folder, {
        "good": ("2024-05-17 23:30:00", {"s1": 4, "s2": 1}, {"collection_date": "2024-05-18"}),
        "unclean": ("2024-05-02", {"s1": 4, "s3": 0}, {}),
        "early": ("2023-05-16 12:00:00", {"s1": 4}, {}),  # collected the day after it arrived
        "invalid": ("2024-06-01", {"s1": 4}, {"country": "France"})})
    log = [(ids["good"], "s1", "reads_1", 1, False), (ids["good"], "s1", "reads_1", 3, True), (ids["good"], "s1", "reads_1", 2, True),
           (ids["good"], "s1", "reads_2", 1, True), (ids["good"], "s1", "reads_2", 2, False), (ids["good"], "s2", "reads_1", 1, True),
           (ids["unclean"], "s1", "reads_1", 1, True)]
    spark.createDataFrame([("upload", *row) for row in log + log[:1]], "direction string, sheet_id string, sample_name string, file_type string, attempt int, ok boolean") \
        .write.parquet(f"{folder}/transfer_log.parquet")
    return folder, ids


def test_delivery_and_progress(spark, tables):
    folder, ids = tables
    found = {(r.sheet_id, r.sample_name, r.file_type): (r.delivered, r["pass"]) for r in report_jobs.delivery_report(spark, folder).collect()}
    assert {key[1:]: value for key, value in found.items() if key[0] == ids["good"]} == {
        ("s1", "reads_1"): (True, 2), ("s1", "reads_2"): (True, 1), ("s2", "reads_1"): (True, 1), ("s2", "reads_2"): (False, None)}
    assert {key[0] for key in found} == {ids["good"], ids["early"]}
    report = {r.month: tuple(r)[2:] for r in report_jobs.intake_report(spark, folder).collect()}
    assert report == {date(2024, 5, 1): (2, 2, 1, 4, 2, 1, 16, 9), date(2023, 5, 1): (1, 1, 1, 1, 1, 0, 4, 4), date(2024, 6, 1): (1, 0, 0, 1, 0, 0, 0, 0)}


def test_a_replay_takes_each_sheets_own_day(spark, tables, tmp_path):
    folder, ids = tables
    found = {r.sheet_id: tuple(r)[1:] for r in report_jobs.replay_intake(spark, folder, root=str(tmp_path)).collect()}
    # Half past eleven in the evening UTC is the next day in London's summer.
    assert found == {
        ids["good"]: (date(2024, 5, 18), "2024-05-18T00:30:00.000Z+01:00", "completed", 8, 5),
        ids["unclean"]: (date(2024, 5, 2), "2024-05-02T01:00:00.000Z+01:00", "failed", 8, 4),
        ids["early"]: (date(2023, 5, 16), "2023-05-16T13:00:00.000Z+01:00", "invalid", None, None),
        ids["invalid"]: (date(2024, 6, 1), "2024-06-01T01:00:00.000Z+01:00", "invalid", None, None)}
    assert len([*tmp_path.glob("cleaned/*.fastq.gz")]) == 8


def test_later_dates_pass_with_a_later_clock(spark, tmp_path):
    from seqintake.plans import validation_jobs
    ids = intake_tables(spark, str(tmp_path / "t"), {"next": ("2027-02-01", {"s1": 1}, {"collection_date": "2027-01-20"})})
    assert [r.status for r in validation_jobs.validate_sheets(spark, str(tmp_path / "t")).collect()] == ["failure"]
    assert [(r.sheet_id, r.status) for r in validation_jobs.validate_sheets(spark, str(tmp_path / "t"), "2027-02-01").collect()] == [(ids["next"], "completed")]
