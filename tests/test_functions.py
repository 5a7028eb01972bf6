"""Identifier expressions, k-mer scoring and skew-safe numbering."""

import random
import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from seqintake.functions import kmers as KM
from seqintake.functions.ids import batch_name, keyed_uuid, upload_time_text
from seqintake.operators.ranking import number_within


def test_batch_name_vectors(spark):
    df = spark.createDataFrame([("abc",), ("",)], "s string")
    got = [r[0] for r in df.select(batch_name(F.sha2(F.col("s").cast("binary"), 256))).collect()]
    assert got == ["B-VG7CRBQ", "B-VRHQPD6"]


def test_upload_time_has_z_before_offset(spark):
    df = spark.sql("SELECT timestamp'2024-03-05 10:20:30.123456' AS t")
    got = df.select(upload_time_text(F.col("t"), "UTC", "UTC"), upload_time_text(F.col("t"), "Europe/Paris", "UTC"))
    assert tuple(got.first()) == ("2024-03-05T10:20:30.123Z+00:00", "2024-03-05T11:20:30.123Z+01:00")


def test_keyed_pseudonym_is_a_version_4_uuid(spark):
    df = spark.createDataFrame([("x", "s1")], "a string, b string")
    u = df.select(keyed_uuid("secret", F.col("a"), F.col("b"))).first()[0]
    parts = u.split("-")
    assert [len(p) for p in parts] == [8, 4, 4, 4, 12] and parts[2][0] == "4" and parts[3][0] in "89ab"


def test_coverage_matches_plain_definition():
    rnd = random.Random(7)
    target = "".join(rnd.choice("ACGT") for _ in range(2000))
    kms, kset = KM.KmerTable(KM.packed_pages(KM.target_pages([target]))), KM.target_kmer_strings(target)
    reads = []
    for _ in range(300):
        n = rnd.choice([0, 10, 14, 15, 16, 80, 151, 700])
        if rnd.random() < 0.5 and n <= len(target):
            p = rnd.randrange(len(target) - n + 1)
            r = target[p:p + n]
            if rnd.random() < 0.5:
                r = r[::-1].translate(str.maketrans("ACGT", "TGCA"))
            r = "".join(c if rnd.random() > 0.04 else rnd.choice("ACGTN") for c in r)
        else:
            r = "".join(rnd.choice("ACGTN") for _ in range(n))
        reads.append(r)
    got = KM.covered_bases(pd.Series(reads), kms).tolist()
    assert got == [KM.covered_bases_slow(r, kset) for r in reads]


def test_read_and_reverse_complement_score_alike():
    rnd = random.Random(3)
    target = "".join(rnd.choice("ACGT") for _ in range(1000))
    kms = KM.KmerTable(KM.packed_pages(KM.target_pages([target])))
    read = target[100:400]
    rc = read[::-1].translate(str.maketrans("ACGT", "TGCA"))
    assert KM.covered_bases(pd.Series([read, rc]), kms).tolist() == [300, 300]


def test_numbering_in_buckets_equals_a_plain_window(spark):
    rnd = random.Random(5)
    rows = [("hot", rnd.randrange(10_000)) for _ in range(3000)] + [(f"g{i}", i) for i in range(50)]
    df = spark.createDataFrame(rows, "g string, v bigint").withColumn("t", F.monotonically_increasing_id())
    got = number_within(df, ["g"], [], "v", "n", tiebreak=["t"], width=64)
    w = Window.partitionBy("g").orderBy("v", "t")
    want = df.withColumn("n", F.row_number().over(w) - 1)
    assert got.select("g", "v", "t", "n").exceptAll(want.select("g", "v", "t", "n")).count() == 0
    dense = number_within(df, ["g"], [], "v", "d", width=64, dense=True)
    want_dense = df.withColumn("d", F.dense_rank().over(Window.partitionBy("g").orderBy("v")) - 1)
    assert dense.select("g", "v", "d").exceptAll(want_dense.select("g", "v", "d")).count() == 0


def test_scoring_many_reads_takes_little_memory():
    table = KM.KmerTable({})
    table.holds(np.zeros(1, np.int64))  # the table's own bits are there before
    reads = pd.Series(["ACGT" * 250] * 4000)
    tracemalloc.start()
    assert KM.covered_bases(reads, table).sum() == 0
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
