"""Dense ids: gap-free, ordered and independent of partitioning and bucketing."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from kindred.operators.ids import dense_ids


def test_many_buckets_equal_a_global_row_number(spark):
    rng = random.Random(7)
    seqs = rng.sample(range(10_000_000), 5000)
    df = spark.createDataFrame([(s, f"k{s}") for s in seqs], "seq bigint, key string").repartition(13)
    got = {r.key: r.id for r in dense_ids(df, "seq", "id", rows_per_bucket=300).collect()}
    want = {f"k{s}": i for i, s in enumerate(sorted(seqs))}
    assert got == want


def test_result_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7 + 3).alias("seq"))
    a = sorted(dense_ids(df.repartition(1), "seq", "id", 500).collect())
    b = sorted(dense_ids(df.repartition(17), "seq", "id", 500).collect())
    assert a == b
    assert sorted(r.id for r in a) == list(range(3000))
