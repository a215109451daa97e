"""Daily upserts equal a full recount, re-merging is a no-op and runs resume."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from kindred.operators import incremental
from kindred.operators.interactions import matched_event_counts
from kindred.sources.tables import Tables


def test_daily_merges_equal_a_full_recount(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    journey, catalog = t.journey_with_arrival(), t.catalog()
    table = incremental.CountsTable(spark, os.path.join(scratch_dir, uuid.uuid4().hex))
    days = sorted(
        r.d for r in journey.select(incremental.arrival_date(journey.received_at).alias("d")).distinct().collect()
    )
    # A stop after the first ten days, then a resumed run in weekly steps.
    incremental.upsert_daily_counts(journey, catalog, table, dates=days[:10], days_per_merge=3)
    assert table.merged_dates() == set(days[:10])
    versions = table.current_version()
    incremental.upsert_daily_counts(journey, catalog, table, dates=days[:10])
    assert table.current_version() == versions
    merged = incremental.upsert_daily_counts(journey, catalog, table, days_per_merge=7)
    assert table.merged_dates() == set(days)
    want = matched_event_counts(journey, catalog)
    assert sorted(merged.collect()) == sorted(want.select(*merged.columns).collect())


def files_of(folder: str) -> set[str]:
    return {os.path.join(at, f) for at, _, names in os.walk(f"{folder}/counts") for f in names if f.endswith(".parquet")}


def test_merge_leaves_other_buckets_alone(spark, scratch_dir):
    folder = os.path.join(scratch_dir, uuid.uuid4().hex)
    table = incremental.CountsTable(spark, folder, buckets=8)
    days = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(12)]

    def counts(rows):
        return spark.createDataFrame(rows, incremental.COUNTS_SCHEMA)

    table.merge(days[:1], counts([(f"c{n}", "purchase", "s", 1) for n in range(400)]))
    before, first = {(r.bucket, r.version) for r in table.layers()}, files_of(folder)
    assert len(before) == 8
    for day in days[1:]:  # the same visitor every day: one bucket changes
        assert table.merge([day], counts([("c7", "purchase", "s", 2)]))
    after = {(r.bucket, r.version) for r in table.layers()}
    assert before <= after and len(after) <= 8 + 3  # the days' own layers are taken up
    assert first <= files_of(folder) and len(files_of(folder)) == len(first) + 11
    found = {r.clientId: r["count"] for r in table.read().collect()}
    assert found == {f"c{n}": 23 if n == 7 else 1 for n in range(400)}


def test_empty_day_and_unfinished_merge(spark, scratch_dir):
    folder = os.path.join(scratch_dir, uuid.uuid4().hex)
    table = incremental.CountsTable(spark, folder)
    none = spark.createDataFrame([], incremental.COUNTS_SCHEMA)
    assert table.read().count() == 0
    assert table.merge([dt.date(2024, 1, 1)], none) and table.read().count() == 0
    one = spark.createDataFrame([("c", "purchase", "s", 3)], incremental.COUNTS_SCHEMA)
    # files of a merge that stopped before its log entry
    one.selectExpr("*", "0 AS bucket").write.partitionBy("bucket").parquet(f"{folder}/counts/version=2")
    assert table.read().count() == 0
    assert table.merge([dt.date(2024, 1, 2)], one)
    assert [tuple(r) for r in table.read().collect()] == [("c", "purchase", "s", 3)]
