"""Plan shape checks and property tests of the rating rules and the split."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from kindred.operators import ids
from kindred.operators import interactions as inter
from kindred.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_matching_uses_equi_joins_and_pushes_filters(spark, sf001):
    t = Tables(spark, sf001)
    plan = _plan(inter.interaction_counts(t.journey(), t.catalog()))
    assert "NestedLoopJoin" not in plan and "Cartesian" not in plan
    assert "PushedFilters: [In(eventType" in plan


def test_counts_turn_into_wide_rows_in_one_aggregation(spark):
    counts = spark.createDataFrame([("c", "pageview", "s", 1)], "clientId string, eventType string, sku string, count bigint")
    assert _plan(inter.pivot_events(counts)).count("HashAggregate(") == 2  # within tasks, then across them


def test_large_id_tables_are_numbered_per_bucket(spark):
    df = spark.range(0, 5000).selectExpr("id * 3 AS seq")
    plan = _plan(ids.dense_ids(df, "seq", "id", rows_per_bucket=1000))
    # The numbering window is partitioned by bucket, not global.
    assert "Window [row_number()" in plan and "[_bucket" in plan


def _coded(v, a, r, p):
    if a > 0 or (r > 0 and p == 2):
        return 4
    if p > 0:
        return 5
    if r > 0:
        return 0
    if v > 1:
        return 2
    if v == 1:
        return 1
    return 0


def _documented(v, a, r, p):
    if p > 0:
        return 5
    if a > 0 and r > 0:
        return 3
    if a > 0 or r > 0:
        return 4
    if v > 1:
        return 2
    if v == 1:
        return 1
    return 0


counts = st.lists(st.tuples(*[st.integers(0, 4)] * 4), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(counts)
def test_rating_rules_match_their_definitions(spark, rows):
    df = spark.createDataFrame(
        [(f"c{i}", "s", *r) for i, r in enumerate(rows)],
        "clientId string, sku string, pageview bigint, addToCart bigint, removedFromCart bigint, purchase bigint",
    )
    coded = {r.clientId: r.rating for r in inter.rate_interactions(df, "coded").collect()}
    documented = {r.clientId: r.rating for r in inter.rate_interactions(df, "documented").collect()}
    for i, r in enumerate(rows):
        assert coded[f"c{i}"] == _coded(*r)
        assert documented[f"c{i}"] == _documented(*r)


def test_results_do_not_depend_on_partitioning(spark, odd):
    t = Tables(spark, odd)
    journey, catalog = t.journey(), t.catalog()
    a = inter.interaction_counts(journey, catalog).collect()
    b = inter.interaction_counts(journey.repartition(11, "seq"), catalog.repartition(3)).collect()
    assert sorted(a) == sorted(b)
    ids_a = sorted(ids.client_ids(journey).collect(), key=lambda r: r.client_int_id)
    ids_b = sorted(ids.client_ids(journey.repartition(5)).collect(), key=lambda r: r.client_int_id)
    assert ids_a == ids_b
