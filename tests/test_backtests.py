"""Backtests against their reference SQL, and new visitors against a dense solution."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from kindred.operators import new_visitors
from kindred.operators.similarity import block_counts
from kindred.plans import preparation
from kindred.sources.tables import Tables


def dense_recommendations(pairs, items, known) -> dict[str, list[tuple]]:
    vectors = np.array([r["features"] for r in items], np.float64)
    rows_of: dict[str, list[int]] = {}
    for row, item in enumerate(items):
        rows_of.setdefault(item["sku"], []).append(row)
    visitors: dict[str, list] = {}
    for p in pairs:
        if p["clientId"] not in known:
            visitors.setdefault(p["clientId"], []).append((p["rating"], rows_of.get(p["sku"], [])))
    out = {}
    for client, own in visitors.items():
        confidence, wish = np.ones(len(vectors)), np.zeros(len(vectors))
        for rating, rows in own:
            if rating > 0:
                confidence[rows], wish[rows] = 40.0 * rating, 1
        if not (vectors[wish > 0] != 0).any():
            continue
        x = np.linalg.solve((vectors.T * confidence) @ vectors + 0.01 * np.eye(vectors.shape[1]), vectors.T @ (confidence * wish))
        score, seen = vectors @ x, {r for _, rows in own for r in rows}
        open_rows = [r for r in range(len(vectors)) if r not in seen and (vectors[r] != 0).any()]
        open_rows.sort(key=lambda r: (-round(score[r], 9), items[r]["product_int_id"]))
        out[client] = [(i, items[r]["product_int_id"], score[r]) for i, r in enumerate(open_rows[:5], 1)]
    return out


def test_a_visitor_with_many_products_is_divided(spark, sf0001):
    t = Tables(spark, sf0001)
    pairs = preparation.rate_interactions(spark, sf0001)
    whole, parted = (
        {r["clientId"]: r["features"] for r in new_visitors.visitor_factors(pairs, t.item_factors(), rows_per_block=n).collect()} for n in (100_000, 3)
    )
    assert whole.keys() == parted.keys()
    assert all(parted[c] == pytest.approx(x) for c, x in whole.items())
    assert new_visitors.visitor_factors(pairs, t.item_factors().limit(0)).count() == 0
    assert new_visitors.visitor_factors(pairs.limit(0), t.item_factors()).count() == 0


def test_blocks_copy_few_vectors():
    """For 15.7 million visitors and 4.75 million products."""
    left, right = block_counts(15_700_000, 4_750_000, 4_000)
    assert 15_700_000 / left + 4_750_000 / right <= 131_072 and left * right >= 8_000
    assert 15_700_000 * right + 4_750_000 * left < 2.4e9  # 8,192 visitors a block: 9.7e9
    assert block_counts(0, 0, 8) == (1, 1) and block_counts(100, 5, 8) == (1, 1)


def test_vectors_of_new_visitors_travel_once(spark, sf0001):
    """Also if no table is small enough to be sent whole without being told to."""
    t = Tables(spark, sf0001)
    pairs = preparation.rate_interactions(spark, sf0001).select("clientId", "sku", "rating")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = new_visitors.visitor_factors(pairs, t.item_factors())._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
