"""Lists for products that the saved model cannot place."""

from __future__ import annotations

import os
import uuid

import numpy as np
from pyspark.sql import functions as F

from kindred.operators import new_products
from kindred.plans import scoring
from kindred.sources.tables import Tables


def test_every_new_product_gets_a_list(spark, sf001, scratch_dir):
    report = os.path.join(scratch_dir, uuid.uuid4().hex)
    found = scoring.related_for_new_products(spark, sf001, report)
    lists: dict[tuple, list] = {}
    for r in found.orderBy("sku", "rank").collect():
        lists.setdefault((r.sku, r.tested), []).append((r["rank"], r.related_sku, r.score))
    assert {s for s, tested in lists if not tested} == {r.sku for r in scoring.skus_without_related(spark, sf001).collect()}
    for rows in lists.values():
        assert [r[0] for r in rows] == list(range(1, 11)) and len({r[1] for r in rows}) == 10
        assert all(a[2] >= b[2] - 1e-9 for a, b in zip(rows, rows[1:]))
    fit = spark.read.parquet(report).first()
    assert fit["products"] == sum(tested for _, tested in lists) > 20
    assert fit["listed"] >= fit["category"]

    placed = new_products.place_products(Tables(spark, sf001).catalog(), Tables(spark, sf001).item_factors())
    vectors = {r.sku: np.array(r.features) / np.linalg.norm(r.features) for r in placed.where("features is not null").collect()}
    listed = np.mean([np.mean([vectors[s] @ vectors[r[1]] for r in rows]) for (s, tested), rows in lists.items() if tested])
    assert abs(listed - fit["listed"]) < 1e-9


def test_regression_matches_a_plain_solution(spark):
    """Made-up attributes; equal ones give equal vectors, nulls included."""
    schema = "sku string, seq int, category string, brand string, price double, name string"
    lines = [(f"s{i}", i, ["a", "b", None][i % 3], [None, "x"][i % 2], [None, 9.0, -1.0][i % 3], f"Thing {i % 4}" if i % 5 else None) for i in range(60)]
    products = spark.createDataFrame(lines, schema).select("seq", new_products.attribute_columns(32).alias("columns"))
    rows = sorted(products.collect())
    x = np.zeros((60, 32))
    for r in rows:
        np.add.at(x[r.seq], r.columns, 1)
    y = np.random.default_rng(0).normal(0, 1, (60, 3))
    known = products.join(spark.createDataFrame([(i, v) for i, v in enumerate(y.tolist())], "seq int, features array<double>"), "seq")
    weights = new_products.learn_vectors(known, 32)
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    assert any(np.allclose(weights, np.linalg.solve(x.T @ x + p * np.eye(32), x.T @ y)) for p in new_products.PENALTIES)
    both = np.column_stack([x, y])
    assert np.isclose(new_products.squared_error(both.T @ both, weights), ((x @ weights - y) ** 2).sum())
    found = new_products.predict_vectors(products.withColumn("id", F.col("seq").cast("bigint")), weights).collect()
    assert len(found) == 60 and all(np.allclose(r.features, x[r.id] @ weights) for r in found)
    assert new_products.learn_vectors(known.limit(0), 32) is None
