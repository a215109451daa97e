"""Recommendations for visitors whom a trained model does not know yet.

With the item factors ``Y`` held fixed, a visitor's factors have a closed form: the
same equation that training solves for known visitors,
``(Y'Y + penalty I + sum (c - 1) y y') x = sum c y`` over the products rated above 0,
with confidence ``c = alpha * rating``. ``Y'Y`` is summed once for all visitors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.operators import evaluation as ev
from kindred.operators.similarity import nonzero_items
from kindred.workspace import materialize

ROWS_PER_BLOCK = 100_000


def sum_of_products(table: DataFrame, rows: Callable[[pd.DataFrame], np.ndarray]) -> np.ndarray | None:
    """``M'M`` for the matrix ``M`` whose rows ``rows`` makes of each batch of ``table``,
    added up by the tasks; None without rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for batch in batches:
            if len(batch):
                matrix = rows(batch)
                total = total + matrix.T @ matrix
        if np.ndim(total):
            yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    cells = table.mapInPandas(run, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    side = round(len(cells) ** 0.5)
    return cells.sort_values("cell")["value"].to_numpy().reshape(side, side) if side else None


def _terms(rows: pd.DataFrame, alpha: float) -> tuple[np.ndarray, np.ndarray]:
    """What a visitor's products add to both sides of the equation."""
    vectors, confidence = np.stack(rows["features"], dtype=np.float64), alpha * rows["rating"].to_numpy(np.float64)
    return (vectors.T * (confidence - 1)) @ vectors, vectors.T @ confidence


def visitor_factors(
    pairs: DataFrame, item_factors: DataFrame, alpha: float = 40.0, regularization: float = 0.01, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """``clientId, features`` for every visitor of ``pairs`` (``clientId, sku, rating``)
    with a product rated above 0 that has a non-zero vector.

    Visitors are solved in blocks of about ``rows_per_block`` products. One with more
    products than that is dealt over several tasks, which send sums of factors x
    factors instead of vectors. There is less than one such visitor per block, so their
    ids go to all tasks, and vectors travel once, as they are stored.
    """
    vectors = item_factors.select(F.col("features").cast("array<double>").alias("features"))
    shared = sum_of_products(vectors, lambda batch: np.stack(batch["features"]))
    schema = "clientId string, features array<double>"
    if shared is None:
        return pairs.sparkSession.createDataFrame([], schema)
    shared = shared + regularization * np.eye(len(shared))
    items = nonzero_items(item_factors).select("sku", "features")
    liked = pairs.where("rating > 0").join(items, "sku").select("clientId", "rating", "features")
    liked = materialize(liked)
    sizes = liked.groupBy("clientId").agg(F.count("*").alias("products"))
    blocks = max(1, -(-liked.count() // rows_per_block))
    large = sizes.where(F.col("products") > rows_per_block).select("clientId", F.ceil(F.col("products") / rows_per_block).alias("parts"))
    large = F.broadcast(large)

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for client, own in rows.groupby("clientId"):
            left, right = _terms(own, alpha)
            found.append((client, np.linalg.solve(shared + left, right)))
        return pd.DataFrame(found, columns=["clientId", "features"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.concatenate([t.ravel() for t in _terms(rows, alpha)])
        return pd.DataFrame({"clientId": rows["clientId"].iloc[0], "cell": np.arange(values.size), "value": values})

    def solve_sums(cells: pd.DataFrame) -> pd.DataFrame:
        values, k = cells.sort_values("cell")["value"].to_numpy(), len(shared)
        x = np.linalg.solve(shared + values[: k * k].reshape(k, k), values[k * k :])
        return pd.DataFrame({"clientId": [cells["clientId"].iloc[0]], "features": [x]})

    block = F.pmod(F.xxhash64("clientId"), F.lit(blocks)).alias("block")
    usual = liked.join(large, "clientId", "left_anti").select("*", block).groupBy("block").applyInPandas(solve, schema)
    dealt = liked.join(large, "clientId").withColumn("part", F.pmod(F.xxhash64("features"), "parts"))
    sums = dealt.repartition("clientId", "part").groupBy("clientId", "part").applyInPandas(add, "clientId string, cell int, value double")
    sums = sums.groupBy("clientId", "cell").agg(F.sum("value").alias("value"))
    return usual.unionByName(sums.groupBy("clientId").applyInPandas(solve_sums, schema))


def recommend_new_visitors(
    pairs: DataFrame, item_factors: DataFrame, client_factors: DataFrame, k: int = 5, alpha: float = 40.0, regularization: float = 0.01
) -> DataFrame:
    """Top ``k`` products of visitors that ``client_factors`` lacks, without retraining:
    ``clientId, rank, product_int_id, score``.

    Products of any of the visitor's ``pairs``, whatever the rating, are not listed. A
    visitor's rows depend on no other visitor.
    """
    known = client_factors.select("clientId").where("clientId is not null")
    pairs = materialize(pairs.select("clientId", "sku", "rating").join(known, "clientId", "left_anti"))
    # Written once, so that the ids given here stay with their visitors.
    visitors = visitor_factors(pairs, item_factors, alpha, regularization)
    visitors = materialize(visitors.withColumn("client_int_id", F.monotonically_increasing_id()))
    seen = ev.pairs_to_ids(pairs, visitors, item_factors)
    found = ev.recommend_unseen(visitors, item_factors, seen, k)
    return found.join(visitors.select("client_int_id", "clientId"), "client_int_id").select("clientId", "rank", "product_int_id", "score")
