"""Related products for catalog entries that a trained model has no vector for.

A regression learns to predict an item's vector from its catalog attributes. Attribute
values are hashed to ``BUCKETS`` columns, so the tasks only add up one matrix of fixed
size, whatever the catalog holds, and its solution fits in every task. The predicted
vector is then compared with the vectors of known products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.functions.split import DEFAULT_SEED, sku_bucket
from kindred.operators.new_visitors import sum_of_products
from kindred.operators.similarity import blocked_top_k, nonzero_items
from kindred.workspace import materialize

BUCKETS = 512
PENALTIES = (0.1, 1.0, 3.0, 10.0, 30.0, 100.0)
CATEGORY_WEIGHT = 4
TESTED_FROM = 90


def attribute_columns(buckets: int = BUCKETS) -> Column:
    """Column numbers of a catalog line's attributes: a constant, category, brand, both
    together, price band and the words of the name. A missing value is a value. The
    category stands there ``CATEGORY_WEIGHT`` times, so that the penalty holds it back
    less than the many rarer values."""
    category, brand = (F.coalesce(F.lower(F.trim(c)), F.lit("")) for c in ("category", "brand"))
    price = F.coalesce(F.round(2 * F.log2(F.when(F.col("price") > 0, F.col("price")))).cast("string"), F.lit(""))
    words = F.array_distinct(F.split(F.coalesce(F.lower("name"), F.lit("")), r"[^\p{L}\p{N}]+"))
    parts = [("category", category), ("brand", brand), ("both", F.concat_ws("|", category, brand)), ("price", price)]
    named = F.array(*[F.concat(F.lit(f"{name}:"), value) for name, value in parts])
    named = F.concat(named, F.transform(words, lambda w: F.concat(F.lit("word:"), w)))
    named = F.concat(named, F.array_repeat(named[0], CATEGORY_WEIGHT - 1))
    return F.concat(F.array(F.lit(0)), F.transform(named, lambda v: (F.pmod(F.xxhash64(v), F.lit(buckets - 1)) + 1).cast("int")))


def _as_matrix(columns: pd.Series, buckets: int) -> np.ndarray:
    out = np.zeros((len(columns), buckets))
    np.add.at(out, (np.repeat(np.arange(len(columns)), columns.str.len()), np.concatenate(columns.to_numpy())), 1)
    return out


def solve_ridge(products: np.ndarray, columns: int, penalty: float) -> np.ndarray:
    """Weights from ``M'M``, where ``M`` has ``columns`` inputs and then the outputs."""
    return np.linalg.solve(products[:columns, :columns] + penalty * np.eye(columns), products[:columns, columns:])


def squared_error(products: np.ndarray, weights: np.ndarray) -> float:
    """The squared error of ``weights`` on the rows of ``M``, from ``M'M`` alone."""
    off = np.vstack([weights, -np.eye(weights.shape[1])])
    return float(np.einsum("ij,ik,kj->", off, products, off, optimize=True))


def learn_vectors(known: DataFrame, buckets: int = BUCKETS) -> np.ndarray | None:
    """Weights (columns x factors) of a ridge regression from ``columns`` to the unit
    vector of ``features``; None without rows.

    The penalty is the one of ``PENALTIES`` with the least error on a fifth of the rows
    when the others are learned from.
    """

    def rows(batch: pd.DataFrame) -> np.ndarray:
        vectors = np.stack(batch["features"])
        return np.column_stack([_as_matrix(batch["columns"], buckets), vectors / np.linalg.norm(vectors, axis=1, keepdims=True)])

    fifth = F.pmod(F.xxhash64("features"), F.lit(5)) == 0
    held_out, others = (sum_of_products(known.where(part).select("columns", "features"), rows) for part in (fifth, ~fifth))
    if held_out is None or others is None:
        only = others if held_out is None else held_out
        return None if only is None else solve_ridge(only, buckets, PENALTIES[-1])
    best = min(PENALTIES, key=lambda p: squared_error(held_out, solve_ridge(others, buckets, p)))
    return solve_ridge(held_out + others, buckets, best)


def predict_vectors(products: DataFrame, weights: np.ndarray) -> DataFrame:
    """``products`` (``id``, ``columns``) with predicted ``features``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"id": batch["id"], "features": list(_as_matrix(batch["columns"], len(weights)) @ weights)})

    return products.select("id", "columns").mapInPandas(run, "id bigint, features array<double>")


def place_products(catalog: DataFrame, item_factors: DataFrame) -> DataFrame:
    """One row per catalog SKU: ``id``, ``sku``, ``category``, ``columns``, its vector
    ``features`` (null without one) and whether it is ``tested``, that is kept out of
    learning. Attributes come from the latest line, the vector from the latest id."""
    attributes = F.struct("category", attribute_columns().alias("columns"))
    lines = catalog.where("sku is not null").groupBy("sku").agg(F.max_by(attributes, "seq").alias("a"))
    vectors = nonzero_items(item_factors).where("sku is not null").groupBy("sku")
    vectors = vectors.agg(F.max_by(F.col("features").cast("array<double>"), "product_int_id").alias("features"))
    tested = F.col("features").isNotNull() & (sku_bucket(F.col("sku"), DEFAULT_SEED) >= TESTED_FROM)
    placed = lines.join(vectors, "sku", "left").select("sku", "a.*", "features", tested.alias("tested"))
    return materialize(placed.withColumn("id", F.monotonically_increasing_id()))  # written once, so ids stay


def related_for_new_products(placed: DataFrame, k: int = 10) -> DataFrame:
    """``sku, rank, related_sku, score, tested`` for every product of ``place_products``
    without a vector, and for the tested ones: the ``k`` known products whose vectors
    are closest, by cosine, to the one predicted from its attributes.

    Products with equal attributes get equal lists. There are no rows if no product can
    be learned from.
    """
    known = placed.where("features is not null and not tested")
    weights = learn_vectors(known)
    if weights is None:
        return placed.sparkSession.createDataFrame([], "sku string, rank int, related_sku string, score double, tested boolean")
    wanted = placed.where("features is null or tested")
    predicted = materialize(predict_vectors(wanted, weights).where(F.exists("features", lambda x: x != 0)))
    found = blocked_top_k(predicted, known.select(F.col("id").alias("related"), "features"), k, "id", "related")
    names = known.select(F.col("id").alias("related"), F.col("sku").alias("related_sku"))
    return found.join(wanted.select("id", "sku", "tested"), "id").join(names, "related").select("sku", "rank", "related_sku", "score", "tested")


def fit_of_tested_lists(placed: DataFrame, related: DataFrame) -> DataFrame:
    """How well the lists of tested products fit their own vectors: one row with
    ``products``, ``listed`` (mean cosine of a tested product and those listed for it) and
    ``category`` (the same for all known products of its category).

    The mean cosine with many products is the product with the mean of their unit
    vectors, so no pairs are formed.
    """

    def dot(a: str, b: str) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    unit = placed.where("features is not null").withColumn("length", F.sqrt(dot("features", "features")))
    unit = unit.select("sku", "category", "tested", F.transform("features", lambda x: x / F.col("length")).alias("unit"))

    def mean_vector(rows: DataFrame, key: str, name: str) -> DataFrame:
        parts = rows.select(key, F.posexplode("unit").alias("at", "x")).groupBy(key, "at").agg(F.avg("x").alias("x"))
        return parts.groupBy(key).agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "x"))), lambda p: p["x"]).alias(name))

    own = unit.where("tested").withColumn("category", F.coalesce("category", F.lit("")))
    known = unit.where("not tested").withColumn("category", F.coalesce("category", F.lit("")))
    listed = related.where("tested").select(F.col("sku").alias("for"), F.col("related_sku").alias("sku")).join(known, "sku")
    own = own.join(mean_vector(listed.select(F.col("for").alias("sku"), "unit"), "sku", "listed"), "sku")
    own = own.join(mean_vector(known, "category", "usual"), "category")
    return own.agg(F.count("*").alias("products"), F.avg(dot("unit", "listed")).alias("listed"), F.avg(dot("unit", "usual")).alias("category"))
