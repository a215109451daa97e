"""Approximate top-k by a clustered (inverted-file) search, for catalogs and
visitor bases where scoring every pair is too costly.

1. MLlib ``KMeans`` cuts the candidate vectors into about sqrt(n) lists (on unit
   vectors for cosine).
2. Each query vector probes the ``n_probe`` lists whose centres score best
   against it; the centres are a small matrix (lists x dimensions) shipped with
   the scoring function.
3. Lists and the queries probing them are cut into chunks of at most
   ``block_rows`` vectors (by a hash of the id), so a crowded list becomes many
   small groups instead of one large task.
4. Each (list, query chunk, candidate chunk) group is scored exactly with the
   same NumPy kernel as the exact operator, and ranks are merged per query.
5. Queries that end with fewer than k results (their probed lists held too few
   candidates) are scored again by the exact blocked operator, so no list is cut
   short by the approximation.

Scores are always exact; only the candidate set is approximate.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.operators.similarity import (
    DEFAULT_BLOCK_ROWS,
    blocked_top_k,
    cogroup_top_k,
    merge_ranks,
    nonzero_items,
)

# Functions of this module run inside Python workers. Shipping them by value
# means executors need NumPy and pandas, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _norm(features: Column) -> Column:
    return F.sqrt(F.aggregate(F.transform(features, lambda x: x * x), F.lit(0.0), lambda a, v: a + v))


def _unit(features: Column) -> Column:
    norm = _norm(features)
    return F.transform(features, lambda x: x / norm)


def _chunk(id_col: Column, chunks: Column) -> Column:
    return F.pmod(F.xxhash64(id_col), F.greatest(chunks, F.lit(1))).cast("int")


TUNING_QUERIES = 256


def _probe_order(q: np.ndarray, centres: np.ndarray, pad: int) -> np.ndarray:
    """Lists ordered by how well their centre scores against each query."""
    q = q / np.maximum(np.linalg.norm(q, axis=1, keepdims=True), 1e-300)
    if pad:
        q = np.hstack([q, np.zeros((q.shape[0], pad))])
    return np.argsort(-(q @ centres.T), axis=1, kind="stable")


def _tune_probes(
    lv, right, assigned, centres, pad, k, left_id, right_id, measure, exclude_same_id,
    exclude_pairs, target_recall, block_rows,
) -> int:
    """Smallest number of probed lists that gives ``target_recall`` on a sample.

    The sample (a hash of the query id picks about ``TUNING_QUERIES`` queries) is
    scored exactly; each true neighbour's list is then located in its query's
    probe order, so the recall of every probe count is known at once. Only the
    sample's vectors and lists (bounded) reach the driver.
    """
    n_left = lv.count()
    if n_left == 0:
        return 1
    modulus = max(1, n_left // TUNING_QUERIES)
    sample = lv.where(F.pmod(F.xxhash64("lid"), F.lit(modulus)) == 0)
    sample_left = sample.select(F.col("lid").alias(left_id), F.col("lf").alias("features"))
    truth = blocked_top_k(
        sample_left, right, k, left_id, right_id, measure, exclude_same_id,
        None if exclude_pairs is None else exclude_pairs.join(sample_left.select(left_id), left_id, "left_semi"),
        block_rows,
    )
    located = (
        truth.select(F.col(left_id).alias("lid"), F.col(right_id).alias("rid"))
        .join(assigned.select("rid", "list"), "rid")
        .collect()
    )
    vectors = {r["lid"]: r["lf"] for r in sample.collect()}
    if not located or not vectors:
        return 1
    ids = sorted(vectors)
    order = _probe_order(np.asarray([vectors[i] for i in ids], dtype="float64"), centres, pad)
    position = {}
    for row_idx, lid in enumerate(ids):
        position[lid] = np.empty(centres.shape[0], dtype="int64")
        position[lid][order[row_idx]] = np.arange(centres.shape[0])
    needed: dict[int, list[int]] = {}
    for r in located:
        needed.setdefault(r["lid"], []).append(int(position[r["lid"]][r["list"]]) + 1)
    for probes in range(1, centres.shape[0] + 1):
        recall = np.mean([np.mean(np.asarray(v) <= probes) for v in needed.values()])
        if recall >= target_recall:
            return probes
    return centres.shape[0]


def clustered_top_k(
    left: DataFrame,
    right: DataFrame,
    k: int,
    left_id: str,
    right_id: str,
    measure: str = "cosine",
    exclude_same_id: bool = False,
    exclude_pairs: DataFrame | None = None,
    n_lists: int | None = None,
    n_probe: int | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    seed: int = 42,
    target_recall: float = 0.95,
) -> DataFrame:
    """Approximate ``blocked_top_k``: same inputs and output columns.

    Unless ``n_probe`` is given, the number of probed lists is tuned so that a
    sample of about ``TUNING_QUERIES`` queries reaches ``target_recall`` against
    their exact lists.
    """
    cosine = measure == "cosine"
    rv = right.select(
        F.col(right_id).cast("bigint").alias("rid"), F.col("features").cast("array<double>").alias("rf")
    )
    lv = left.select(
        F.col(left_id).cast("bigint").alias("lid"), F.col("features").cast("array<double>").alias("lf")
    )
    n_right = rv.count()
    if n_right == 0:
        return blocked_top_k(left, right, k, left_id, right_id, measure, exclude_same_id, exclude_pairs)
    n_lists = n_lists or max(1, int(round(math.sqrt(n_right))))

    if cosine:
        space = rv.select("rid", "rf", _unit(F.col("rf")).alias("v"))
        max_norm = 1.0
    else:
        # Maximum inner product search becomes a cosine search by appending
        # sqrt(M^2 - |x|^2) to every candidate scaled by the largest norm M (and
        # 0 to every query): all candidates then have unit length.
        max_norm = rv.agg(F.max(_norm(F.col("rf"))).alias("m")).first()["m"] or 1.0
        space = rv.select(
            "rid",
            "rf",
            F.concat(
                F.transform("rf", lambda x: x / F.lit(max_norm)),
                F.array(
                    F.sqrt(
                        F.greatest(F.lit(0.0), F.lit(1.0) - F.pow(_norm(F.col("rf")) / F.lit(max_norm), 2))
                    )
                ),
            ).alias("v"),
        )
    model = KMeans(k=n_lists, seed=seed, maxIter=20, featuresCol="vec", predictionCol="list").fit(
        space.select(array_to_vector("v").alias("vec"))
    )
    centres = np.asarray(model.clusterCenters(), dtype="float64")
    norms = np.linalg.norm(centres, axis=1, keepdims=True)
    centres = centres / np.where(norms == 0, 1.0, norms)
    pad = 0 if cosine else 1
    assigned = model.transform(space.select("rid", "rf", array_to_vector("v").alias("vec"))).select(
        "rid", "rf", F.col("list").cast("int").alias("list")
    )
    if n_probe is None:
        n_probe = _tune_probes(
            lv, right, assigned, centres, pad, k, left_id, right_id, measure, exclude_same_id,
            exclude_pairs, target_recall, block_rows,
        )
    probes = max(1, min(n_probe, centres.shape[0]))

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def nearest_lists(vectors: pd.Series) -> pd.Series:
        q = np.stack(vectors.to_numpy()).astype("float64")
        best = _probe_order(q, centres, pad)[:, :probes]
        return pd.Series(list(best.astype("int32")))

    list_sizes = assigned.groupBy("list").agg(F.count(F.lit(1)).alias("n_r"))
    probing = lv.select("lid", "lf", F.explode(nearest_lists(F.col("lf"))).alias("list"))
    probe_sizes = probing.groupBy("list").agg(F.count(F.lit(1)).alias("n_l"))
    # One row per list: small tables, broadcast.
    chunks = (
        list_sizes.join(probe_sizes, "list", "outer")
        .na.fill(0)
        .select(
            "list",
            F.greatest(F.ceil(F.col("n_r") / block_rows), F.lit(1)).cast("int").alias("r_chunks"),
            F.greatest(F.ceil(F.col("n_l") / block_rows), F.lit(1)).cast("int").alias("l_chunks"),
        )
    )
    right_rows = (
        assigned.join(F.broadcast(chunks), "list")
        .select(
            "list",
            _chunk(F.col("rid"), F.col("r_chunks")).alias("rc"),
            F.explode(F.sequence(F.lit(0), F.col("l_chunks") - 1)).alias("lc"),
            "rid",
            "rf",
        )
    )
    left_rows = (
        probing.join(F.broadcast(chunks), "list")
        .select(
            "list",
            _chunk(F.col("lid"), F.col("l_chunks")).alias("lc"),
            F.explode(F.sequence(F.lit(0), F.col("r_chunks") - 1)).alias("rc"),
            "lid",
            "lf",
            F.lit(None).cast("bigint").alias("xid"),
        )
    )
    if exclude_pairs is not None:
        ex = (
            exclude_pairs.select(
                F.col(left_id).cast("bigint").alias("lid"), F.col(right_id).cast("bigint").alias("rid")
            )
            .join(assigned.select("rid", "list"), "rid")
            .join(F.broadcast(chunks), "list")
            .select(
                "list",
                _chunk(F.col("lid"), F.col("l_chunks")).alias("lc"),
                _chunk(F.col("rid"), F.col("r_chunks")).alias("rc"),
                "lid",
                F.lit(None).cast("array<double>").alias("lf"),
                F.col("rid").alias("xid"),
            )
        )
        left_rows = left_rows.unionByName(ex)
    candidates = cogroup_top_k(left_rows, right_rows, ["list", "lc", "rc"], k, cosine, exclude_same_id)
    ranked = merge_ranks(candidates, k, "lid", "rid").persist()

    # Queries left with fewer than k results are scored exactly.
    short = lv.join(
        ranked.groupBy("lid").agg(F.count(F.lit(1)).alias("got")).where(F.col("got") >= k),
        "lid",
        "left_anti",
    )
    exact_left = short.select(F.col("lid").alias(left_id), F.col("lf").alias("features"))
    exact = blocked_top_k(
        exact_left,
        right,
        k,
        left_id,
        right_id,
        measure,
        exclude_same_id,
        None
        if exclude_pairs is None
        else exclude_pairs.join(exact_left.select(left_id), left_id, "left_semi"),
        block_rows,
    )
    full = ranked.join(short.select("lid"), "lid", "left_anti").select(
        F.col("lid").alias(left_id), "rank", F.col("rid").alias(right_id), "score"
    )
    return full.unionByName(exact)


def approx_related_items(item_factors: DataFrame, k: int = 10, **kwargs) -> DataFrame:
    """Approximate ``related_items``: ``product_int_id, rank,
    related_product_int_id, score`` with exact cosine scores."""
    items = nonzero_items(item_factors).select("product_int_id", "features")
    return clustered_top_k(
        items,
        items.withColumnRenamed("product_int_id", "related_product_int_id"),
        k,
        "product_int_id",
        "related_product_int_id",
        measure="cosine",
        exclude_same_id=True,
        **kwargs,
    )


def approx_recommend_unseen(
    client_factors: DataFrame, item_factors: DataFrame, seen: DataFrame, k: int = 5, **kwargs
) -> DataFrame:
    """Approximate ``recommend_unseen``: ``client_int_id, rank, product_int_id,
    score`` with exact dot products, seen items left out."""
    items = nonzero_items(item_factors).select("product_int_id", "features")
    return clustered_top_k(
        client_factors.select("client_int_id", "features"),
        items,
        k,
        "client_int_id",
        "product_int_id",
        measure="dot",
        exclude_pairs=seen,
        **kwargs,
    )
