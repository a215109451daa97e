"""Top-k scoring of factor vectors: similar products and unseen recommendations.

All-pairs top-k is quadratic, and MLlib's ALS model has no item-to-item search,
so the exact operator is a blocked matrix product:

1. both sides are hashed into blocks, as many as copy the fewest vectors within the
   memory of a task (``block_counts``) -- hashing unique ids keeps block sizes even
   whatever the key distribution;
2. every query block meets every candidate block in one group keyed by the block
   pair; a side is replicated once per block of the other side, never per row;
3. each group compares its two matrices with NumPy in a ``cogroup(...).applyInArrow``,
   chunk by chunk with a running top-k, so a group's memory stays bounded and it emits
   only ``k`` rows per query. Chunks hold vectors near each other; a query skips those
   that, by their centre and radius, hold no better candidate for it;
4. a window per query id merges the per-group winners (``k`` per candidate
   block) into the final ranks; Spark runs it as a group-limited window.

Large candidate blocks keep the number of per-query winners to merge -- the
shuffle between steps 3 and 4 -- small even for very large catalogs.

Order is ``round(score, 9)`` descending, then candidate id ascending, both
inside a group and in the merge, so ties at the cut never depend on the block
layout. Pairs to leave out (the anchor itself, items a visitor has already seen)
are removed inside the group before the cut to k, so every list stays full.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.functions.vectors import is_nonzero_vector

# Functions of this module run inside Python workers. Shipping them by value
# means executors need NumPy and pandas, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_BLOCK_ROWS = 8192
MOST_GROUP_ROWS = 131_072
# Short vectors leave room for more rows: this many values, but not more rows than these.
MOST_GROUP_VALUES = 8_388_608
MOST_SHORT_ROWS = 524_288
MIN_BLOCK_ROWS = 256
PARTITIONS_PER_GROUP = 4
SCORE_DECIMALS = 9


def block_counts(n_left: int, n_right: int, parallelism: int, most_rows: int = MOST_GROUP_ROWS) -> tuple[int, int]:
    """How many blocks to cut each side into so that the fewest vectors are copied.

    A left vector is copied for every right block and the other way round. A group may
    hold ``most_rows`` vectors of both sides together, and there should be two groups
    for every core, unless left blocks would fall below ``MIN_BLOCK_ROWS``.
    """
    n_left, n_right = max(1, n_left), max(1, n_right)
    groups = min(2 * parallelism, math.ceil(n_left / MIN_BLOCK_ROWS))
    least = math.floor(n_left / most_rows) + 1
    choices = []
    for left in range(least, max(4 * least, groups) + 1):
        room = most_rows - math.ceil(n_left / left)
        if room > 0:
            right = max(math.ceil(n_right / room), math.ceil(groups / left))
            choices.append((n_left * right + n_right * left, left, right))
    return min(choices)[1:]


def _block_of(id_col: Column, blocks: int) -> Column:
    if blocks <= 1:
        return F.lit(0)
    return F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int")


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, without a Python object for each."""
    values = [chunk.flatten().to_numpy(zero_copy_only=False) for chunk in vectors.chunks]
    return np.concatenate(values).reshape(len(vectors), -1)


def _positions(ids: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Row position of each wanted id in ``ids`` (unique), or -1."""
    order = np.argsort(ids, kind="stable")
    sorted_ids = ids[order]
    at = np.searchsorted(sorted_ids, wanted)
    at_clipped = np.minimum(at, len(ids) - 1)
    found = (at < len(ids)) & (sorted_ids[at_clipped] == wanted)
    return np.where(found, order[at_clipped], -1)


CHUNK_ROWS = 4096
CHUNK_COLS = 128
# Bounds take this many chunks of right rows at most, so that they stay small.
MOST_CHUNKS = 2048
# Chunks are met in rounds, the most promising first: those whose bound lies within this
# share of the way from a row's highest bound down to its k-th best score so far.
ROUNDS = (0.0, 0.05, 0.1, 0.2, 0.3, 0.45, 0.65, 1.0)
MOST_WAITING = 65_536
# Longer vectors are all about as far from each other, so looking for near ones is in vain.
MOST_NEAR_VALUES = 64


def _near_order(x: np.ndarray, rows: int) -> np.ndarray:
    """An order of the rows of ``x`` in which each run of ``rows`` lies close together:
    halves along the direction of the largest spread, until a part is one run. Vectors of
    more than ``MOST_NEAR_VALUES`` values come longest first."""
    if x.shape[1] > MOST_NEAR_VALUES:
        return np.argsort(-np.linalg.norm(x, axis=1), kind="stable")
    waiting, done = [np.arange(len(x))], []
    while waiting:
        part = waiting.pop()
        if len(part) <= rows:
            done.append(np.sort(part))
            continue
        centred = x[part] - x[part].mean(axis=0)
        axis = centred[np.argmax(np.einsum("ij,ij->i", centred, centred))]
        for _ in range(3):
            length = np.linalg.norm(axis)
            if length == 0:
                break
            axis = centred.T @ (centred @ (axis / length))
        half = math.ceil(len(part) / rows) // 2 * rows
        split = np.argpartition(centred @ axis, half)
        waiting += [part[split[half:]], part[split[:half]]]
    return np.concatenate(done) if done else np.zeros(0, dtype="int64")


def _products(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return rows @ columns.T


def _merge_best(best_keys, best_cols, rows, r, cols, keys) -> None:
    """Put candidates (``r``: position in ``rows``) into the lists of ``rows``, which are
    ordered by key descending, then column ascending."""
    take = best_keys.shape[1]
    touched = np.unique(r)
    at = np.concatenate([np.repeat(touched, take), r])
    cols = np.concatenate([best_cols[rows[touched]].ravel(), cols])
    keys = np.concatenate([best_keys[rows[touched]].ravel(), keys])
    order = np.lexsort((cols, -keys, at))
    at, cols, keys = at[order], cols[order], keys[order]
    place = np.arange(at.size) - np.searchsorted(at, at)
    keep = place < take
    best_cols[rows[at[keep]], place[keep]] = cols[keep]
    best_keys[rows[at[keep]], place[keep]] = keys[keep]


def _top_k_block(
    left_ids: np.ndarray,
    left: np.ndarray,
    right_ids: np.ndarray,
    right: np.ndarray,
    k: int,
    cosine: bool,
    exclude_same_id: bool,
    excluded: tuple[np.ndarray, np.ndarray] | None,
):
    """Best k right rows per left row: (left id, right id, score) arrays.

    Right rows are cut into chunks of near vectors. For a chunk with centre ``c`` and
    radius ``r``, no product with a left row ``q`` exceeds ``q.c + |q| r``. So a row meets
    only chunks whose bound reaches its k-th best score so far, the most promising first;
    all rows that a chunk may serve meet it at once. Single precision finds the candidates,
    double precision scores them. The lists are those of the full product.
    """
    order = np.argsort(right_ids, kind="stable")
    right_ids = right_ids[order]
    right = right[order]
    if cosine:
        left = left / np.linalg.norm(left, axis=1, keepdims=True)
        right = right / np.linalg.norm(right, axis=1, keepdims=True)
    n_left, n_right = len(left_ids), len(right_ids)
    take = min(k, n_right)
    best_cols = np.full((n_left, take), -1, dtype="int64")
    best_keys = np.full((n_left, take), -np.inf)
    if not take or not n_left:
        empty = np.zeros(0, dtype="int64")
        return empty, empty, np.zeros(0)

    width = max(CHUNK_COLS, math.ceil(n_right / MOST_CHUNKS))
    left_order, right_order = _near_order(left, CHUNK_ROWS), _near_order(right, width)
    near = right[right_order]
    starts = np.arange(0, n_right, width)
    sizes = np.diff(np.r_[starts, n_right])
    centres = np.add.reduceat(near, starts) / sizes[:, None]
    radii = np.maximum.reduceat(np.linalg.norm(near - np.repeat(centres, sizes, axis=0), axis=1), starts)
    longest = np.maximum.reduceat(np.linalg.norm(near, axis=1), starts)
    near32, centres32 = near.astype("float32"), centres.astype("float32")

    # Pairs to leave out, grouped by the two chunks they fall in.
    pairs = [(np.zeros(0, dtype="int64"),) * 2]
    if excluded is not None and excluded[0].size:
        pairs.append((_positions(left_ids, excluded[0]), _positions(right_ids, excluded[1])))
    if exclude_same_id:
        pairs.append((np.arange(n_left), _positions(right_ids, left_ids)))
    ex_i, ex_j = (np.concatenate(side) for side in zip(*pairs))
    hit = (ex_i >= 0) & (ex_j >= 0)
    ex_i, ex_j = np.argsort(left_order)[ex_i[hit]], np.argsort(right_order)[ex_j[hit]]
    ex_chunk = ex_i // CHUNK_ROWS * len(starts) + ex_j // width
    by_chunk = np.argsort(ex_chunk, kind="stable")
    ex_i, ex_j, ex_chunk = ex_i[by_chunk] % CHUNK_ROWS, ex_j[by_chunk] % width, ex_chunk[by_chunk]

    unit = 10.0**-SCORE_DECIMALS  # scores this close may round alike
    for i0 in range(0, n_left, CHUNK_ROWS):
        rows = left_order[i0 : i0 + CHUNK_ROWS]
        q = left[rows]
        q32, lengths = q.astype("float32"), np.linalg.norm(q, axis=1)
        # More than single precision can err by in a product of these lengths.
        doubt = 2 * unit + 1.2e-7 * (q.shape[1] + 2) * lengths * longest.max()
        bounds = _products(centres32, q32)
        bounds += np.outer(radii.astype("float32"), lengths.astype("float32"))
        bounds += (2 * doubt).astype("float32")
        highest, of_chunks = bounds.max(axis=0), bounds.max(axis=1)
        ex_from = np.searchsorted(ex_chunk, i0 // CHUNK_ROWS * len(starts) + np.arange(len(starts) + 1))
        least = np.full(len(rows), -np.inf, dtype="float32")
        waiting = []

        def settle():
            """Score the waiting candidates and raise what later ones must reach."""
            if waiting:
                r, c = (np.concatenate(side) for side in zip(*waiting))
                waiting.clear()
                keys = np.round(np.einsum("ij,ij->i", q[r], near[c]), SCORE_DECIMALS)
                cols, worst = right_order[c], best_keys[rows[r], -1]
                better = (keys > worst) | ((keys == worst) & (cols < best_cols[rows[r], -1])) | np.isneginf(worst)
                if better.any():
                    _merge_best(best_keys, best_cols, rows, r[better], cols[better], keys[better])
            np.maximum(least, best_keys[rows, -1] - doubt, out=least, casting="same_kind")

        met = np.full(len(rows), np.inf, dtype="float32")
        for share in ROUNDS:
            level = np.minimum(met, highest - share * (highest - least) if share else highest)
            n_waiting = 0
            for chunk in np.flatnonzero(of_chunks >= level.min()):
                bound = bounds[chunk]
                open_rows = np.flatnonzero((bound >= np.maximum(level, least)) & (bound < met))
                if not open_rows.size:
                    continue
                j0 = chunk * width
                product = _products(q32[open_rows], near32[j0 : j0 + width])
                lo, hi = ex_from[chunk], ex_from[chunk + 1]
                if hi > lo:
                    place = np.full(len(rows), -1)
                    place[open_rows] = np.arange(open_rows.size)
                    at = place[ex_i[lo:hi]]
                    product[at[at >= 0], ex_j[lo:hi][at >= 0]] = -np.inf
                floor = least[open_rows]
                if product.shape[1] > take and np.isneginf(floor).any():
                    floor = np.maximum(floor, np.partition(product, -take, axis=1)[:, -take] - 2 * doubt[open_rows]).astype("float32")
                    least[open_rows] = floor
                at = np.flatnonzero(product >= np.maximum(floor, np.finfo("float32").min)[:, None])
                if at.size:
                    r, c = np.divmod(at, product.shape[1])
                    waiting.append((open_rows[r], j0 + c))
                    n_waiting += at.size
                    if n_waiting > MOST_WAITING:
                        settle()
                        n_waiting = 0
            settle()
            met = level
    r, c = np.nonzero(np.isfinite(best_keys))
    cols = best_cols[r, c]
    return left_ids[r], right_ids[cols], np.einsum("ij,ij->i", left[r], right[cols])


def blocked_top_k(
    left: DataFrame,
    right: DataFrame,
    k: int,
    left_id: str,
    right_id: str,
    measure: str = "cosine",
    exclude_same_id: bool = False,
    exclude_pairs: DataFrame | None = None,
    block_rows: int | None = None,
    rank_col: str = "rank",
    out_right_id: str | None = None,
    right_block_rows: int = MOST_GROUP_ROWS,
    size_hints: tuple[int, int] | None = None,
) -> DataFrame:
    """For every left row, the ``k`` best right rows by cosine or dot product.

    ``left`` has ``left_id`` and ``features``; ``right`` has ``right_id`` and
    ``features`` (arrays of one length). ``exclude_pairs`` holds
    (``left_id``, ``right_id``) pairs that must not be listed. Returns
    ``left_id, rank, <out_right_id>, score``. ``size_hints`` (left rows, right
    rows), upper bounds are enough, only size the blocks and save two counts
    when the inputs are expensive to recompute.
    """
    if measure not in ("cosine", "dot"):
        raise ValueError("measure must be 'cosine' or 'dot'")
    out_right_id = out_right_id or right_id
    cosine = measure == "cosine"
    n_left, n_right = size_hints or (left.count(), right.count())
    if block_rows is None:
        row = right.select(F.size("features").alias("n")).first()
        room = MOST_GROUP_VALUES // max(1, row["n"]) if row else 0
        most_rows = max(MOST_GROUP_ROWS, min(MOST_SHORT_ROWS, room))
        lb_n, rb_n = block_counts(n_left, n_right, left.sparkSession.sparkContext.defaultParallelism, most_rows)
    else:
        lb_n, rb_n = max(1, math.ceil(n_left / block_rows)), max(1, math.ceil(n_right / right_block_rows))

    lv = left.select(
        F.col(left_id).cast("bigint").alias("lid"),
        F.col("features").cast("array<double>").alias("lf"),
    ).withColumn("lb", _block_of(F.col("lid"), lb_n))
    rv = right.select(
        F.col(right_id).cast("bigint").alias("rid"),
        F.col("features").cast("array<double>").alias("rf"),
    ).withColumn("rb", _block_of(F.col("rid"), rb_n))

    left_rows = lv.select(
        "lb",
        F.explode(F.sequence(F.lit(0), F.lit(rb_n - 1))).alias("rb"),
        "lid",
        "lf",
        F.lit(None).cast("bigint").alias("xid"),
    )
    if exclude_pairs is not None:
        ex = exclude_pairs.select(
            F.col(left_id).cast("bigint").alias("lid"), F.col(right_id).cast("bigint").alias("xid")
        ).where(F.col("lid").isNotNull() & F.col("xid").isNotNull())
        ex = ex.select(
            _block_of(F.col("lid"), lb_n).alias("lb"),
            _block_of(F.col("xid"), rb_n).alias("rb"),
            "lid",
            F.lit(None).cast("array<double>").alias("lf"),
            "xid",
        )
        left_rows = left_rows.unionByName(ex)
    right_rows = rv.select(
        F.explode(F.sequence(F.lit(0), F.lit(lb_n - 1))).alias("lb"), "rb", "rid", "rf"
    )

    # A partition of its own for most groups: Spark would join partitions by their bytes,
    # but what a group costs is its number of pairs.
    parts = PARTITIONS_PER_GROUP * lb_n * rb_n
    left_rows, right_rows = (rows.repartition(parts, "lb", "rb") for rows in (left_rows, right_rows))
    per_block = cogroup_top_k(left_rows, right_rows, ["lb", "rb"], k, cosine, exclude_same_id)
    return merge_ranks(per_block, k, left_id, out_right_id, rank_col)


CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("lid", T.LongType()),
        T.StructField("rid", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def cogroup_top_k(
    left_rows: DataFrame,
    right_rows: DataFrame,
    group_cols: list[str],
    k: int,
    cosine: bool,
    exclude_same_id: bool,
) -> DataFrame:
    """Best ``k`` right rows per left row within each group: ``lid, rid, score``.

    ``left_rows``: group columns, ``lid``, ``lf`` (vector) and ``xid`` (set on
    rows that only name a right id to leave out for ``lid``, with a null
    vector). ``right_rows``: group columns, ``rid``, ``rf``.
    """

    def score_block(left: pa.Table, right: pa.Table) -> pa.Table:
        named = pc.is_valid(left["xid"])
        vectors, excluded = left.filter(pc.invert(named)), left.filter(named).select(["lid", "xid"])
        found = [np.zeros(0, dtype="int64"), np.zeros(0, dtype="int64"), np.zeros(0)]
        if vectors.num_rows and right.num_rows:
            found = _top_k_block(
                vectors["lid"].to_numpy(),
                _matrix(vectors["lf"]),
                right["rid"].to_numpy(),
                _matrix(right["rf"]),
                k,
                cosine,
                exclude_same_id,
                (excluded["lid"].to_numpy(), excluded["xid"].to_numpy()),
            )
        return pa.table(dict(zip(["lid", "rid", "score"], found)))

    return (
        left_rows.groupBy(*group_cols)
        .cogroup(right_rows.groupBy(*group_cols))
        .applyInArrow(score_block, CANDIDATE_SCHEMA)
    )


def merge_ranks(
    candidates: DataFrame, k: int, left_id: str, right_id: str, rank_col: str = "rank"
) -> DataFrame:
    """Final ranks 1..k per left id from per-group candidates; every (left, right)
    pair is scored in exactly one group, so no de-duplication is needed."""
    order = Window.partitionBy("lid").orderBy(
        F.round("score", SCORE_DECIMALS).desc(), F.col("rid").asc()
    )
    return (
        candidates.withColumn(rank_col, F.row_number().over(order))
        .where(F.col(rank_col) <= k)
        .select(
            F.col("lid").alias(left_id),
            F.col(rank_col).cast("int").alias(rank_col),
            F.col("rid").alias(right_id),
            "score",
        )
    )


def nonzero_items(item_factors: DataFrame) -> DataFrame:
    """Item rows whose vector is not all zero: the only anchors and neighbours."""
    return item_factors.where(is_nonzero_vector(F.col("features")))


def related_items(item_factors: DataFrame, k: int = 10, block_rows: int | None = None) -> DataFrame:
    """Every product's ``k`` most similar other products by cosine.

    ``product_int_id, rank, related_product_int_id, score``; anchors and
    candidates exclude all-zero vectors; the anchor itself is left out by id, so
    an identical re-listing of the same SKU is a candidate.
    """
    items = nonzero_items(item_factors).select("product_int_id", "features")
    return blocked_top_k(
        items,
        items.withColumnRenamed("product_int_id", "related_product_int_id"),
        k,
        "product_int_id",
        "related_product_int_id",
        measure="cosine",
        exclude_same_id=True,
        block_rows=block_rows,
    )


def similar_items(item_factors: DataFrame, anchor: int, n: int = 11) -> DataFrame:
    """The ``n`` products most similar to one anchor, the anchor included.

    The anchor's vector is one row, so it is broadcast; each candidate's cosine is
    computed with built-in array functions and a distributed top-n picks the
    winners. No rows when the anchor is absent or its vector is all zero.
    """
    items = nonzero_items(item_factors).select(
        "product_int_id", F.col("features").cast("array<double>").alias("f")
    )
    found = items.where(F.col("product_int_id") == F.lit(int(anchor))).select("f").take(1)
    if not found:
        return items.sparkSession.createDataFrame(
            [], "rank int, product_int_id bigint, score double"
        )
    # One vector of bounded length reaches the driver and returns as a literal.
    anchor_vec = F.array(*[F.lit(float(x)) for x in found[0]["f"]])
    anchor_norm = float(np.linalg.norm(np.asarray(found[0]["f"], dtype="float64")))
    dot = F.aggregate(
        F.zip_with("f", anchor_vec, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v
    )
    norm = F.sqrt(F.aggregate(F.transform("f", lambda x: x * x), F.lit(0.0), lambda a, v: a + v))
    scored = items.select("product_int_id", (dot / (norm * F.lit(anchor_norm))).alias("score"))
    ordering = [F.round("score", SCORE_DECIMALS).desc(), F.col("product_int_id").asc()]
    top = scored.orderBy(*ordering).limit(int(n))
    # The window runs over at most n rows left by the distributed top-n.
    return top.select(
        F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank"),
        "product_int_id",
        "score",
    )
