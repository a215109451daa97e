"""Group vectors around centroids, by exact integer distances.

The distances from every vector to a few pivots are measured once. They fix where the
vector stands over the simplex of the pivots: its foot in the pivots' plane and its
height above it. Two such places bound the distance of their vectors from both sides,
as the heights point the same way at best and opposite ways at worst. Centroids that
the bounds rule out are passed over; the others are compared in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.workspace import materialize

PIVOTS = 12
LARGEST = 1 << 27
ROWS = 1024


def whole_components(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component. Values beyond ``LARGEST`` in size are
    taken as ``LARGEST``, so that squared distances fit 64 bits."""
    return F.transform(vector, lambda x: F.floor(F.least(F.greatest(x * scale, F.lit(float(-LARGEST))), F.lit(float(LARGEST)))).cast("long"))


def choose_pivots(vectors: np.ndarray, most: int = PIVOTS) -> np.ndarray:
    """Up to ``most`` of ``vectors``: the first, then always the one that stands
    highest above the plane of those chosen, while that height is no rounding error."""
    edges = (vectors - vectors[0]).astype(np.float64)
    height = (edges**2).sum(axis=1)
    chosen, least = [0], 1e-6 * height.max()
    while len(chosen) < most and height.max() > least:
        chosen.append(int(height.argmax()))
        upward = edges[chosen[-1]] / np.linalg.norm(edges[chosen[-1]])
        edges = edges - np.outer(edges @ upward, upward)
        height = (edges**2).sum(axis=1)
    return vectors[chosen]


class PivotSimplex:
    """Places over the simplex of some pivots, and the bounds that follow from them."""

    def __init__(self, pivots: np.ndarray):
        edges = (pivots[1:] - pivots[0]).astype(np.float64)
        self.pivots, self.lengths = pivots, (edges**2).sum(axis=1)
        self.base = np.linalg.cholesky(edges @ edges.T)

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of each vector's foot and, last, its height, from nothing but
        its distances to the pivots."""
        squared = np.stack([((vectors - p) ** 2).sum(axis=1) for p in self.pivots], axis=1).astype(np.float64)
        foot = np.linalg.solve(self.base, ((squared[:, :1] + self.lengths - squared[:, 1:]) / 2).T).T
        height = np.sqrt(np.maximum(squared[:, 0] - (foot**2).sum(axis=1), 0))
        return np.column_stack([foot, height])


def distance_bounds(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest squared distance between the vectors of places ``a``
    (rows) and ``b`` (columns), widened by more than rounding can amount to."""
    squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1)
    level, heights = a[:, :-1] @ b[:, :-1].T, np.outer(a[:, -1], b[:, -1])
    slack = 1e-6 * (squares + 1)
    return squares - 2 * (level + heights) - slack, squares - 2 * (level - heights) + slack


def nearest_centroids(vectors: np.ndarray, places: np.ndarray, centroids: np.ndarray, centroid_places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (ties: the first) and its squared distance."""
    nearest, distance = np.empty(len(vectors), np.int64), np.empty(len(vectors), np.int64)
    for at in range(0, len(vectors), ROWS):
        part = slice(at, at + ROWS)
        least, greatest = distance_bounds(places[part], centroid_places)
        row, centroid = np.nonzero(least <= greatest.min(axis=1)[:, None])
        exact = np.full(least.shape, np.iinfo(np.int64).max)
        exact[row, centroid] = ((vectors[part][row] - centroids[centroid]) ** 2).sum(axis=1)
        nearest[part], distance[part] = exact.argmin(axis=1), exact.min(axis=1)
    return nearest, distance


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _map_nearest(placed: DataFrame, simplex: PivotSimplex, centroids: np.ndarray, use: Callable, schema: str) -> DataFrame:
    """Apply ``use`` to an iterator of (ids, vectors, nearest centroids, distances)."""
    centroid_places = simplex.place(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for batch in batches:
                vectors = _matrix(batch.column("vector"), centroids.shape[1])
                places = _matrix(batch.column("place"), centroid_places.shape[1])
                yield batch.column("id"), vectors, *nearest_centroids(vectors, places, centroids, centroid_places)

        return use(found())

    return placed.mapInArrow(run, schema)


def _assigned(found: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    for ids, _, nearest, distance in found:
        yield pa.RecordBatch.from_arrays([ids, pa.array(nearest, pa.int32()), pa.array(distance)], names=["id", "cluster", "distance"])


def _move(placed: DataFrame, simplex: PivotSimplex, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's vectors averaged and rounded down; centroids without any stay."""

    def totals(found: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)  # last: number of vectors
        for _, vectors, nearest, _ in found:
            for cluster in np.unique(nearest):
                own = vectors[nearest == cluster]
                total[cluster] += np.append(own.sum(axis=0), len(own))
        cluster, component = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(component), pa.array(total[cluster, component])], names=["cluster", "component", "total"])

    sums = _map_nearest(placed, simplex, centroids, totals, "cluster long, component long, total long")
    total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for row in sums.groupBy("cluster", "component").agg(F.sum("total").alias("total")).collect():
        total[row["cluster"], row["component"]] = row["total"]
    count = total[:, -1:]
    return np.where(count > 0, total[:, :-1] // np.maximum(count, 1), centroids)


def cluster_vectors(vectors: DataFrame, centroids: np.ndarray, rounds: int = 5) -> tuple[DataFrame, np.ndarray]:
    """Group ``vectors`` (``id``; ``vector``, whole numbers up to ``LARGEST``, as many
    for each row as a centroid has) by their nearest centroid.

    ``rounds`` times every centroid moves to the mean of its vectors, each component
    rounded down. Returns the rows ``id``, ``cluster`` and ``distance`` (squared, to
    the final centroid) and the final centroids. Rows that repeat an id count each;
    ties go to the first centroid. No vectors or no centroids give no rows.

    What returns to the driver is one sum for each component of each centroid.
    """
    schema = "id long, cluster int, distance long"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], schema), centroids
    simplex = PivotSimplex(choose_pivots(centroids))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = simplex.place(_matrix(batch.column("vector"), centroids.shape[1]))
            column = pa.FixedSizeListArray.from_arrays(pa.array(places.ravel()), places.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=["id", "vector", "place"])

    placed = materialize(vectors.select("id", "vector").mapInArrow(place, "id long, vector array<long>, place array<double>"))
    for _ in range(rounds):
        centroids = _move(placed, simplex, centroids)
    return _map_nearest(placed, simplex, centroids, _assigned, schema), centroids
