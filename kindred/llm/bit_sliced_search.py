"""Exact top-k by integer inner product, on a bit-sliced index.

A block of rows keeps, for each vector component, one bitmap per bit of its
quantised value. Inner products of a query with all rows of the block are then sums
of bitmaps: whole machine words of rows are added at once, slice by slice. The
quantisation error of a row is at most |query| * |error of the row|, so the sums
bound every score from both sides. The best k rows are selected from the most
significant slice downward, and the rows around the boundary, whose bounds leave
their place open, are settled with the original integers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.llm.blocks import best_per_query, block_count, deal

KEPT_BITS = 7
BLOCK_ROWS = 16_384
QUERY_ROWS = 2_048


def _bitmaps(values: np.ndarray, bits: int) -> np.ndarray:
    """Bit slices of unsigned values: (rows, components) to (components, bits, words)."""
    rows = -len(values) % 64
    planes = (values.T[:, None, :] >> np.arange(bits)[None, :, None] & 1).astype(np.uint8)
    packed = np.packbits(np.pad(planes, ((0, 0), (0, 0), (0, rows))), axis=2, bitorder="little")
    return packed.view(np.uint64)


def _add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sum of two stacks of bit-sliced numbers (numbers, bits, words), one bit wider."""
    out = np.empty((a.shape[0], a.shape[1] + 1, a.shape[2]), np.uint64)
    carry = np.zeros_like(a[:, 0])
    for bit in range(a.shape[1]):
        either = a[:, bit] ^ b[:, bit]
        out[:, bit] = either ^ carry
        carry = a[:, bit] & b[:, bit] | either & carry
    out[:, -1] = carry
    return out


def _widen(a: np.ndarray, bits: int) -> np.ndarray:
    return np.concatenate([a, np.zeros((a.shape[0], bits - a.shape[1], a.shape[2]), np.uint64)], axis=1)


def _total(numbers: np.ndarray) -> np.ndarray:
    """Sum of all numbers of a stack, by halves."""
    while len(numbers) > 1:
        half = len(numbers) // 2
        odd = numbers[2 * half :]
        numbers = _add(numbers[:half], numbers[half : 2 * half])
        if len(odd):
            numbers = np.concatenate([numbers, _widen(odd, numbers.shape[1])])
    return numbers


class BitSlicedIndex:
    """The rows of one block: ``ids`` and their integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        low = vectors.min(axis=0)
        spread = int((vectors.max(axis=0) - low).max())
        self.shift = max(0, spread.bit_length() - KEPT_BITS)
        quantised = (vectors - low) >> self.shift
        self.slices = _bitmaps(quantised, KEPT_BITS)
        lost = vectors - low - (quantised << self.shift) - ((1 << self.shift) - 1) / 2
        self.error = np.linalg.norm(lost, axis=1).max()

    def sums(self, query: np.ndarray) -> np.ndarray:
        """Bit slices of every row's quantised inner product, plus a constant:
        components with a negative weight add their complement."""
        weights, sliced = np.abs(query), np.where((query < 0)[:, None, None], ~self.slices, self.slices)
        total = np.zeros((1, 1, self.slices.shape[2]), np.uint64)
        for bit in reversed(range(int(weights.max()).bit_length())):
            total = np.concatenate([np.zeros_like(total[:, :1]), total], axis=1)
            part = sliced[(weights >> bit & 1) == 1]
            if len(part):
                part = _total(part)
                width = max(part.shape[1], total.shape[1])
                total = _add(_widen(total, width), _widen(part, width))
        return total[0]

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` rows with the highest inner product (ties to
        smaller ids), the query's own id left out."""
        other = self.ids != query_id
        if other.sum() <= k:
            rows = np.flatnonzero(other)
        else:
            slices = self.sums(query)
            slack = int(np.ceil(2 * np.linalg.norm(query.astype(float)) * self.error / (1 << self.shift))) + 1
            alive = np.packbits(np.pad(other, (0, -len(other) % 64)), bitorder="little").view(np.uint64)
            bound = max(0, _kth_largest(slices, alive, k) - slack)
            kept = np.unpackbits((_at_least(slices, bound) & alive).view(np.uint8), bitorder="little")
            rows = np.flatnonzero(kept)
        scores = self.vectors[rows] @ query
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[order]], scores[order]


def _kth_largest(slices: np.ndarray, alive: np.ndarray, k: int) -> int:
    """The k-th largest value, found from the most significant slice downward."""
    value = 0
    for bit in reversed(range(len(slices))):
        ones = alive & slices[bit]
        count = int(np.bitwise_count(ones).sum())
        if count >= k:
            alive, value = ones, value | 1 << bit
        else:
            alive, k = alive & ~slices[bit], k - count
    return value


def _at_least(slices: np.ndarray, bound: int) -> np.ndarray:
    """Bitmap of the rows whose value is ``bound`` or more."""
    above, equal = np.zeros_like(slices[0]), ~np.zeros_like(slices[0])
    for bit in reversed(range(max(len(slices), bound.bit_length()))):
        ones = slices[bit] if bit < len(slices) else np.zeros_like(above)
        if bound >> bit & 1:
            equal = equal & ones
        else:
            above, equal = above | equal & ones, equal & ~ones
    return above | equal


def top_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """For each query the ``k`` other rows with the largest inner product.

    ``vectors`` has ``id`` (unique) and ``vector`` (array of longs, no nulls);
    ``is_query`` marks the queries among them. Returns ``query_id``, ``rank`` (from
    1), ``id`` and ``score``; ties go to the smaller id, and a query gets all others
    if there are fewer than ``k``. Vectors of different lengths are not compared.
    Inner products must fit 64 bits. An empty table gives an empty result.
    """
    rows = vectors.select("id", "vector", F.size("vector").alias("width"))
    queries = vectors.where(is_query).select("id", "vector", F.size("vector").alias("width"))
    blocks, query_blocks = block_count(rows.count(), BLOCK_ROWS), block_count(queries.count(), QUERY_ROWS)
    rows = deal(rows, "block", blocks, "query_block", query_blocks)
    queries = deal(queries, "query_block", query_blocks, "block", blocks)

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        index = BitSlicedIndex(rows["id"].to_numpy(), np.stack(rows["vector"]))
        found = [(q, *index.best(q, v, k)) for q, v in zip(queries["id"], queries["vector"])]
        return pd.DataFrame(
            {
                "query_id": np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]),
                "id": np.concatenate([i for _, i, _ in found]),
                "score": np.concatenate([s for _, _, s in found]),
            }
        )

    key = ["width", "block", "query_block"]
    found = queries.groupBy(*key).cogroup(rows.groupBy(*key)).applyInPandas(search, "query_id long, id long, score long")
    return best_per_query(found, k, F.col("score").desc()).select("query_id", "rank", "id", "score")
