"""Compare a set of query vectors with all vectors of a table, block by block."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Rows ``id``, ``vector`` (doubles), without vectors that are null or empty or
    hold a null, NaN or infinite component."""
    vector = F.col(vector_column).cast("array<double>")
    rows = table.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)


def deal(rows: DataFrame, block: str, count: int, repeat: str, times: int) -> DataFrame:
    """Deal rows into ``count`` blocks by a hash of their id and copy each row for
    every one of the ``times`` blocks of the other side. All block numbers are ints:
    keys of different types would be sent to different partitions."""
    own = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(block)
    return rows.select("*", own, F.explode(F.sequence(F.lit(0), F.lit(times - 1))).alias(repeat))


def block_count(rows: int, most: int) -> int:
    return max(1, math.ceil(rows / most))


def best_per_query(found: DataFrame, k: int, order: Column) -> DataFrame:
    """The ``k`` first rows of each ``query_id`` by ``order``, ties to the smaller
    ``id``, with their ``rank`` from 1."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)
