"""Dense 0-based integer ids for catalog lines and visitors.

ALS needs 32-bit ids, and the published model maps them back to SKUs and visitor
keys, so ids are gap-free positions in a stable order: catalog lines by file
order (``seq``), visitors by their last appearance in the journey.

Numbering never runs through a single task. Rows are cut into ordered buckets at
approximate quantiles of the order column (the boundaries become literals, so
recomputation after a lost executor yields the same buckets), each bucket is
numbered by a window partitioned by bucket, and each bucket's offset is the
running total of the bucket sizes -- a table with one row per bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kindred.workspace import materialize

DEFAULT_ROWS_PER_BUCKET = 250_000


def dense_ids(
    df: DataFrame,
    order_col: str,
    id_col: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``id_col``: the number of rows with a smaller ``order_col``.

    ``order_col`` must be a unique, non-null whole number. Rows are cut into ordered
    buckets, whose number grows with the table, and numbered within each. ``df`` is
    read several times, so it should be a stored table. The result does not depend
    on how it is partitioned.
    """
    n = df.count()
    buckets = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(n / rows_per_bucket))
    cuts = F.percentile_approx(order_col, [i / buckets for i in range(1, buckets)] or [0.5], max(20_000, 10 * buckets))
    bounds = sorted(set(df.agg(cuts).first()[0] or []))
    bucketed = df.withColumn("_bucket", _bounds_below(bounds, F.col(order_col)))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # One row per bucket: a window over it is tiny.
    offsets = sizes.select(
        "_bucket",
        (
            F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    ).na.fill(0, subset=["_offset"])
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col)) - 1
    numbered = bucketed.withColumn("_local", local)
    return (
        numbered.join(F.broadcast(offsets), "_bucket")
        .withColumn(id_col, (F.col("_local") + F.col("_offset")).cast("int"))
        .drop("_bucket", "_local", "_offset")
    )


def _bounds_below(bounds: list[int], value: Column) -> Column:
    """How many of the sorted ``bounds`` are below ``value``: first how many whole
    stretches of them, then how many of the next one, so that a row is compared with
    about twice the square root of their number."""
    step = max(1, math.isqrt(len(bounds)))
    stretches = [bounds[i : i + step] for i in range(0, len(bounds), step)] + [[]]

    def below(values: Column) -> Column:
        return F.size(F.filter(values.cast("array<bigint>"), lambda b: b < value))

    whole = below(F.array(*[F.lit(s[-1]) for s in stretches if s]))
    return whole * step + below(F.element_at(F.array(*[F.array(*map(F.lit, s)).cast("array<bigint>") for s in stretches]), whole + 1))


def distinct_clients(journey: DataFrame) -> DataFrame:
    """One row per distinct ``clientId`` of the whole journey (null is one value)
    with ``last_seq``, the largest ``seq`` among its rows."""
    return journey.groupBy("clientId").agg(F.max("seq").alias("last_seq"))


def client_ids(journey: DataFrame) -> DataFrame:
    """``clientId, client_int_id``: ids in order of last appearance; the visitor
    seen last gets n-1; the null visitor gets an id too."""
    return dense_ids(materialize(distinct_clients(journey)), "last_seq", "client_int_id").select(
        "clientId", "client_int_id"
    )


def catalog_ids(catalog: DataFrame) -> DataFrame:
    """Every catalog line (no de-duplication) with ``product_int_id`` in file order."""
    return dense_ids(catalog, "seq", "product_int_id")
