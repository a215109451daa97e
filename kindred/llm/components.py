"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.workspace import materialize


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Label every id of ``links`` (columns ``a``, ``b``) with the smallest id it
    can reach: rows ``id``, ``label``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. The table never
    has more rows than there are links, and a chain of n links takes about log n
    turns. Each turn is written to the shared checkpoint folder.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        edges = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = edges.groupBy("u").agg(F.min("v").alias("low"))
        handed = edges.join(low, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = materialize(handed.union(low.select("u", F.col("low").alias("v"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    own = edges.select("v").distinct().select(F.col("v").alias("id"), F.col("v").alias("label"))
    return edges.select(F.col("u").alias("id"), F.col("v").alias("label")).union(own)
