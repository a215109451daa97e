"""Per-visitor, per-product ratings maintained while clickstream rows arrive.

Each arriving tracked event is matched to the static catalog (page views by URL,
the rest by SKU) in a stream-static join, then one stateful aggregation keeps
the four counts per (clientId, sku). No watermark bounds the state: rows that
arrive days after their event minute still count, and nothing is dropped for
lateness. The state lives in the checkpoint, so a restart neither loses nor
double counts rows.

Output runs in update mode: each micro-batch emits only the pairs whose counts
changed, with their new totals, and appends them to a change log partitioned by
batch id. A replayed batch overwrites its own partition, so the log holds each
batch once. ``current_ratings`` reads the latest row per pair; the cost of a
micro-batch grows with the pairs it touches, not with the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kindred.functions.rating import rating_expr
from kindred.schema import PAGEVIEW, TRACKED_EVENT_TYPES


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """(key_kind, key, sku) of every catalog line with a SKU: one URL key and one
    SKU key per line."""
    lines = catalog.where(F.col("sku").isNotNull())
    urls = lines.where(F.col("product_url").isNotNull()).select(
        F.lit("url").alias("key_kind"), F.col("product_url").alias("key"), "sku"
    )
    skus = lines.select(F.lit("sku").alias("key_kind"), F.col("sku").alias("key"), "sku")
    return urls.unionByName(skus)


def rating_counts(stream: DataFrame, catalog: DataFrame) -> DataFrame:
    """Streaming (clientId, sku, four counts, rating)."""
    events = stream.where(
        F.col("eventType").isin(*TRACKED_EVENT_TYPES)
        & F.col("clientId").isNotNull()
        & F.col("eventData").isNotNull()
    ).withColumn(
        "key_kind", F.when(F.col("eventType") == F.lit(PAGEVIEW), F.lit("url")).otherwise(F.lit("sku"))
    )
    keys = catalog_keys(catalog)
    matched = events.join(
        keys,
        (events["key_kind"] == keys["key_kind"]) & (events["eventData"] == keys["key"]),
        "inner",
    )
    counts = matched.groupBy("clientId", "sku").agg(
        *[
            F.count(F.when(F.col("eventType") == F.lit(t), F.col("dateHourMinute"))).cast("bigint").alias(t)
            for t in TRACKED_EVENT_TYPES
        ]
    )
    return counts.withColumn("rating", rating_expr("coded"))


def maintain_ratings(
    stream: DataFrame,
    catalog: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the rating query; each micro-batch appends the changed pairs to the
    change log at ``table_path``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(table_path)
        )

    writer = (
        rating_counts(stream, catalog)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_ratings(spark, table_path: str) -> DataFrame:
    """The latest counts and rating of every pair in the change log."""
    log = spark.read.parquet(table_path)
    latest = log.groupBy("clientId", "sku").agg(
        F.max_by(
            F.struct(*[F.col(c) for c in (*TRACKED_EVENT_TYPES, "rating")]), F.col("batch_id")
        ).alias("r")
    )
    return latest.select("clientId", "sku", *[F.col(f"r.{c}").alias(c) for c in (*TRACKED_EVENT_TYPES, "rating")])
