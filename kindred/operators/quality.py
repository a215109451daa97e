"""Data-quality reports over the catalog and the clickstream.

They explain why rows or lines do not contribute to the ratings, without
changing what the training job computes. Keyed look-ups use grouped tables and
joins rather than windows, so a key shared by many rows (a null SKU, a popular
page) is pre-aggregated instead of gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.schema import PAGEVIEW, SKU_EVENT_TYPES, TRACKED_EVENT_TYPES


def catalog_key_issues(catalog: DataFrame) -> DataFrame:
    """``seq, sku, product_url, reason`` for lines whose keys distort matching.

    The first that applies: ``null_sku``; ``duplicate_sku`` (its SKU is on more
    than one line); ``null_url``; ``shared_url`` (its URL is on lines carrying at
    least two distinct non-null SKUs). Comparisons are exact.
    """
    sku_lines = (
        catalog.where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.count(F.lit(1)).alias("sku_lines"))
    )
    url_skus = (
        catalog.where(F.col("product_url").isNotNull() & F.col("sku").isNotNull())
        .groupBy("product_url")
        .agg(F.countDistinct("sku").alias("url_skus"))
    )
    flagged = (
        catalog.select("seq", "sku", "product_url")
        .join(sku_lines, "sku", "left")
        .join(url_skus, "product_url", "left")
    )
    reason = (
        F.when(F.col("sku").isNull(), F.lit("null_sku"))
        .when(F.col("sku_lines") > 1, F.lit("duplicate_sku"))
        .when(F.col("product_url").isNull(), F.lit("null_url"))
        .when(F.col("url_skus") >= 2, F.lit("shared_url"))
    )
    return (
        flagged.select("seq", "sku", "product_url", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def _matchable_keys(catalog: DataFrame) -> DataFrame:
    """Distinct (key_kind, key) of catalog lines with a non-null SKU."""
    lines = catalog.where(F.col("sku").isNotNull())
    urls = lines.where(F.col("product_url").isNotNull()).select(
        F.lit("url").alias("key_kind"), F.col("product_url").alias("key")
    )
    skus = lines.select(F.lit("sku").alias("key_kind"), F.col("sku").alias("key"))
    return urls.unionByName(skus).distinct().withColumn("matches", F.lit(True))


def _key_kind() -> F.Column:
    return (
        F.when(F.col("eventType") == F.lit(PAGEVIEW), F.lit("url"))
        .when(F.col("eventType").isin(*SKU_EVENT_TYPES), F.lit("sku"))
    )


def journey_quarantine(journey: DataFrame, catalog: DataFrame) -> DataFrame:
    """Journey rows that add nothing to any rating count, with the first reason:
    ``event_type`` (not one of the four tracked types), ``no_client``,
    ``no_match`` (no catalog line with a SKU matches it) or ``no_time``.

    Returns every journey column plus ``reason``. Only rows that could match
    (tracked type, a visitor and a key) go through the join with the catalog
    keys; the rest get their reason directly, so rows without a key never pile
    up in the join's null-key partition.
    """
    tracked = F.coalesce(F.col("eventType").isin(*TRACKED_EVENT_TYPES), F.lit(False))
    candidate = tracked & F.col("clientId").isNotNull() & F.col("eventData").isNotNull()
    direct = journey.where(~candidate).withColumn(
        "reason",
        F.when(~tracked, F.lit("event_type"))
        .when(F.col("clientId").isNull(), F.lit("no_client"))
        .otherwise(F.lit("no_match")),
    )
    keys = _matchable_keys(catalog)
    rows = journey.where(candidate).withColumn("key_kind", _key_kind())
    joined = rows.join(
        keys,
        (rows["key_kind"] == keys["key_kind"]) & (rows["eventData"] == keys["key"]),
        "left",
    ).drop(keys["key_kind"]).drop("key")
    matched = joined.withColumn(
        "reason",
        F.when(F.col("matches").isNull(), F.lit("no_match")).when(
            F.col("dateHourMinute").isNull(), F.lit("no_time")
        ),
    ).drop("key_kind", "matches")
    return direct.unionByName(matched).where(F.col("reason").isNotNull())


def event_type_profile(journey: DataFrame, catalog: DataFrame) -> DataFrame:
    """``eventType, events, tracked, matched`` per raw event type (null is one).

    ``matched`` counts rows matching at least one catalog line (page views by URL,
    the others by SKU); untracked types have 0. Rows are first reduced to one per
    (eventType, eventData) so the join sees each key once.
    """
    # Page views match any line with their URL, whether or not it has a SKU.
    urls = catalog.where(F.col("product_url").isNotNull()).select(
        F.lit("url").alias("key_kind"), F.col("product_url").alias("key")
    )
    skus = catalog.where(F.col("sku").isNotNull()).select(
        F.lit("sku").alias("key_kind"), F.col("sku").alias("key")
    )
    keys = urls.unionByName(skus).distinct().withColumn("matches", F.lit(True))
    per_key = journey.groupBy("eventType", "eventData").agg(F.count(F.lit(1)).alias("rows"))
    per_key = per_key.withColumn("key_kind", _key_kind())
    joined = per_key.join(
        keys,
        (per_key["key_kind"] == keys["key_kind"]) & (per_key["eventData"] == keys["key"]),
        "left",
    )
    return joined.groupBy("eventType").agg(
        F.sum("rows").cast("bigint").alias("events"),
        F.coalesce(F.sum(F.when(F.col("matches"), F.col("rows"))), F.lit(0)).cast("bigint").alias("matched"),
    ).select(
        "eventType",
        "events",
        F.coalesce(F.col("eventType").isin(*TRACKED_EVENT_TYPES), F.lit(False)).alias("tracked"),
        "matched",
    )
