"""From raw clickstream rows to rated (visitor, product) pairs.

Page views are matched to catalog lines by exact page path, purchases and cart
events by exact SKU. Every (event, catalog line) match counts, so a SKU listed on
two lines counts twice and repeated deliveries count each time. Null keys never
match.

The row-level steps (``match_by_url``, ``match_by_sku``, ``union_events``,
``count_events``, ``pivot_events``, ``fill_counts``) are kept for inspection and
tests. The training job uses ``interaction_counts``, which produces the same wide
counts with far less data movement: it first collapses repeated events per
(visitor, type, key) on the map side, then does one equi-join against the catalog
keys and one grouped sum instead of a join per event type, a count, a pivot and a
fill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.functions.rating import rating_expr
from kindred.schema import (
    PAGEVIEW,
    SKU_EVENT_TYPES,
    TRACKED_EVENT_TYPES,
)

MATCH_COLUMNS = (
    "seq",
    "clientId",
    "eventType",
    "eventData",
    "dateHourMinute",
    "catalog_seq",
    "sku",
    "product_url",
    "name",
)


def filter_events(journey: DataFrame) -> DataFrame:
    """Journey rows whose ``eventType`` is exactly one of the four tracked types."""
    return journey.where(F.col("eventType").isin(*TRACKED_EVENT_TYPES)).select(
        "seq", "clientId", "eventType", "eventData", "dateHourMinute"
    )


def _catalog_side(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        F.col("seq").alias("catalog_seq"), "sku", "product_url", "name"
    )


def match_by_url(journey: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each page view paired with every catalog line whose URL equals its path."""
    views = journey.where(F.col("eventType") == F.lit(PAGEVIEW)).select(
        "seq", "clientId", "eventType", "eventData", "dateHourMinute"
    )
    lines = _catalog_side(catalog)
    return views.join(lines, views["eventData"] == lines["product_url"], "inner").select(
        *MATCH_COLUMNS
    )


def match_by_sku(journey: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each purchase and cart event paired with every catalog line of its SKU."""
    events = journey.where(F.col("eventType").isin(*SKU_EVENT_TYPES)).select(
        "seq", "clientId", "eventType", "eventData", "dateHourMinute"
    )
    lines = _catalog_side(catalog)
    return events.join(lines, events["eventData"] == lines["sku"], "inner").select(
        *MATCH_COLUMNS
    )


def union_events(journey: DataFrame, catalog: DataFrame) -> DataFrame:
    """All matched events, duplicates kept: URL matches, then SKU matches."""
    return match_by_url(journey, catalog).unionByName(match_by_sku(journey, catalog))


def count_events(matched: DataFrame) -> DataFrame:
    """Timed events per (clientId, eventType, sku) of the matched rows.

    Rows with a null clientId or sku are dropped; ``count`` counts non-null
    ``dateHourMinute`` values, so a group whose rows all lack a time has count 0.
    """
    return (
        matched.where(F.col("clientId").isNotNull() & F.col("sku").isNotNull())
        .groupBy("clientId", "eventType", "sku")
        .agg(F.count("dateHourMinute").alias("count"))
    )


def pivot_events(counts: DataFrame) -> DataFrame:
    """One wide row per (clientId, sku) with a column per tracked type.

    A type the pair has no group for is null; all four columns always exist.
    """
    return (
        counts.groupBy("clientId", "sku")
        .agg(
            *[
                F.sum(F.when(F.col("eventType") == F.lit(t), F.col("count"))).cast("bigint").alias(t)
                for t in TRACKED_EVENT_TYPES
            ]
        )
    )


def fill_counts(wide: DataFrame) -> DataFrame:
    """Wide counts with missing event types as 0."""
    return wide.na.fill(0, subset=list(TRACKED_EVENT_TYPES))


def rate_interactions(counts: DataFrame, rules: str = "coded") -> DataFrame:
    """Add a 0..5 ``rating`` to wide filled counts (see ``kindred.functions.rating``)."""
    return counts.withColumn("rating", rating_expr(rules))


def matched_keys(journey: DataFrame, catalog: DataFrame, *measures: Column) -> DataFrame:
    """(clientId, eventType, sku, measures) per (event group, catalog line) match.

    Tracked rows with a client and a key are first reduced to one row per
    (clientId, eventType, eventData) with the aggregates ``measures`` -- a map-side
    partial aggregate, so a visitor repeating one action (or an automated client
    sending thousands of views) shrinks before any shuffle. Then one equi-join on
    (key kind, key) against the catalog's URL and SKU keys, each line with a SKU
    contributing one key of each kind, replaces a join per event type.
    """
    keyed = (
        journey.where(
            F.col("eventType").isin(*TRACKED_EVENT_TYPES)
            & F.col("clientId").isNotNull()
            & F.col("eventData").isNotNull()
        )
        .groupBy("clientId", "eventType", "eventData")
        .agg(*measures)
        .withColumn(
            "key_kind",
            F.when(F.col("eventType") == F.lit(PAGEVIEW), F.lit("url")).otherwise(F.lit("sku")),
        )
    )
    lines = catalog.where(F.col("sku").isNotNull()).select("sku", "product_url")
    catalog_keys = (
        lines.select(
            F.col("sku"),
            F.explode(
                F.array(
                    F.struct(F.lit("url").alias("key_kind"), F.col("product_url").alias("key")),
                    F.struct(F.lit("sku").alias("key_kind"), F.col("sku").alias("key")),
                )
            ).alias("k"),
        )
        .select("sku", F.col("k.key_kind").alias("catalog_key_kind"), F.col("k.key").alias("key"))
        .where(F.col("key").isNotNull())
    )
    joined = keyed.join(
        catalog_keys,
        (keyed["key_kind"] == catalog_keys["catalog_key_kind"])
        & (keyed["eventData"] == catalog_keys["key"]),
        "inner",
    )
    return joined.drop("key_kind", "catalog_key_kind", "key", "eventData")


def _timed_keys(journey: DataFrame, catalog: DataFrame) -> DataFrame:
    """Matched event groups with ``n``, the number of their timed rows."""
    return matched_keys(journey, catalog, F.count("dateHourMinute").alias("n"))


def matched_event_counts(journey: DataFrame, catalog: DataFrame) -> DataFrame:
    """Equal to ``count_events(union_events(journey, catalog))``, computed from
    pre-aggregated events (see ``matched_keys``)."""
    return (
        _timed_keys(journey, catalog)
        .groupBy("clientId", "eventType", "sku")
        .agg(F.sum("n").cast("bigint").alias("count"))
    )


def interaction_counts(journey: DataFrame, catalog: DataFrame) -> DataFrame:
    """Wide filled counts per (clientId, sku), equal to
    ``fill_counts(pivot_events(count_events(union_events(journey, catalog))))``
    but with one shuffle for the counts: a grouped sum of four conditional
    counts per (clientId, sku) over the pre-aggregated matches.
    """
    return wide_counts(_timed_keys(journey, catalog))


def wide_counts(matched: DataFrame) -> DataFrame:
    """One row per (clientId, sku) with a column per tracked event type, the sum of ``n``."""
    return (
        matched.groupBy("clientId", "sku")
        .agg(
            *[
                F.coalesce(F.sum(F.when(F.col("eventType") == F.lit(t), F.col("n"))), F.lit(0))
                .cast("bigint")
                .alias(t)
                for t in TRACKED_EVENT_TYPES
            ]
        )
    )


def rated_pairs(journey: DataFrame, catalog: DataFrame, rules: str = "coded") -> DataFrame:
    """``interaction_counts`` plus the rating under ``rules``."""
    return rate_interactions(interaction_counts(journey, catalog), rules)


def rating_distribution(journey: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pairs per (rules, rating) under both rule sets, from one pass over the counts."""
    counts = interaction_counts(journey, catalog)
    both = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("coded").alias("rules"), rating_expr("coded").alias("rating")),
                F.struct(
                    F.lit("documented").alias("rules"), rating_expr("documented").alias("rating")
                ),
            )
        ).alias("r")
    ).select("r.rules", "r.rating")
    return both.groupBy("rules", "rating").agg(F.count(F.lit(1)).alias("pairs"))


def rating_rule_differences(journey: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pairs whose coded and documented ratings differ."""
    counts = interaction_counts(journey, catalog)
    return (
        counts.select(
            "clientId",
            "sku",
            rating_expr("coded").alias("coded"),
            rating_expr("documented").alias("documented"),
        )
        .where(F.col("coded") != F.col("documented"))
    )
