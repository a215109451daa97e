"""The actions table and the item-by-visitor cells that training reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.functions.split import DEFAULT_SEED, DEFAULT_TRAIN_PERCENT, train_flag
from kindred.schema import TRACKED_EVENT_TYPES

PAIR_COLUMNS = ("clientId", "sku", *TRACKED_EVENT_TYPES, "rating")
CATALOG_ATTRIBUTES = ("seq", "product_url", "name", "category", "brand", "price", "product_int_id")


def attach_products(rated: DataFrame, catalog_with_ids: DataFrame) -> DataFrame:
    """Each rated pair with every catalog line of its SKU: attributes and product id.

    A SKU listed on d lines yields d rows with the same counts and rating.
    """
    lines = catalog_with_ids.where(F.col("sku").isNotNull()).select("sku", *CATALOG_ATTRIBUTES)
    return rated.select(*PAIR_COLUMNS).join(lines, "sku", "inner").select(
        *PAIR_COLUMNS, *CATALOG_ATTRIBUTES
    )


def attach_clients(actions: DataFrame, client_id_table: DataFrame, how: str = "left") -> DataFrame:
    """Add ``client_int_id`` by exact ``clientId`` (a left join by default)."""
    return actions.join(client_id_table.select("clientId", "client_int_id"), "clientId", how)


def interaction_matrix(actions: DataFrame) -> DataFrame:
    """(product_int_id, client_int_id, rating as double) cells, zero ratings kept.

    The id pair is unique in the actions table, so no aggregation is needed.
    """
    return actions.select(
        F.col("product_int_id").cast("int").alias("product_int_id"),
        F.col("client_int_id").cast("int").alias("client_int_id"),
        F.col("rating").cast("double").alias("rating"),
    )


def scale_confidence(cells: DataFrame, alpha: float = 40.0) -> DataFrame:
    """Add ``confidence = rating * alpha`` (double)."""
    if not alpha > 0:
        raise ValueError("alpha must be positive")
    return cells.withColumn("confidence", (F.col("rating") * F.lit(float(alpha))).cast("double"))


def split_interactions(
    rated: DataFrame, seed: str = DEFAULT_SEED, train_percent: int = DEFAULT_TRAIN_PERCENT
) -> DataFrame:
    """``clientId, sku, rating, train``: every rated pair, zero ratings included,
    on the side given by the seeded md5 hash of (seed, clientId, sku)."""
    return rated.select(
        "clientId",
        "sku",
        "rating",
        train_flag(F.col("clientId"), F.col("sku"), seed, train_percent).alias("train"),
    )


def inactive_products(catalog_with_ids: DataFrame, actions: DataFrame) -> DataFrame:
    """Catalog lines with no action rated above 0: they get no item vector."""
    active = actions.where(F.col("rating") > 0).select("product_int_id").distinct()
    return catalog_with_ids.join(active, "product_int_id", "left_anti").select(
        "seq", "sku", "product_int_id"
    )
