"""Incremental maintenance jobs over the clickstream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kindred.operators import incremental
from kindred.sources.tables import Tables
from kindred.workspace import scratch_path


def upsert_daily_counts(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the journey's arrival days one by one into a running counts table
    (``clientId, eventType, sku, count``) and return the table after the last
    merge. With an existing ``table_dir``, only days not yet merged are added."""
    t = Tables(spark, tables_dir)
    table = incremental.CountsTable(spark, table_dir or scratch_path(spark, "daily_counts"))
    return incremental.upsert_daily_counts(t.journey_with_arrival(), t.catalog(), table)
