"""Data-quality report jobs over the catalog and clickstream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.operators import quality
from kindred.operators.publishing import published_list_changes
from kindred.sources.tables import Tables
from kindred.workspace import scratch_path


def catalog_key_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.catalog_key_issues(Tables(spark, tables_dir).catalog())


def event_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.event_type_profile(t.journey(), t.catalog())


def journey_quarantine(
    spark: SparkSession, tables_dir: str, side_table: str | None = None
) -> DataFrame:
    """Write every journey row that adds nothing to the ratings, all columns plus
    the reason, to a side table, and return ``seq, reason`` read back from it."""
    side_table = side_table or scratch_path(spark, "journey_quarantine")
    t = Tables(spark, tables_dir)
    quality.journey_quarantine(t.journey_with_arrival(), t.catalog()).write.mode("overwrite").parquet(
        side_table
    )
    return spark.read.parquet(side_table).select("seq", "reason")


def snapshot_diff(
    spark: SparkSession, tables_dir: str, old_run: str | None = None, new_run: str | None = None
) -> DataFrame:
    """Changes of each SKU's related products between two published runs, by default
    the two latest, to spot an unstable retrain before it ships."""
    lists = Tables(spark, tables_dir).published_lists()
    if old_run is None or new_run is None:
        runs = lists.where(F.col("run_id").isNotNull()).select("run_id").distinct()
        latest = [r.run_id for r in runs.orderBy(F.desc("run_id")).limit(2).collect()] + [None, None]
        new_run, old_run = new_run or latest[0], old_run or latest[1]
    return published_list_changes(lists, old_run, new_run)
