"""Related-products lists: names, the rank-keyed lookup document and bulk lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.functions.requests import request_sku


def latest_names(catalog: DataFrame) -> DataFrame:
    """``sku, name``: the name on the latest catalog line (largest ``seq``) of each
    non-null SKU, with its spacing and Unicode kept."""
    return (
        catalog.where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.max_by("name", "seq").alias("name"))
    )


def enrich_neighbours(related: DataFrame, item_factors: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the anchor's and neighbour's SKU (from the model's id table) and the
    neighbour's display name (latest catalog line of that SKU).

    ``product_int_id, sku, rank, related_product_int_id, related_sku,
    related_name, score``, one row per related row.
    """
    keys = item_factors.select("product_int_id", "sku")
    anchor_keys = keys.withColumnRenamed("sku", "anchor_sku")
    neighbour_keys = keys.select(
        F.col("product_int_id").alias("related_product_int_id"), F.col("sku").alias("related_sku")
    )
    names = latest_names(catalog).select(
        F.col("sku").alias("related_sku"), F.col("name").alias("related_name")
    )
    return (
        related.join(anchor_keys, "product_int_id", "left")
        .join(neighbour_keys, "related_product_int_id", "left")
        .join(names, "related_sku", "left")
        .select(
            "product_int_id",
            F.col("anchor_sku").alias("sku"),
            "rank",
            "related_product_int_id",
            "related_sku",
            "related_name",
            "score",
        )
    )


def nest_related(enriched: DataFrame) -> DataFrame:
    """``sku, related``: one row per non-null anchor SKU with a map from the rank as
    text (``'1'``..``'10'``) to ``{sku, name}``.

    When several anchors share a SKU (re-listings), the anchor with the largest
    product id supplies the list. Each anchor's entries (at most k) are
    collected first; a second aggregation keeps, per SKU, the list of the
    largest anchor id with ``max_by``, which holds one list per group at a time
    and runs partially before the shuffle.
    """
    entry = F.struct(
        F.col("rank").alias("r"),
        F.struct(F.col("related_sku").alias("sku"), F.col("related_name").alias("name")).alias("v"),
    )
    per_anchor = (
        enriched.where(F.col("sku").isNotNull())
        .groupBy("sku", "product_int_id")
        .agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    )
    chosen = per_anchor.groupBy("sku").agg(F.max_by("entries", "product_int_id").alias("entries"))
    return chosen.select(
        "sku",
        F.map_from_entries(
            F.transform(
                "entries", lambda e: F.struct(e["r"].cast("string").alias("key"), e["v"].alias("value"))
            )
        ).alias("related"),
    )


def explode_related(nested: DataFrame) -> DataFrame:
    """``sku, rank, related_sku, related_name`` from the nested lists."""
    return nested.select("sku", F.explode("related").alias("k", "v")).select(
        "sku",
        F.col("k").cast("int").alias("rank"),
        F.col("v.sku").alias("related_sku"),
        F.col("v.name").alias("related_name"),
    )


def unique_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """One row per ``request_id``, with its ``body`` and further ``columns``: repeated
    log rows of one request are copies."""
    return requests.groupBy("request_id").agg(*[F.any_value(c).alias(c) for c in ("body", *columns)])


def lookup_related(requests: DataFrame, nested: DataFrame) -> DataFrame:
    """Answer each distinct request with the related list of the SKU in its body.

    ``request_id, sku, found, related``: ``sku`` is the body's string member
    ``sku`` (null when the body is unusable); ``found`` is true when that SKU has
    a list. Unknown SKUs and bad bodies give ``found = false``, never an error.
    """
    asked = unique_requests(requests).select("request_id", request_sku(F.col("body")).alias("sku"))
    lists = nested.select(F.col("sku").alias("list_sku"), "related")
    # Requests without a usable SKU skip the join instead of crowding its
    # null-key partition.
    unusable = asked.where(F.col("sku").isNull()).select(
        "request_id", "sku", F.lit(False).alias("found"), F.lit(None).cast(lists.schema["related"].dataType).alias("related")
    )
    usable = asked.where(F.col("sku").isNotNull())
    answered = usable.join(lists, usable["sku"] == lists["list_sku"], "left").select(
        "request_id",
        "sku",
        F.col("list_sku").isNotNull().alias("found"),
        "related",
    )
    return answered.unionByName(unusable)


def run_live_at(requests: DataFrame, runs: list[tuple[str, dt.datetime]]) -> DataFrame:
    """Add to ``requests`` the ``run_id`` that was live at ``received_at``, null before
    the first run.

    ``runs`` (id and the moment of going live, no two at one moment) is in order of
    time. A calendar with a row for each run on each day it was live turns the search
    for the latest earlier run into an equi-join on the day: a request meets the few runs
    of its own day, however long the history is. Later days count as the last run's.
    """
    spark = requests.sparkSession
    ends = [moment for _, moment in runs[1:]] + [None]
    calendar = spark.createDataFrame([(r, m, e) for (r, m), e in zip(runs, ends)], "run_id string, live_from timestamp, live_until timestamp")

    def day(moment: Column) -> Column:
        return F.floor(F.unix_micros(moment) / 86_400_000_000)

    last_day = F.coalesce(day(F.col("live_until")), day(F.col("live_from")))
    calendar = calendar.withColumn("day", F.explode(F.sequence(day(F.col("live_from")), last_day)))
    last = F.lit(runs[-1][1]).cast("timestamp") if runs else F.lit(None).cast("timestamp")
    asked = requests.withColumn("day", F.least(day(F.col("received_at")), day(last)))
    live = (F.col("received_at") >= F.col("live_from")) & (F.col("live_until").isNull() | (F.col("received_at") < F.col("live_until")))
    joined = asked.join(F.broadcast(calendar.withColumnRenamed("day", "live_day")), (F.col("day") == F.col("live_day")) & live, "left")
    return joined.drop("day", "live_day", "live_from", "live_until")


def answer_from_live_runs(requests: DataFrame, runs: list[tuple[str, dt.datetime]], lists: DataFrame) -> DataFrame:
    """Answer each distinct request from the run that was live when it arrived.

    ``lists`` holds ``run_id, sku, related_skus``, one row per run and SKU. Returns
    ``request_id, sku, run_id, found, related_skus``. A SKU without a list in the live
    run is not found, whatever other runs hold.
    """
    asked = unique_requests(requests, "received_at").select("request_id", request_sku(F.col("body")).alias("sku"), "received_at")
    asked = run_live_at(asked, runs).select("request_id", "sku", "run_id")
    lists = lists.select(F.col("run_id").alias("list_run"), F.col("sku").alias("list_sku"), "related_skus")
    # Requests that no list can answer skip the join instead of crowding its null keys.
    usable = F.col("sku").isNotNull() & F.col("run_id").isNotNull()
    answered = asked.where(usable).join(lists, (F.col("sku") == F.col("list_sku")) & (F.col("run_id") == F.col("list_run")), "left")
    answered = answered.select("request_id", "sku", "run_id", F.col("list_sku").isNotNull().alias("found"), "related_skus")
    nothing = F.lit(None).cast(lists.schema["related_skus"].dataType).alias("related_skus")
    return answered.unionByName(asked.where(~usable).select("*", F.lit(False).alias("found"), nothing))


def skus_without_related(catalog: DataFrame, item_factors: DataFrame, nested: DataFrame) -> DataFrame:
    """``sku, reason, lines``: distinct non-null catalog SKUs that are not keys of
    the published lists. ``reason`` is ``not_in_model`` when no item row carries
    the SKU, else ``no_vector``. ``lines`` counts the SKU's catalog lines."""
    skus = catalog.where(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines")
    )
    missing = skus.join(nested.select("sku"), "sku", "left_anti")
    in_model = item_factors.where(F.col("sku").isNotNull()).select("sku").distinct().withColumn(
        "in_model", F.lit(True)
    )
    return missing.join(in_model, "sku", "left").select(
        "sku",
        F.when(F.col("in_model").isNull(), F.lit("not_in_model")).otherwise(F.lit("no_vector")).alias(
            "reason"
        ),
        "lines",
    )


def related_coverage_by_category(
    catalog: DataFrame, nested: DataFrame, requests: DataFrame
) -> DataFrame:
    """How far the published lists reach, per catalog category.

    Each non-null SKU is placed in the category of its latest catalog line (null
    is one category). Per category: ``skus``, ``skus_with_list`` (keys of the
    published lists), ``coverage`` (their share), ``requests`` (distinct logged
    requests asking for one of its SKUs) and ``requests_found`` (those answered
    with a list).
    """
    latest = (
        catalog.where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.max_by("category", "seq").alias("category"))
    )
    listed = nested.select("sku", F.lit(True).alias("has_list"))
    skus = latest.join(listed, "sku", "left")
    asked = (
        unique_requests(requests)
        .select(request_sku(F.col("body")).alias("sku"))
        .where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.count(F.lit(1)).alias("asked"))
    )
    per_sku = skus.join(asked, "sku", "left")
    return per_sku.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("skus"),
        F.count("has_list").cast("bigint").alias("skus_with_list"),
        (F.count("has_list") / F.count(F.lit(1))).cast("double").alias("coverage"),
        F.coalesce(F.sum("asked"), F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce(F.sum(F.when(F.col("has_list"), F.col("asked"))), F.lit(0)).cast("bigint").alias(
            "requests_found"
        ),
    )


def latest_lists(lists: DataFrame) -> DataFrame:
    """``run_id, sku, related_skus``: of several lists of one run and SKU, the one with
    the largest ``list_id``."""
    return lists.groupBy("run_id", "sku").agg(F.max_by("related_skus", "list_id").alias("related_skus"))


def published_list_changes(lists: DataFrame, old_run: str | None, new_run: str | None) -> DataFrame:
    """How each SKU's related products changed between two published runs.

    ``lists`` holds ``list_id, run_id, sku, related_skus``; of several lists of one run
    and SKU the one with the largest ``list_id`` counts. Products are compared as sets
    without nulls, and a missing list counts as empty. Returns ``sku, in_old, in_new,
    kept, added, removed`` for every SKU with a list in either run.
    """

    def of_run(run):
        return F.col("run_id").eqNullSafe(F.lit(run)) & F.col("run_id").isNotNull()

    def products(run):
        latest = F.max_by(F.when(of_run(run), F.coalesce("related_skus", F.array().cast("array<string>"))),
                          F.when(of_run(run), F.col("list_id")))
        return F.array_distinct(F.array_compact(F.coalesce(latest, F.array().cast("array<string>"))))

    def changes(a, b):
        return F.size(F.array_except(a, b)).cast("bigint")

    return (
        lists.where(of_run(old_run) | of_run(new_run))
        .groupBy("sku")
        .agg(
            F.max(of_run(old_run)).alias("in_old"),
            F.max(of_run(new_run)).alias("in_new"),
            products(old_run).alias("old"),
            products(new_run).alias("new"),
        )
        .select(
            "sku",
            "in_old",
            "in_new",
            F.size(F.array_intersect("old", "new")).cast("bigint").alias("kept"),
            changes("new", "old").alias("added"),
            changes("old", "new").alias("removed"),
        )
    )
