"""Batch scoring and serving jobs that work from a saved model.

They read ``item_factors.parquet`` (and ``client_factors.parquet``) of a previous
run together with the current catalog, clickstream and request log. Each public
function takes ``(spark, tables_dir)``; outputs that must be stored go under the
session's shared checkpoint folder unless a path is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.operators import actions as act
from kindred.operators import evaluation as ev
from kindred.operators import ids, new_products
from kindred.operators import interactions as inter
from kindred.operators import publishing as pub
from kindred.operators import similarity as sim
from kindred.operators import approximate
from kindred.plans.publication import answer_from_current_document, publish_document
from kindred.sources import catalog_store, model_store, related_json, snapshots
from kindred.sources.tables import Tables
from kindred.workspace import materialize, scratch_path

RELATED_K = 10
RECOMMEND_K = 5


def related_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product's ten most similar other products by cosine of saved factors."""
    return sim.related_items(Tables(spark, tables_dir).item_factors(), RELATED_K)


def default_anchor(item_factors: DataFrame) -> int | None:
    """The smallest product id with a non-zero vector."""
    row = sim.nonzero_items(item_factors).agg(F.min("product_int_id").alias("a")).first()
    return None if row is None else row["a"]


def similar_items(
    spark: SparkSession, tables_dir: str, anchor: int | None = None, n: int = 11
) -> DataFrame:
    """The n products most similar to one anchor, the anchor included."""
    items = Tables(spark, tables_dir).item_factors()
    if anchor is None:
        anchor = default_anchor(items)
    if anchor is None:
        return spark.createDataFrame([], "rank int, product_int_id bigint, score double")
    return sim.similar_items(items, anchor, n)


def approx_related_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate ten nearest products per product (clustered search)."""
    return approximate.approx_related_items(Tables(spark, tables_dir).item_factors(), RELATED_K)


def _enriched(t: Tables) -> DataFrame:
    items = t.item_factors()
    return pub.enrich_neighbours(sim.related_items(items, RELATED_K), items, t.catalog())


def enrich_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _enriched(Tables(spark, tables_dir))


def nest_related(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pub.nest_related(_enriched(Tables(spark, tables_dir)))


def write_related_json(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Publish the nested lists as JSON and return what reading them back gives."""
    out_path = out_path or scratch_path(spark, "related_json")
    related_json.write_related_json(pub.nest_related(_enriched(Tables(spark, tables_dir))), out_path)
    return related_json.read_related_nested(spark, out_path)


def read_related_json(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """One row per (SKU, rank) of the published document (published first when
    no path is given)."""
    if path is None:
        path = scratch_path(spark, "related_json")
        related_json.write_related_json(pub.nest_related(_enriched(Tables(spark, tables_dir))), path)
    return related_json.read_related_json(spark, path)


def score_related_from_saved_model(
    spark: SparkSession, tables_dir: str, document_path: str | None = None
) -> DataFrame:
    """Saved item factors -> every product's ten related products; publishes the
    nested lookup document (anchors with a null SKU left out) and returns the
    enriched rows. Without a path the document becomes the current one of the shop's
    lasting place."""
    enriched = materialize(_enriched(Tables(spark, tables_dir)), scratch_path(spark, "related_rows"))
    if document_path is None:
        publish_document(spark, tables_dir, pub.nest_related(enriched), "saved_model")
    else:
        related_json.write_related_json(pub.nest_related(enriched), document_path)
    return enriched


def serve_related_lookup(
    spark: SparkSession, tables_dir: str, document_path: str | None = None, answers_path: str | None = None
) -> DataFrame:
    """Answer the request log in bulk from the currently published document.

    The document is read when the job runs, so a new publication is picked up by
    the next job. When no document path is given, the saved model's document is made
    the current one first (``publication.answer_from_current_document`` answers from
    what is there). Answers are written as a table keyed by ``request_id``.
    """
    answers_path = answers_path or scratch_path(spark, "lookup_answers")
    if document_path is None:
        score_related_from_saved_model(spark, tables_dir)
        answers = answer_from_current_document(spark, tables_dir)
    else:
        nested = related_json.read_related_nested(spark, document_path)
        answers = pub.lookup_related(Tables(spark, tables_dir).requests(), nested)
    answers.write.mode("overwrite").parquet(answers_path)
    return spark.read.parquet(answers_path)


def lookup_related(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pub.lookup_related(t.requests(), pub.nest_related(_enriched(t)))


def skus_without_related(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog SKUs that get no list from the published document, with the reason."""
    t = Tables(spark, tables_dir)
    items = t.item_factors()
    nested = pub.nest_related(_enriched(t))
    return pub.skus_without_related(t.catalog(), items, nested)


def related_for_new_products(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Ten related products, found by catalog attributes, for every SKU that the saved
    model has no vector for, and for a tenth of the others as a test. How well the
    tested lists fit is written to ``report_path``."""
    t = Tables(spark, tables_dir)
    placed = new_products.place_products(t.catalog(), t.item_factors())
    related = materialize(new_products.related_for_new_products(placed, RELATED_K))
    materialize(new_products.fit_of_tested_lists(placed, related), report_path)
    return related


def _split(t: Tables, seed: str = "42") -> DataFrame:
    """The seeded split of the rated pairs, written once: the evaluation reads it
    for seen items, held-out items and the visitors to score."""
    split = act.split_interactions(inter.rated_pairs(t.journey(), t.catalog(), "coded"), seed)
    return materialize(split, scratch_path(t.spark, "split"))


def recommend_unseen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five unseen products per visitor of the saved model."""
    t = Tables(spark, tables_dir)
    clients, items = t.client_factors(), t.item_factors()
    seen = ev.pairs_to_ids(_split(t).where(F.col("train")), clients, items)
    return ev.recommend_unseen(clients, items, seen, RECOMMEND_K)


def approx_recommend_unseen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate top five unseen products per visitor (clustered search)."""
    t = Tables(spark, tables_dir)
    clients, items = t.client_factors(), t.item_factors()
    seen = ev.pairs_to_ids(_split(t).where(F.col("train")), clients, items)
    return approximate.approx_recommend_unseen(clients, items, seen, RECOMMEND_K)


def ap_at_5_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AP@5 of every visitor with a held-out positive, for the saved model."""
    t = Tables(spark, tables_dir)
    _, ap, _ = ev.evaluate_factors(t.client_factors(), t.item_factors(), _split(t), RECOMMEND_K)
    return ap


def map_at_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAP@5 of the saved model on the held-out pairs."""
    return ev.map_at_k(ap_at_5_per_client(spark, tables_dir))


def _models_dir(spark: SparkSession, models_dir: str | None) -> str:
    return models_dir or scratch_path(spark, "models")


def save_model(
    spark: SparkSession, tables_dir: str, models_dir: str | None = None, name: str = "related_products"
) -> DataFrame:
    """Store the saved factors as a model and return what loading it gives."""
    models_dir = _models_dir(spark, models_dir)
    t = Tables(spark, tables_dir)
    model_store.save_model(t.item_factors(), t.client_factors(), models_dir, name)
    return model_store.load_model(spark, models_dir, name)


def load_model(
    spark: SparkSession, tables_dir: str, models_dir: str | None = None, name: str = "related_products"
) -> DataFrame:
    """Load a stored model (stored from the tables first when no folder is given)."""
    if models_dir is None:
        models_dir = _models_dir(spark, None)
        t = Tables(spark, tables_dir)
        model_store.save_model(t.item_factors(), t.client_factors(), models_dir, name)
    return model_store.load_model(spark, models_dir, name)


def publish_run_snapshot(
    spark: SparkSession,
    tables_dir: str,
    run_date: dt.date | None = None,
    snapshots_dir: str | None = None,
) -> DataFrame:
    """Store the catalog with ids and the related rows under the run's id.

    Returns ``run_id, artifact, row_count`` read back from the stored partitions.
    """
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()
    snapshots_dir = snapshots_dir or scratch_path(spark, "snapshots")
    run_id = snapshots.run_id_for(run_date)
    t = Tables(spark, tables_dir)
    catalog_with_ids = ids.catalog_ids(t.catalog()).select(*catalog_store.COLUMNS)
    snapshots.write_artifact(catalog_with_ids, snapshots_dir, "catalog", run_id, run_date)
    snapshots.write_artifact(_enriched(t), snapshots_dir, "related_items", run_id, run_date)
    snapshots.record_run(spark, snapshots_dir, run_id, run_date)
    counts = [
        snapshots.read_artifact(spark, snapshots_dir, artifact, run_id)
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(run_id).alias("run_id"), F.lit(artifact).alias("artifact"), "row_count")
        for artifact in ("catalog", "related_items")
    ]
    return counts[0].unionByName(counts[1])


def related_coverage_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog category: SKUs with a published list and logged requests answered."""
    t = Tables(spark, tables_dir)
    nested = pub.nest_related(_enriched(t))
    return pub.related_coverage_by_category(t.catalog(), nested, t.requests())
