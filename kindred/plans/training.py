"""Training jobs: ALS fits, the random search, the refit and the daily run.

Each public function takes ``(spark, tables_dir)``; the folder holds
``product_catalog``, ``journey`` and ``search_trials``. Search results are logged
under the shared checkpoint folder (``search_log``) so that a stopped search, or
a later job on the same input, resumes without refitting finished trials.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.split import train_flag
from kindred.operators import actions as act
from kindred.operators import certainty
from kindred.operators import evaluation as ev
from kindred.operators import ids
from kindred.operators import monthly_backtest as monthly
from kindred.operators import publishing as pub
from kindred.operators import search
from kindred.operators import similarity as sim
from kindred.operators import training as tr
from kindred.plans.preparation import PreparedRun, prepare_run
from kindred.plans.publication import publish_document
from kindred.sources import model_store, snapshots
from kindred.sources.tables import Tables
from kindred.workspace import materialize, scratch_path, stable_path

SPLIT_SEED = "42"
FIT_SEED = 42


class SearchInputs:
    """A prepared run plus its shared split: everything a trial needs."""

    def __init__(self, run: PreparedRun, split: DataFrame, cells: DataFrame):
        self.run = run
        self.split = split
        self.cells = cells


def search_inputs(
    journey: DataFrame, catalog: DataFrame, rules: str = "coded", out_dir: str | None = None
) -> SearchInputs:
    run = prepare_run(journey, catalog, rules, out_dir)
    split = act.split_interactions(run.rated, SPLIT_SEED)
    cells = run.actions.select(
        F.col("product_int_id").cast("int").alias("product_int_id"),
        F.col("client_int_id").cast("int").alias("client_int_id"),
        F.col("rating").cast("double").alias("rating"),
        train_flag(F.col("clientId"), F.col("sku"), SPLIT_SEED).alias("train"),
    )
    return SearchInputs(run, split, cells)


def _search(spark: SparkSession, t: Tables, inputs: SearchInputs, log_dir: str | None) -> DataFrame:
    return search.random_search(
        t.trials(),
        inputs.cells,
        inputs.split,
        inputs.run.catalog,
        inputs.run.clients,
        seed=FIT_SEED,
        split_seed=SPLIT_SEED,
        log_dir=log_dir or stable_path(spark, "search_log"),
    )


def draw_search_trials(
    spark: SparkSession, tables_dir: str, n: int = 15, seed: int = 42, out_path: str | None = None
) -> DataFrame:
    """Draw ``n`` further settings for the random search and store them in
    ``out_path`` in the form of ``search_trials``, numbered after its largest trial."""
    last = Tables(spark, tables_dir).trials().agg(F.max("trial")).first()[0]
    return materialize(search.draw_trials(spark, n, seed, (last or 0) + 1), out_path)


def random_search(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """MAP@5 of every search_trials setting on one shared split."""
    t = Tables(spark, tables_dir)
    return _search(spark, t, search_inputs(t.journey(), t.catalog()), log_dir).drop("visitor_scores")


def trial_certainty(
    spark: SparkSession, tables_dir: str, resamples: int = 1000, seed: int = 42, log_dir: str | None = None
) -> DataFrame:
    """An interval for every setting's MAP@5, and how often it would win with other
    visitors, from resamples of the visitors that the random search scored."""
    t = Tables(spark, tables_dir)
    scored = _search(spark, t, search_inputs(t.journey(), t.catalog()), log_dir)
    scores = {r["trial"]: spark.read.parquet(r["visitor_scores"]) for r in scored.collect()}
    return certainty.trial_certainty(scored, scores, resamples, seed)


def best_trial(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """The winning setting of the random search."""
    return search.best_trial(random_search(spark, tables_dir, log_dir))


def fit_als(
    spark: SparkSession,
    tables_dir: str,
    factors: int = 100,
    iterations: int = 15,
    regularization: float = 0.01,
    alpha: float = 40.0,
    seed: int = FIT_SEED,
) -> DataFrame:
    """Item and visitor factors fitted on all positive cells of the catalog and
    clickstream (defaults: 100 factors, 15 sweeps, lambda 0.01, alpha 40)."""
    t = Tables(spark, tables_dir)
    run = prepare_run(t.journey(), t.catalog())
    return tr.fit_als(run.cells, factors, iterations, regularization, alpha, seed)


def refresh_model(
    spark: SparkSession,
    tables_dir: str,
    sweeps: int = 3,
    regularization: float = 0.01,
    alpha: float = 40.0,
    out_dir: str | None = None,
) -> DataFrame:
    """Bring the saved model up to date with the clickstream in a few sweeps that start
    from its own factors, matched by SKU and visitor key as ids change between runs.

    Stores under ``out_dir`` the model with its keys (``models``) and the loss after every
    sweep (``losses``: ``sweep, loss``). Returns ``side, id, features``.
    """
    t = Tables(spark, tables_dir)
    out_dir = out_dir or scratch_path(spark, "refreshed")
    run = prepare_run(t.journey(), t.catalog(), "coded", f"{out_dir}/prepared")
    # Lines of one SKU have equal vectors, so any of them will do.
    by_sku = t.item_factors().groupBy("sku").agg(F.min_by("features", "product_int_id").alias("features"))
    by_client = t.client_factors().groupBy("clientId").agg(F.min_by("features", "client_int_id").alias("features"))
    items = run.catalog.join(by_sku, "sku").select(F.col("product_int_id").alias("id"), "features")
    clients = run.clients.join(by_client, "clientId").select(F.col("client_int_id").alias("id"), "features")
    factors, losses = tr.refresh_factors(run.cells, items, clients, sweeps, regularization, alpha, FIT_SEED)
    model_store.save_model(*tr.model_tables(factors, run.catalog, run.clients), f"{out_dir}/models", "related_products")
    spark.createDataFrame(losses, "sweep int, loss double").coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/losses")
    return factors


def monthly_backtest(
    spark: SparkSession,
    tables_dir: str,
    factors: int = 100,
    iterations: int = 15,
    regularization: float = 0.01,
    alpha: float = 40.0,
) -> DataFrame:
    """How well a model of all earlier months foretells what visitors newly turn to in a
    month, beside plain best-sellers."""
    t = Tables(spark, tables_dir)
    journey = t.journey()
    catalog = materialize(ids.catalog_ids(t.catalog()))
    settings = tr.Settings(factors, iterations, regularization, alpha)
    return monthly.monthly_backtest(journey, catalog, materialize(ids.client_ids(journey)), settings, FIT_SEED)


def _winner(scored: DataFrame) -> dict:
    row = search.best_trial(scored).first()
    if row is None:
        raise RuntimeError("no trial produced a score")
    return row.asDict()


def _refit(inputs: SearchInputs, winner: dict) -> DataFrame:
    """Fit the winner on ``inputs.cells`` (positive cells), reusing a stored fit
    of the same cells, settings and seed when one exists."""
    settings = tr.Settings(
        int(winner["factors"]),
        int(winner["iterations"]),
        float(winner["regularization"]),
        float(winner["alpha"]),
    )
    spark = inputs.cells.sparkSession
    return tr.cached_fit(inputs.cells, settings, FIT_SEED, stable_path(spark, "fit_cache"))


def refit_best_model(
    spark: SparkSession,
    tables_dir: str,
    models_dir: str | None = None,
    snapshots_dir: str | None = None,
    run_date: dt.date | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Refit the winning setting on all positive cells, save the model with its
    id-to-key tables and record the winner and its MAP@5 with the run."""
    t = Tables(spark, tables_dir)
    inputs = search_inputs(t.journey(), t.catalog())
    winner = _winner(_search(spark, t, inputs, log_dir))
    factors = _refit(inputs, winner)
    models_dir = models_dir or scratch_path(spark, "models")
    items, visitors = tr.model_tables(factors, inputs.run.catalog, inputs.run.clients)
    model_store.save_model(items, visitors, models_dir, "related_products")
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()
    snapshots.record_run(
        spark,
        snapshots_dir or scratch_path(spark, "snapshots"),
        snapshots.run_id_for(run_date),
        run_date,
        winner,
        winner["map5"],
    )
    stored = model_store.load_model(spark, models_dir, "related_products")
    return stored.select(
        "side", F.col("id").cast("int").alias("id"), F.col("features").cast("array<double>").alias("features")
    )


def compare_rating_rules(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """MAP@5 of the winning setting trained on coded versus documented ratings."""
    t = Tables(spark, tables_dir)
    journey, catalog = t.journey(), t.catalog()
    coded = search_inputs(journey, catalog)
    winner = _winner(_search(spark, t, coded, log_dir))
    rows = []
    for rules in ("coded", "documented"):
        if rules == "coded":  # the search has scored exactly this fit
            inputs, map5 = coded, winner["map5"]
        else:
            inputs = search_inputs(journey, catalog, rules)
            train_cells = inputs.cells.where(F.col("train") & (F.col("rating") > 0))
            factors = _refit(SearchInputs(inputs.run, inputs.split, train_cells), winner)
            items, visitors = tr.model_tables(factors, inputs.run.catalog, inputs.run.clients)
            _, _, summary = ev.evaluate_factors(visitors, items, inputs.split)
            map5 = summary.first()["map5"]
        pairs = inputs.run.rated.count()
        test_clients = (
            inputs.split.where(~F.col("train") & (F.col("rating") > 0)).select("clientId").distinct().count()
        )
        rows.append((rules, pairs, test_clients, map5))
    return spark.createDataFrame(rows, "rules string, pairs bigint, test_clients bigint, map5 double")


def daily_training_run(
    spark: SparkSession,
    tables_dir: str,
    run_date: dt.date | None = None,
    out_dir: str | None = None,
    log_dir: str | None = None,
    place: str | None = None,
) -> DataFrame:
    """The scheduled end-to-end job.

    Reads catalog and clickstream with fixed schemas (failing on a missing
    column), writes the catalog with its ids, runs the random search on one
    shared split, refits the winner on all positive cells and saves the model,
    makes the related-items JSON document the current one of the shop's lasting place
    (``place``), which lookups read, and publishes the run (catalog,
    related items, winning settings, MAP@5, run date) as a snapshot under its run
    id. Returns the published related rows.
    """
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()
    run_id = snapshots.run_id_for(run_date)
    out_dir = out_dir or scratch_path(spark, "daily_run")
    t = Tables(spark, tables_dir)
    inputs = search_inputs(t.journey(), t.catalog(), "coded", f"{out_dir}/prepared")
    winner = _winner(_search(spark, t, inputs, log_dir))
    factors = _refit(inputs, winner).persist()
    items, visitors = tr.model_tables(factors, inputs.run.catalog, inputs.run.clients)
    model_store.save_model(items, visitors, f"{out_dir}/models", "related_products")
    model = model_store.load_model(spark, f"{out_dir}/models", "related_products")
    saved_items = model_store.item_factors_of(model)
    related = sim.related_items(saved_items, 10)
    enriched = pub.enrich_neighbours(related, saved_items, inputs.run.catalog)
    snapshot_dir = f"{out_dir}/snapshots"
    snapshots.write_artifact(enriched, snapshot_dir, "related_items", run_id, run_date)
    published = snapshots.read_artifact(spark, snapshot_dir, "related_items", run_id).drop(
        "run_id", "run_date"
    )
    publish_document(spark, tables_dir, pub.nest_related(published), run_id, place=place)
    snapshots.write_artifact(
        inputs.run.catalog.drop("run_id"), snapshot_dir, "catalog", run_id, run_date
    )
    snapshots.record_run(spark, snapshot_dir, run_id, run_date, winner, winner["map5"])
    factors.unpersist()
    return published.select(
        F.col("product_int_id").cast("int").alias("product_int_id"),
        "sku",
        "rank",
        F.col("related_product_int_id").cast("int").alias("related_product_int_id"),
        "related_sku",
        "related_name",
        "score",
    )
