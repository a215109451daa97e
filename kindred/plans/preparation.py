"""Jobs that read the catalog and clickstream and prepare the training input.

Each function takes ``(spark, tables_dir)``: a folder holding
``product_catalog.parquet`` and ``journey.parquet``. They return lazy DataFrames;
nothing is collected to the driver apart from row counts used to size the id
buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kindred.operators import actions as act
from kindred.operators import ids
from kindred.operators import interactions as inter
from kindred.sources import catalog_store
from kindred.sources.tables import Tables
from kindred.workspace import materialize, scratch_path


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).catalog()


def read_journey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).journey()


def filter_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inter.filter_events(Tables(spark, tables_dir).journey())


def match_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return inter.match_by_url(t.journey(), t.catalog())


def match_by_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return inter.match_by_sku(t.journey(), t.catalog())


def union_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return inter.union_events(t.journey(), t.catalog())


def count_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return inter.matched_event_counts(t.journey(), t.catalog())


def pivot_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return inter.pivot_events(inter.matched_event_counts(t.journey(), t.catalog()))


def fill_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return inter.interaction_counts(t.journey(), t.catalog())


def rate_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return inter.rated_pairs(t.journey(), t.catalog(), "coded")


def rate_interactions_documented(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return inter.rated_pairs(t.journey(), t.catalog(), "documented")


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return inter.rating_distribution(t.journey(), t.catalog())


def rating_rule_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return inter.rating_rule_differences(t.journey(), t.catalog())


def distinct_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ids.distinct_clients(Tables(spark, tables_dir).journey())


def client_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ids.client_ids(Tables(spark, tables_dir).journey())


def catalog_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ids.catalog_ids(Tables(spark, tables_dir).catalog()).select(
        "seq", "sku", "product_url", "name", "product_int_id"
    )


def _actions(spark: SparkSession, tables_dir: str, with_clients: bool = True) -> DataFrame:
    t = Tables(spark, tables_dir)
    journey, catalog = t.journey(), t.catalog()
    rated = inter.rated_pairs(journey, catalog, "coded")
    actions = act.attach_products(rated, ids.catalog_ids(catalog))
    if with_clients:
        actions = act.attach_clients(actions, ids.client_ids(journey))
    return actions


def attach_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _actions(spark, tables_dir, with_clients=False)


def attach_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _actions(spark, tables_dir)


def interaction_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.interaction_matrix(_actions(spark, tables_dir))


def scale_confidence(spark: SparkSession, tables_dir: str, alpha: float = 40.0) -> DataFrame:
    return act.scale_confidence(act.interaction_matrix(_actions(spark, tables_dir)), alpha)


def split_interactions(spark: SparkSession, tables_dir: str, seed: str = "42") -> DataFrame:
    t = Tables(spark, tables_dir)
    return act.split_interactions(inter.rated_pairs(t.journey(), t.catalog(), "coded"), seed)


def inactive_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return act.inactive_products(ids.catalog_ids(t.catalog()), _actions(spark, tables_dir))


class PreparedRun:
    """The tables one training run works from, each materialised once.

    ``catalog`` (all columns + ``product_int_id``), ``clients``
    (``clientId, client_int_id``), ``rated`` (wide counts + rating per
    (clientId, sku)), ``actions`` (rated pairs with catalog attributes and both
    ids) and ``cells`` (the interaction matrix).
    """

    def __init__(self, catalog, clients, rated, actions, cells):
        self.catalog = catalog
        self.clients = clients
        self.rated = rated
        self.actions = actions
        self.cells = cells


def prepare_run(
    journey: DataFrame, catalog: DataFrame, rules: str = "coded", out_dir: str | None = None
) -> PreparedRun:
    """Rate, number and assemble, storing each table once so that every later
    step (search trials, refit, scoring) reads the same rows.

    The catalog with ids, the client id table, the rated pairs and the actions
    table are written as Parquet tables under ``out_dir`` (a fresh folder under
    the shared checkpoint folder when not given).
    """
    base = out_dir or scratch_path(journey.sparkSession, "prepared")
    catalog_with_ids = materialize(
        ids.catalog_ids(catalog).select(*catalog_store.COLUMNS), f"{base}/catalog_with_ids"
    )
    clients = materialize(ids.client_ids(journey), f"{base}/client_ids")
    rated = materialize(inter.rated_pairs(journey, catalog, rules), f"{base}/rated_pairs")
    actions = materialize(
        act.attach_clients(act.attach_products(rated, catalog_with_ids), clients), f"{base}/actions"
    )
    cells = act.interaction_matrix(actions)
    return PreparedRun(catalog_with_ids, clients, rated, actions, cells)


def prepare_interactions(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load catalog and clickstream, write the catalog with ids, the client ids
    and the actions table, and return the interaction cells."""
    t = Tables(spark, tables_dir)
    out_dir = out_dir or scratch_path(spark, "prepared")
    return prepare_run(t.journey(), t.catalog(), "coded", out_dir).cells


def write_catalog_with_ids(
    spark: SparkSession, tables_dir: str, out_path: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Store the catalog with its product ids and return what reading it back gives."""
    out_path = out_path or scratch_path(spark, "catalog_with_ids")
    catalog_with_ids = ids.catalog_ids(Tables(spark, tables_dir).catalog())
    catalog_store.write_catalog_with_ids(catalog_with_ids, out_path, fmt)
    return catalog_store.read_catalog_with_ids(spark, out_path, fmt)
