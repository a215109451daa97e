"""Preparation jobs against their reference SQL on the sf0.01 tables and on the
small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from kindred.plans import preparation as prep
from kindred.plans import preparation_sql as sql
from tests.oracle import assert_same, duck

CASES = [
    (prep.read_catalog, sql.CATALOG_SQL),
    (prep.read_journey, sql.JOURNEY_SQL),
    (prep.filter_events, sql.TRACKED_EVENTS_SQL),
    (prep.match_by_url, sql.VIEWS_BY_URL_SQL),
    (prep.match_by_sku, sql.EVENTS_BY_SKU_SQL),
    (prep.union_events, sql.MATCHED_EVENTS_SQL),
    (prep.count_events, sql.EVENT_COUNTS_SQL),
    (prep.pivot_events, sql.WIDE_COUNTS_SQL),
    (prep.fill_counts, sql.FILLED_COUNTS_SQL),
    (prep.rate_interactions, sql.CODED_RATINGS_SQL),
    (prep.rate_interactions_documented, sql.DOCUMENTED_RATINGS_SQL),
    (prep.rating_distribution, sql.RATING_DISTRIBUTION_SQL),
    (prep.rating_rule_differences, sql.RATING_RULE_DIFFERENCES_SQL),
    (prep.distinct_clients, sql.LAST_APPEARANCE_SQL),
    (prep.client_ids, sql.CLIENT_IDS_SQL),
    (prep.catalog_ids, sql.CATALOG_IDS_SQL),
    (prep.attach_products, sql.RATED_PRODUCTS_SQL),
    (prep.attach_clients, sql.ACTIONS_SQL),
    (prep.interaction_matrix, sql.INTERACTION_CELLS_SQL),
    (prep.scale_confidence, sql.CONFIDENCE_CELLS_SQL),
    (prep.split_interactions, sql.TRAIN_TEST_SPLIT_SQL),
    (prep.inactive_products, sql.INACTIVE_LINES_SQL),
    (prep.write_catalog_with_ids, sql.CATALOG_WITH_IDS_SQL),
    (prep.prepare_interactions, sql.INTERACTION_CELLS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, statement, which, sf001, odd):
    tables = sf001 if which == "sf0.01" else odd
    assert_same(job(spark, tables), duck(tables), statement)
