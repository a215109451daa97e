"""Scoring, serving and report jobs against their reference SQL."""

from __future__ import annotations

import pytest

from kindred.plans import reports, reports_sql, scoring, scoring_sql
from tests.oracle import assert_same, duck

CASES = [
    (reports.catalog_key_issues, reports_sql.CATALOG_KEY_ISSUES_SQL),
    (reports.event_type_profile, reports_sql.EVENT_TYPE_PROFILE_SQL),
    (reports.journey_quarantine, reports_sql.JOURNEY_QUARANTINE_SQL),
    (scoring.related_items, scoring_sql.RELATED_ITEMS_SQL),
    (scoring.similar_items, scoring_sql.SIMILAR_ITEMS_SQL),
    (scoring.enrich_neighbours, scoring_sql.ENRICHED_NEIGHBOURS_SQL),
    (scoring.nest_related, scoring_sql.NESTED_RELATED_SQL),
    (scoring.write_related_json, scoring_sql.NESTED_RELATED_SQL),
    (scoring.read_related_json, scoring_sql.RELATED_ENTRIES_SQL),
    (scoring.score_related_from_saved_model, scoring_sql.ENRICHED_NEIGHBOURS_SQL),
    (scoring.serve_related_lookup, scoring_sql.LOOKUP_ANSWERS_SQL),
    (scoring.lookup_related, scoring_sql.LOOKUP_ANSWERS_SQL),
    (scoring.skus_without_related, scoring_sql.SKUS_WITHOUT_RELATED_SQL),
    (scoring.related_coverage_by_category, scoring_sql.COVERAGE_BY_CATEGORY_SQL),
    (scoring.recommend_unseen, scoring_sql.UNSEEN_RECOMMENDATIONS_SQL),
    (scoring.ap_at_5_per_client, scoring_sql.AP_AT_5_SQL),
    (scoring.map_at_k, scoring_sql.MAP_AT_5_SQL),
    (scoring.save_model, scoring_sql.MODEL_ROWS_SQL),
    (scoring.load_model, scoring_sql.MODEL_ROWS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, statement, which, sf001, odd):
    tables = sf001 if which == "sf0.01" else odd
    assert_same(job(spark, tables), duck(tables), statement)


def test_approximate_lists_meet_their_error_bounds(spark, sf001):
    exact = {}
    for r in scoring.related_items(spark, sf001).collect():
        exact.setdefault(r.product_int_id, set()).add(r.related_product_int_id)
    approx = {}
    for r in scoring.approx_related_items(spark, sf001).collect():
        approx.setdefault(r.product_int_id, []).append(r)
    assert set(approx) == set(exact)
    recall = []
    for anchor, rows in approx.items():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert all(a.score >= b.score - 1e-12 for a, b in zip(rows, rows[1:]))
        recall.append(len({r.related_product_int_id for r in rows} & exact[anchor]) / len(exact[anchor]))
    assert sum(recall) / len(recall) >= 0.9

    exact_recs = {}
    for r in scoring.recommend_unseen(spark, sf001).collect():
        exact_recs.setdefault(r.client_int_id, set()).add(r.product_int_id)
    approx_recs = {}
    for r in scoring.approx_recommend_unseen(spark, sf001).collect():
        approx_recs.setdefault(r.client_int_id, set()).add(r.product_int_id)
    assert set(approx_recs) == set(exact_recs)
    recall = [len(approx_recs[c] & exact_recs[c]) / len(exact_recs[c]) for c in exact_recs]
    assert sum(recall) / len(recall) >= 0.9
