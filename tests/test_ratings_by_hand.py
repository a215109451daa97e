"""Hand-worked ratings, ids and actions on a five-product shop."""

from __future__ import annotations

from kindred.operators import actions as act
from kindred.operators import ids
from kindred.operators import interactions as inter

CATALOG = [
    (0, "A", "/p/a", "Anvil"),
    (1, "B", "/p/b", "Bolt"),
    (2, "C", "/p/c", "Clamp"),
    (3, "D", "/p/d", "Drill"),
    (4, "E", "/p/e", "Easel"),
]

# Row 9 has an untracked type, rows 13 and 14 match no product, row 15 has no
# time and row 16 no visitor.
JOURNEY = [
    (0, "u1", "pageview", "/p/a", "202401010900"),
    (1, "u2", "pageview", "/p/a", "202401010901"),
    (2, "u2", "pageview", "/p/a", "202401010901"),
    (3, "u1", "purchase", "B", "202401010903"),
    (4, "u3", "addToCart", "A", "202401010904"),
    (5, "u3", "purchase", "A", "202401010905"),
    (6, "u3", "removedFromCart", "B", "202401010906"),
    (7, "u2", "addToCart", "D", "202401010907"),
    (8, "u2", "removedFromCart", "D", "202401010908"),
    (9, "u4", "search", "A", "202401010909"),
    (10, "u3", "purchase", "D", "202401010910"),
    (11, "u3", "purchase", "D", "202401010911"),
    (12, "u3", "removedFromCart", "D", "202401010912"),
    (13, "u2", "pageview", "/home", "202401010913"),
    (14, "u2", "purchase", "/p/b", "202401010914"),
    (15, "u1", "pageview", "/p/d", None),
    (16, None, "pageview", "/p/a", "202401010916"),
]

# clientId, sku, V, A, R, P, coded, documented, product_int_id, client_int_id
EXPECTED = {
    ("u1", "A"): (1, 0, 0, 0, 1, 1, 0, 3),
    ("u1", "B"): (0, 0, 0, 1, 5, 5, 1, 3),
    ("u1", "D"): (0, 0, 0, 0, 0, 0, 3, 3),
    ("u2", "A"): (2, 0, 0, 0, 2, 2, 0, 2),
    ("u2", "D"): (0, 1, 1, 0, 4, 3, 3, 2),
    ("u3", "A"): (0, 1, 0, 1, 4, 5, 0, 1),
    ("u3", "B"): (0, 0, 1, 0, 0, 4, 1, 1),
    ("u3", "D"): (0, 0, 1, 2, 4, 5, 3, 1),
}


def _frames(spark, catalog=CATALOG, journey=JOURNEY):
    cat = spark.createDataFrame(
        [(s, k, u, n, None, None, None) for s, k, u, n in catalog],
        "seq bigint, sku string, product_url string, name string, category string, brand string, price double",
    )
    jr = spark.createDataFrame(
        journey, "seq bigint, clientId string, eventType string, eventData string, dateHourMinute string"
    )
    return jr, cat


def test_coded_and_documented_ratings(spark):
    journey, catalog = _frames(spark)
    coded = {(r.clientId, r.sku): r for r in inter.rated_pairs(journey, catalog, "coded").collect()}
    documented = {(r.clientId, r.sku): r.rating for r in inter.rated_pairs(journey, catalog, "documented").collect()}
    assert set(coded) == set(EXPECTED)
    for key, (v, a, r, p, c, d, _, _) in EXPECTED.items():
        row = coded[key]
        assert (row.pageview, row.addToCart, row.removedFromCart, row.purchase) == (v, a, r, p)
        assert row.rating == c, key
        assert documented[key] == d, key


def test_fused_counts_equal_the_row_level_chain(spark):
    journey, catalog = _frames(spark)
    chain = inter.fill_counts(inter.pivot_events(inter.count_events(inter.union_events(journey, catalog))))
    fused = inter.interaction_counts(journey, catalog)
    assert sorted(chain.collect()) == sorted(fused.select(*chain.columns).collect())


def test_ids_and_actions(spark):
    journey, catalog = _frames(spark)
    clients = {r.clientId: r.client_int_id for r in ids.client_ids(journey).collect()}
    assert clients == {"u4": 0, "u3": 1, "u2": 2, "u1": 3, None: 4}
    actions = act.attach_clients(
        act.attach_products(inter.rated_pairs(journey, catalog), ids.catalog_ids(catalog)),
        ids.client_ids(journey),
    )
    got = {(r.clientId, r.sku): (r.product_int_id, r.client_int_id) for r in actions.collect()}
    assert got == {k: (v[6], v[7]) for k, v in EXPECTED.items()}
    inactive = {r.sku for r in act.inactive_products(ids.catalog_ids(catalog), actions).collect()}
    assert inactive == {"C", "E"}


def test_relisted_sku_doubles_counts_and_ids(spark):
    journey, catalog = _frames(spark, catalog=CATALOG + [(5, "B", "/p/b2", "Bolt (relisted)")])
    rated = {(r.clientId, r.sku): r for r in inter.rated_pairs(journey, catalog).collect()}
    assert rated[("u1", "B")].purchase == 2
    actions = act.attach_products(inter.rated_pairs(journey, catalog), ids.catalog_ids(catalog))
    rows = [r for r in actions.collect() if r.clientId == "u1" and r.sku == "B"]
    assert sorted(r.product_int_id for r in rows) == [1, 5]


def test_missing_event_type_still_has_a_zero_column(spark):
    journey, catalog = _frames(spark, journey=[r for r in JOURNEY if r[2] != "removedFromCart"])
    wide = inter.fill_counts(inter.pivot_events(inter.count_events(inter.union_events(journey, catalog))))
    assert "removedFromCart" in wide.columns
    assert {r.removedFromCart for r in wide.collect()} == {0}
    fused = inter.interaction_counts(journey, catalog)
    assert {r.removedFromCart for r in fused.collect()} == {0}
