"""Data-quality reports on small hand-made catalogs and clickstreams."""

from __future__ import annotations

from kindred.operators import quality

CATALOG_SCHEMA = (
    "seq bigint, sku string, product_url string, name string, category string, brand string, price double"
)


def test_catalog_key_issues_first_reason_wins(spark):
    lines = [
        (1, None, "/p/1", "a", None, None, None),  # null sku
        (2, "B", "/p/2", "b", None, None, None),  # B listed twice
        (3, "B", "/p/2", "b2", None, None, None),
        (4, "C", None, "c", None, None, None),  # null url
        (5, "D", "/p/5", "d", None, None, None),  # /p/5 carries D and E
        (6, "E", "/p/5", "e", None, None, None),
        (7, "F", "/p/7", "f", None, None, None),  # clean
        (8, "g", "/p/8", "g", None, None, None),  # a case variant is another key
        (9, "G", "/p/9", "G", None, None, None),
    ]
    catalog = spark.createDataFrame(lines, CATALOG_SCHEMA)
    got = {r.seq: r.reason for r in quality.catalog_key_issues(catalog).collect()}
    assert got == {1: "null_sku", 2: "duplicate_sku", 3: "duplicate_sku", 4: "null_url", 5: "shared_url", 6: "shared_url"}


def test_event_type_profile_and_quarantine(spark):
    catalog = spark.createDataFrame(
        [(1, "A", "/p/a", "Anvil", None, None, None), (2, None, "/p/x", "No sku", None, None, None)],
        CATALOG_SCHEMA,
    )
    journey = spark.createDataFrame(
        [
            (1, "u", "pageview", "/p/a", "202601010000"),
            (2, "u", "pageview", "/p/x", "202601010000"),  # URL of a line without a SKU
            (3, "u", "purchase", "A", None),  # no time
            (4, None, "purchase", "A", "202601010000"),  # no visitor
            (5, "u", "Purchase", "A", "202601010000"),  # misspelt type
            (6, "u", None, "A", "202601010000"),
            (7, "u", "addToCart", "a", "202601010000"),  # lower-case SKU
            (8, "u", "addToCart", None, "202601010000"),
        ],
        "seq bigint, clientId string, eventType string, eventData string, dateHourMinute string",
    )
    profile = {r.eventType: (r.events, r.tracked, r.matched) for r in quality.event_type_profile(journey, catalog).collect()}
    assert profile == {
        "pageview": (2, True, 2),
        "purchase": (2, True, 2),
        "Purchase": (1, False, 0),
        None: (1, False, 0),
        "addToCart": (2, True, 0),
    }
    reasons = {r.seq: r.reason for r in quality.journey_quarantine(journey, catalog).collect()}
    assert reasons == {2: "no_match", 3: "no_time", 4: "no_client", 5: "event_type", 6: "event_type", 7: "no_match", 8: "no_match"}
