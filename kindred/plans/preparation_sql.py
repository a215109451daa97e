"""Reference SQL (DuckDB dialect) for the preparation jobs.

Each constant states, over the raw tables registered as views under their own
names (``product_catalog``, ``journey``), what the job of the same topic in
``kindred.plans.preparation`` returns. The test suite runs both and compares.
The statements are written for clarity, not speed: they are straight joins and
groupings without the pre-aggregation the Spark jobs use.
"""

TRACKED = "('pageview', 'addToCart', 'removedFromCart', 'purchase')"

CATALOG_SQL = """
SELECT seq, sku, product_url, name, category, brand, price FROM product_catalog
"""

JOURNEY_SQL = """
SELECT seq, clientId, eventType, eventData, dateHourMinute FROM journey
"""

TRACKED_EVENTS_SQL = f"""
SELECT seq, clientId, eventType, eventData, dateHourMinute
FROM journey WHERE eventType IN {TRACKED}
"""

VIEWS_BY_URL_SQL = """
SELECT j.seq, j.clientId, j.eventType, j.eventData, j.dateHourMinute,
       c.seq AS catalog_seq, c.sku, c.product_url, c.name
FROM journey j JOIN product_catalog c ON j.eventData = c.product_url
WHERE j.eventType = 'pageview'
"""

EVENTS_BY_SKU_SQL = """
SELECT j.seq, j.clientId, j.eventType, j.eventData, j.dateHourMinute,
       c.seq AS catalog_seq, c.sku, c.product_url, c.name
FROM journey j JOIN product_catalog c ON j.eventData = c.sku
WHERE j.eventType IN ('purchase', 'addToCart', 'removedFromCart')
"""

MATCHED_EVENTS_SQL = f"{VIEWS_BY_URL_SQL} UNION ALL {EVENTS_BY_SKU_SQL}"

EVENT_COUNTS_SQL = f"""
SELECT clientId, eventType, sku, count(dateHourMinute)::BIGINT AS count
FROM ({MATCHED_EVENTS_SQL}) m
WHERE clientId IS NOT NULL AND sku IS NOT NULL
GROUP BY clientId, eventType, sku
"""

WIDE_COUNTS_SQL = f"""
SELECT clientId, sku,
       sum(count) FILTER (WHERE eventType = 'pageview')::BIGINT AS pageview,
       sum(count) FILTER (WHERE eventType = 'addToCart')::BIGINT AS addToCart,
       sum(count) FILTER (WHERE eventType = 'removedFromCart')::BIGINT AS removedFromCart,
       sum(count) FILTER (WHERE eventType = 'purchase')::BIGINT AS purchase
FROM ({EVENT_COUNTS_SQL}) c
GROUP BY clientId, sku
"""

FILLED_COUNTS_SQL = f"""
SELECT clientId, sku,
       coalesce(pageview, 0)::BIGINT AS pageview,
       coalesce(addToCart, 0)::BIGINT AS addToCart,
       coalesce(removedFromCart, 0)::BIGINT AS removedFromCart,
       coalesce(purchase, 0)::BIGINT AS purchase
FROM ({WIDE_COUNTS_SQL}) w
"""

CODED_RATING = """
CASE WHEN addToCart > 0 OR (removedFromCart > 0 AND purchase = 2) THEN 4
     WHEN purchase > 0 THEN 5
     WHEN removedFromCart > 0 THEN 0
     WHEN pageview > 1 THEN 2
     WHEN pageview = 1 THEN 1
     ELSE 0 END
"""

DOCUMENTED_RATING = """
CASE WHEN purchase > 0 THEN 5
     WHEN addToCart > 0 AND removedFromCart > 0 THEN 3
     WHEN addToCart > 0 OR removedFromCart > 0 THEN 4
     WHEN pageview > 1 THEN 2
     WHEN pageview = 1 THEN 1
     ELSE 0 END
"""

CODED_RATINGS_SQL = f"""
SELECT clientId, sku, pageview, addToCart, removedFromCart, purchase,
       ({CODED_RATING})::INTEGER AS rating
FROM ({FILLED_COUNTS_SQL}) f
"""

DOCUMENTED_RATINGS_SQL = f"""
SELECT clientId, sku, pageview, addToCart, removedFromCart, purchase,
       ({DOCUMENTED_RATING})::INTEGER AS rating
FROM ({FILLED_COUNTS_SQL}) f
"""

RATING_DISTRIBUTION_SQL = f"""
SELECT 'coded' AS rules, rating, count(*)::BIGINT AS pairs FROM ({CODED_RATINGS_SQL}) a GROUP BY rating
UNION ALL
SELECT 'documented' AS rules, rating, count(*)::BIGINT AS pairs FROM ({DOCUMENTED_RATINGS_SQL}) b GROUP BY rating
"""

RATING_RULE_DIFFERENCES_SQL = f"""
SELECT clientId, sku, ({CODED_RATING})::INTEGER AS coded, ({DOCUMENTED_RATING})::INTEGER AS documented
FROM ({FILLED_COUNTS_SQL}) f
WHERE ({CODED_RATING}) <> ({DOCUMENTED_RATING})
"""

LAST_APPEARANCE_SQL = """
SELECT clientId, max(seq)::BIGINT AS last_seq FROM journey GROUP BY clientId
"""

CLIENT_IDS_SQL = f"""
SELECT clientId, (row_number() OVER (ORDER BY last_seq) - 1)::INTEGER AS client_int_id
FROM ({LAST_APPEARANCE_SQL}) d
"""

CATALOG_WITH_IDS_SQL = """
SELECT seq, sku, product_url, name, category, brand, price,
       (row_number() OVER (ORDER BY seq) - 1)::INTEGER AS product_int_id
FROM product_catalog
"""

CATALOG_IDS_SQL = f"""
SELECT seq, sku, product_url, name, product_int_id FROM ({CATALOG_WITH_IDS_SQL}) c
"""

RATED_PRODUCTS_SQL = f"""
SELECT r.clientId, r.sku, r.pageview, r.addToCart, r.removedFromCart, r.purchase, r.rating,
       c.seq, c.product_url, c.name, c.category, c.brand, c.price, c.product_int_id
FROM ({CODED_RATINGS_SQL}) r JOIN ({CATALOG_WITH_IDS_SQL}) c ON r.sku = c.sku
"""

ACTIONS_SQL = f"""
SELECT a.*, k.client_int_id
FROM ({RATED_PRODUCTS_SQL}) a LEFT JOIN ({CLIENT_IDS_SQL}) k ON a.clientId = k.clientId
"""

INTERACTION_CELLS_SQL = f"""
SELECT product_int_id, client_int_id, rating::DOUBLE AS rating FROM ({ACTIONS_SQL}) a
"""

CONFIDENCE_CELLS_SQL = f"""
SELECT product_int_id, client_int_id, rating, rating * 40.0 AS confidence
FROM ({INTERACTION_CELLS_SQL}) m
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT clientId, sku, rating,
       (('0x' || substr(md5(concat_ws('|', '42', clientId, sku)), 1, 8))::BIGINT % 100) < 70 AS train
FROM ({CODED_RATINGS_SQL}) r
"""

INACTIVE_LINES_SQL = f"""
SELECT c.seq, c.sku, c.product_int_id
FROM ({CATALOG_WITH_IDS_SQL}) c
WHERE c.product_int_id NOT IN (
    SELECT product_int_id FROM ({ACTIONS_SQL}) a WHERE rating > 0)
"""
