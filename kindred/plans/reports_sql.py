"""Reference SQL (DuckDB dialect) for the data-quality reports and the landed
clickstream, over the raw tables registered under their own names."""

from kindred.plans.preparation_sql import TRACKED

CATALOG_KEY_ISSUES_SQL = """
WITH sku_lines AS (
    SELECT sku, count(*) AS n FROM product_catalog WHERE sku IS NOT NULL GROUP BY sku),
url_skus AS (
    SELECT product_url, count(DISTINCT sku) AS k FROM product_catalog
    WHERE product_url IS NOT NULL AND sku IS NOT NULL GROUP BY product_url),
flagged AS (
    SELECT c.seq, c.sku, c.product_url,
           CASE WHEN c.sku IS NULL THEN 'null_sku'
                WHEN s.n > 1 THEN 'duplicate_sku'
                WHEN c.product_url IS NULL THEN 'null_url'
                WHEN u.k >= 2 THEN 'shared_url' END AS reason
    FROM product_catalog c
    LEFT JOIN sku_lines s ON c.sku = s.sku
    LEFT JOIN url_skus u ON c.product_url = u.product_url)
SELECT seq, sku, product_url, reason FROM flagged WHERE reason IS NOT NULL
"""

EVENT_TYPE_PROFILE_SQL = f"""
SELECT eventType,
       count(*)::BIGINT AS events,
       coalesce(eventType IN {TRACKED}, false) AS tracked,
       count(*) FILTER (WHERE
           (eventType = 'pageview' AND eventData IN
               (SELECT product_url FROM product_catalog WHERE product_url IS NOT NULL))
        OR (eventType IN ('purchase', 'addToCart', 'removedFromCart') AND eventData IN
               (SELECT sku FROM product_catalog WHERE sku IS NOT NULL)))::BIGINT AS matched
FROM journey
GROUP BY eventType
"""

JOURNEY_QUARANTINE_SQL = f"""
SELECT seq, reason FROM (
    SELECT seq,
           CASE WHEN NOT coalesce(eventType IN {TRACKED}, false) THEN 'event_type'
                WHEN clientId IS NULL THEN 'no_client'
                WHEN NOT coalesce(
                    (eventType = 'pageview' AND eventData IN
                        (SELECT product_url FROM product_catalog
                         WHERE sku IS NOT NULL AND product_url IS NOT NULL))
                 OR (eventType <> 'pageview' AND eventData IN
                        (SELECT sku FROM product_catalog WHERE sku IS NOT NULL)), false)
                    THEN 'no_match'
                WHEN dateHourMinute IS NULL THEN 'no_time' END AS reason
    FROM journey) q
WHERE reason IS NOT NULL
"""

LANDED_JOURNEY_SQL = """
SELECT seq, clientId, eventType, eventData, dateHourMinute, received_at FROM journey
"""

# Related products kept, added and removed between the two latest published runs.
SNAPSHOT_DIFF_SQL = """
WITH runs AS (
    SELECT run_id, row_number() OVER (ORDER BY run_id DESC) AS age
    FROM (SELECT DISTINCT run_id FROM published_lists WHERE run_id IS NOT NULL)
), latest AS (
    SELECT age, sku, related_skus
    FROM published_lists JOIN runs USING (run_id)
    WHERE age <= 2
    QUALIFY row_number() OVER (PARTITION BY run_id, sku ORDER BY list_id DESC) = 1
), products AS (
    SELECT DISTINCT age, sku, unnest(related_skus) AS product FROM latest
), sides AS (
    SELECT sku, product, bool_or(age = 2) AS was, bool_or(age = 1) AS now
    FROM products WHERE product IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT sku, count(*) FILTER (was AND now) AS kept, count(*) FILTER (NOT was) AS added,
           count(*) FILTER (NOT now) AS removed
    FROM sides GROUP BY sku
), skus AS (
    SELECT sku, bool_or(age = 2) AS in_old, bool_or(age = 1) AS in_new FROM latest GROUP BY sku
)
SELECT s.sku, in_old, in_new, coalesce(kept, 0) AS kept, coalesce(added, 0) AS added,
       coalesce(removed, 0) AS removed
FROM skus s LEFT JOIN changes c ON s.sku IS NOT DISTINCT FROM c.sku
"""
