"""Reference SQL (DuckDB dialect) for the backtests and for published runs."""

from kindred.plans.preparation_sql import CODED_RATINGS_SQL, MATCHED_EVENTS_SQL, TRAIN_TEST_SPLIT_SQL

RECENCY_WEIGHTS_SQL = f"""
WITH timed AS (
    SELECT clientId, sku, eventType,
           CASE WHEN regexp_full_match(dateHourMinute, '[0-9]{{12}}') THEN try_strptime(dateHourMinute, '%Y%m%d%H%M')
                WHEN regexp_full_match(dateHourMinute, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}')
                THEN try_strptime(dateHourMinute, '%Y-%m-%d %H:%M') END AS t
    FROM ({MATCHED_EVENTS_SQL}) m WHERE clientId IS NOT NULL AND sku IS NOT NULL)
SELECT clientId, sku, count(*) FILTER (t < '2026-11-01') AS events,
       sum(0.5 ** (date_diff('minute', t, TIMESTAMP '2026-11-01') / 1440.0 / 30)) FILTER (t < '2026-11-01') AS weight,
       bool_or(eventType = 'purchase' AND t >= '2026-11-01') AS purchased_later
FROM timed WHERE t IS NOT NULL GROUP BY clientId, sku HAVING count(*) FILTER (t < '2026-11-01') > 0
"""

RECENCY_BACKTEST_SQL = f"""
WITH w AS MATERIALIZED (SELECT clientId, round(weight, 9) AS weight, events, purchased_later FROM ({RECENCY_WEIGHTS_SQL}) x),
pairs AS (
    SELECT a.clientId, a.weight - b.weight AS recency, a.events - b.events AS counts
    FROM w a JOIN w b ON a.clientId = b.clientId AND a.purchased_later AND NOT b.purchased_later)
SELECT 'recency' AS score, count(DISTINCT clientId) AS visitors, count(*) AS comparisons, avg((sign(recency) + 1) / 2.0) AS accuracy FROM pairs
UNION ALL
SELECT 'counts', count(DISTINCT clientId), count(*), avg((sign(counts) + 1) / 2.0) FROM pairs
"""

PUBLISHED_RUN_HITS_SQL = f"""
WITH liked AS MATERIALIZED (SELECT clientId, sku, train FROM ({TRAIN_TEST_SPLIT_SQL}) s WHERE rating > 0),
lists AS (SELECT run_id, sku, arg_max(related_skus, list_id) AS related FROM published_lists GROUP BY run_id, sku),
test AS (SELECT clientId, sku FROM liked WHERE NOT train AND clientId IN (SELECT clientId FROM liked WHERE train)),
entries AS (SELECT DISTINCT run_id, sku, unnest(related) AS found FROM lists),
hits AS (
    SELECT run_id, count(DISTINCT (t.clientId, t.sku)) AS hits
    FROM liked l JOIN entries e ON l.sku = e.sku JOIN test t ON t.clientId = l.clientId AND t.sku = e.found
    WHERE l.train GROUP BY run_id)
SELECT r.run_id, r.skus, (SELECT count(*) FROM test) AS pairs, coalesce(h.hits, 0) AS hits,
       coalesce(h.hits, 0) / nullif((SELECT count(*) FROM test), 0) AS hit_rate
FROM (SELECT run_id, count(*) AS skus FROM lists GROUP BY run_id) r LEFT JOIN hits h ON r.run_id = h.run_id
"""

ANSWERS_OF_LIVE_RUNS_SQL = """
WITH asked AS (
    SELECT request_id, any_value(received_at) AS received_at,
           any_value(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.sku') = 'VARCHAR'
                          THEN json_extract_string(body, '$.sku') END) AS sku
    FROM lookup_requests GROUP BY request_id),
runs AS (
    SELECT max(run_id) AS run_id, live_from
    FROM (SELECT run_id, min(published_at) AS live_from FROM published_lists GROUP BY run_id) r GROUP BY live_from),
lists AS (SELECT run_id, sku, arg_max(related_skus, list_id) AS related_skus FROM published_lists GROUP BY run_id, sku)
SELECT a.request_id, a.sku, r.run_id, l.sku IS NOT NULL AS found, l.related_skus
FROM asked a ASOF LEFT JOIN runs r ON a.received_at >= r.live_from
LEFT JOIN lists l ON l.run_id = r.run_id AND l.sku = a.sku
"""

CO_LIKED_PRODUCTS_SQL = f"""
WITH liked AS MATERIALIZED (SELECT clientId, sku FROM ({CODED_RATINGS_SQL}) r WHERE rating > 0),
n AS (SELECT count(DISTINCT clientId)::DOUBLE AS n FROM liked),
sizes AS (SELECT sku, count(*) AS visitors FROM liked GROUP BY sku),
pairs AS (SELECT x.sku, y.sku AS related_sku, count(*) AS shared FROM liked x JOIN liked y ON x.clientId = y.clientId AND x.sku <> y.sku GROUP BY ALL),
cells AS (
    SELECT p.*, n, least(a.visitors, b.visitors) AS a, greatest(a.visitors, b.visitors) AS b
    FROM pairs p JOIN sizes a ON a.sku = p.sku JOIN sizes b ON b.sku = p.related_sku, n WHERE shared * n > a.visitors * b.visitors),
scored AS (
    SELECT sku, related_sku, shared, 2 * (shared * ln(shared * n / (a * b))
           + CASE WHEN a > shared THEN (a - shared) * ln((a - shared) * n / (a * (n - b))) ELSE 0 END
           + CASE WHEN b > shared THEN (b - shared) * ln((b - shared) * n / ((n - a) * b)) ELSE 0 END
           + CASE WHEN n - a - b + shared > 0 THEN (n - a - b + shared) * ln((n - a - b + shared) * n / ((n - a) * (n - b))) ELSE 0 END) AS score
    FROM cells)
SELECT sku, row_number() OVER (PARTITION BY sku ORDER BY round(score, 6) DESC, related_sku) AS rank, related_sku, shared, score
FROM scored QUALIFY rank <= 10
"""
