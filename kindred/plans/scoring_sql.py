"""Reference SQL (DuckDB dialect) for the jobs that work from saved factors.

Scores are computed in double precision and ranked by the score rounded to 9
decimals, descending, then by id, as the Spark jobs do.
"""

from kindred.plans.preparation_sql import CATALOG_WITH_IDS_SQL, TRAIN_TEST_SPLIT_SQL

NONZERO_ITEMS_SQL = """
SELECT product_int_id, sku, features::DOUBLE[] AS f FROM item_factors
WHERE list_max(list_transform(features, lambda x: abs(x))) > 0
"""

RELATED_ITEMS_SQL = f"""
WITH items AS ({NONZERO_ITEMS_SQL}),
pairs AS (
    SELECT a.product_int_id, b.product_int_id AS related_product_int_id,
           list_cosine_similarity(a.f, b.f) AS score
    FROM items a JOIN items b ON a.product_int_id <> b.product_int_id),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_int_id
                                 ORDER BY round(score, 9) DESC, related_product_int_id) AS rank
    FROM pairs)
SELECT product_int_id, rank::INTEGER AS rank, related_product_int_id, score
FROM ranked WHERE rank <= 10
"""

SIMILAR_ITEMS_SQL = f"""
WITH items AS ({NONZERO_ITEMS_SQL}),
anchor AS (SELECT f AS af FROM items WHERE product_int_id = (SELECT min(product_int_id) FROM items)),
scored AS (SELECT product_int_id, list_cosine_similarity(f, af) AS score FROM items, anchor),
ranked AS (SELECT row_number() OVER (ORDER BY round(score, 9) DESC, product_int_id) AS rank,
                  product_int_id, score FROM scored)
SELECT rank::INTEGER AS rank, product_int_id, score FROM ranked WHERE rank <= 11
"""

LATEST_NAMES_SQL = """
SELECT sku, arg_max_null(name, seq) AS name FROM product_catalog WHERE sku IS NOT NULL GROUP BY sku
"""

ENRICHED_NEIGHBOURS_SQL = f"""
SELECT r.product_int_id, a.sku, r.rank, r.related_product_int_id,
       b.sku AS related_sku, n.name AS related_name, r.score
FROM ({RELATED_ITEMS_SQL}) r
LEFT JOIN item_factors a ON r.product_int_id = a.product_int_id
LEFT JOIN item_factors b ON r.related_product_int_id = b.product_int_id
LEFT JOIN ({LATEST_NAMES_SQL}) n ON b.sku = n.sku
"""

WINNING_ENTRIES_SQL = f"""
WITH e AS ({ENRICHED_NEIGHBOURS_SQL}),
w AS (SELECT sku, max(product_int_id) AS pid FROM e WHERE sku IS NOT NULL GROUP BY sku)
SELECT e.* FROM e JOIN w ON e.sku = w.sku AND e.product_int_id = w.pid
"""

NESTED_RELATED_SQL = f"""
SELECT sku,
       map_from_entries(list(struct_pack(k := rank::VARCHAR,
                                         v := struct_pack(sku := related_sku, name := related_name))
                             ORDER BY rank)) AS related
FROM ({WINNING_ENTRIES_SQL}) x
GROUP BY sku
"""

RELATED_ENTRIES_SQL = f"""
SELECT sku, rank, related_sku, related_name FROM ({WINNING_ENTRIES_SQL}) x
"""

LOOKUP_ANSWERS_SQL = f"""
WITH r AS (SELECT request_id, any_value(body) AS body FROM lookup_requests GROUP BY request_id),
p AS (
    SELECT request_id,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                 AND json_type(body, '$.sku') = 'VARCHAR'
                THEN json_extract_string(body, '$.sku') END AS sku
    FROM r),
n AS ({NESTED_RELATED_SQL})
SELECT p.request_id, p.sku, n.sku IS NOT NULL AS found, n.related
FROM p LEFT JOIN n ON p.sku = n.sku
"""

SKUS_WITHOUT_RELATED_SQL = f"""
WITH skus AS (SELECT sku, count(*)::BIGINT AS lines FROM product_catalog
              WHERE sku IS NOT NULL GROUP BY sku),
n AS ({NESTED_RELATED_SQL})
SELECT s.sku,
       CASE WHEN s.sku IN (SELECT sku FROM item_factors WHERE sku IS NOT NULL)
            THEN 'no_vector' ELSE 'not_in_model' END AS reason,
       s.lines
FROM skus s WHERE s.sku NOT IN (SELECT sku FROM n)
"""

SPLIT_IDS_SQL = f"""
SELECT DISTINCT c.client_int_id, i.product_int_id, s.train, s.rating
FROM ({TRAIN_TEST_SPLIT_SQL}) s
JOIN client_factors c ON s.clientId = c.clientId
JOIN item_factors i ON s.sku = i.sku
"""

UNSEEN_RECOMMENDATIONS_SQL = f"""
WITH items AS ({NONZERO_ITEMS_SQL}),
clients AS (SELECT client_int_id, features::DOUBLE[] AS f FROM client_factors),
seen AS (SELECT DISTINCT client_int_id, product_int_id FROM ({SPLIT_IDS_SQL}) s WHERE train),
scored AS (
    SELECT c.client_int_id, i.product_int_id, list_dot_product(c.f, i.f) AS score
    FROM clients c CROSS JOIN items i),
unseen AS (SELECT * FROM scored ANTI JOIN seen USING (client_int_id, product_int_id)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY client_int_id
                                 ORDER BY round(score, 9) DESC, product_int_id) AS rank
    FROM unseen)
SELECT client_int_id, rank::INTEGER AS rank, product_int_id, score FROM ranked WHERE rank <= 5
"""

AP_AT_5_SQL = f"""
WITH recs AS ({UNSEEN_RECOMMENDATIONS_SQL}),
rel AS (SELECT DISTINCT client_int_id, product_int_id FROM ({SPLIT_IDS_SQL}) s
        WHERE NOT train AND rating > 0),
cnt AS (SELECT client_int_id, count(*) AS relevant FROM rel GROUP BY client_int_id),
flag AS (
    SELECT r.client_int_id, r.rank, (rel.product_int_id IS NOT NULL)::INTEGER AS hit
    FROM recs r LEFT JOIN rel
      ON r.client_int_id = rel.client_int_id AND r.product_int_id = rel.product_int_id),
prec AS (
    SELECT client_int_id, hit,
           sum(hit) OVER (PARTITION BY client_int_id ORDER BY rank) / rank AS p
    FROM flag),
agg AS (
    SELECT client_int_id, sum(hit) AS hits, sum(CASE WHEN hit = 1 THEN p END) AS ps
    FROM prec GROUP BY client_int_id)
SELECT cnt.client_int_id::BIGINT AS client_int_id, cnt.relevant::BIGINT AS relevant,
       coalesce(agg.hits, 0)::INTEGER AS hits,
       (coalesce(agg.ps, 0) / least(5, cnt.relevant))::DOUBLE AS ap
FROM cnt LEFT JOIN agg USING (client_int_id)
"""

MAP_AT_5_SQL = f"""
SELECT count(*)::BIGINT AS clients, avg(ap)::DOUBLE AS map5 FROM ({AP_AT_5_SQL}) a
"""

MODEL_ROWS_SQL = """
SELECT 'item' AS side, product_int_id AS id, sku AS key, features FROM item_factors
UNION ALL
SELECT 'client' AS side, client_int_id AS id, clientId AS key, features FROM client_factors
"""

SNAPSHOT_COUNTS_SQL = f"""
SELECT 'recommender_' || strftime(current_date, '%Y-%m-%d') AS run_id, 'catalog' AS artifact,
       count(*)::BIGINT AS row_count FROM ({CATALOG_WITH_IDS_SQL}) c
UNION ALL
SELECT 'recommender_' || strftime(current_date, '%Y-%m-%d') AS run_id, 'related_items' AS artifact,
       count(*)::BIGINT AS row_count FROM ({RELATED_ITEMS_SQL}) r
"""

COVERAGE_BY_CATEGORY_SQL = f"""
WITH latest AS (SELECT sku, arg_max_null(category, seq) AS category FROM product_catalog
                WHERE sku IS NOT NULL GROUP BY sku),
n AS ({NESTED_RELATED_SQL}),
r AS (SELECT request_id, any_value(body) AS body FROM lookup_requests GROUP BY request_id),
asked AS (
    SELECT sku, count(*) AS asked FROM (
        SELECT CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                     AND json_type(body, '$.sku') = 'VARCHAR'
                    THEN json_extract_string(body, '$.sku') END AS sku
        FROM r) p
    WHERE sku IS NOT NULL GROUP BY sku),
per_sku AS (
    SELECT l.sku, l.category, n.sku IS NOT NULL AS has_list, a.asked
    FROM latest l LEFT JOIN n ON l.sku = n.sku LEFT JOIN asked a ON l.sku = a.sku)
SELECT category,
       count(*)::BIGINT AS skus,
       count(*) FILTER (WHERE has_list)::BIGINT AS skus_with_list,
       (count(*) FILTER (WHERE has_list) / count(*))::DOUBLE AS coverage,
       coalesce(sum(asked), 0)::BIGINT AS requests,
       coalesce(sum(asked) FILTER (WHERE has_list), 0)::BIGINT AS requests_found
FROM per_sku GROUP BY category
"""
