WITH wanted AS MATERIALIZED (
    SELECT * FROM ({{request_criteria}})
    WHERE turn_id IN (SELECT turn_id FROM ({{clean_turns}}) WHERE intent = 'buy_info')
), criteria AS (
    SELECT [turn_id, 0] AS id, * FROM wanted
    UNION ALL
    SELECT [turn_id, 1], * FROM wanted WHERE kind = 'term'
), matched AS MATERIALIZED (
    SELECT DISTINCT id FROM ({{matching_listings}})
), outcomes AS (
    SELECT coalesce(max(term) FILTER (label = 'brand'), '') AS brand,
           coalesce(max(term) FILTER (label = 'product_name'), '') AS product_name,
           CASE WHEN [turn_id, 0] IN (SELECT id FROM matched) THEN 'served'
                WHEN count(term) > 0 AND [turn_id, 1] NOT IN (SELECT id FROM matched) THEN 'keywords'
                ELSE 'bounds' END AS outcome
    FROM wanted
    GROUP BY turn_id
)
SELECT brand, product_name, count(*) AS n_turns,
       count(*) FILTER (outcome = 'served') AS n_served,
       count(*) FILTER (outcome = 'keywords') AS n_no_keywords,
       count(*) FILTER (outcome = 'bounds') AS n_no_bounds
FROM outcomes
GROUP BY ALL
