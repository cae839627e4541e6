SELECT field, value, min(id) AS first_id,
       row_number() OVER (PARTITION BY field ORDER BY min(id)) - 1 AS ord, count(*) AS n_rows
FROM (
    SELECT 'brand' AS field, brand AS value, listing_id AS id FROM ({{typed: listings}})
    UNION ALL
    SELECT 'intent', intent, example_id FROM intent_examples WHERE split = 'train'
)
WHERE value IS NOT NULL
GROUP BY field, value
