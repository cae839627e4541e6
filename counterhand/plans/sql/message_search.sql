WITH criteria AS MATERIALIZED (
    SELECT message_id AS id, label, {{phrase: value}} AS term, NULL AS op, NULL AS lo, NULL AS hi
    FROM ({{slot_map}})
    WHERE ord = 0 AND label NOT IN ('price', 'size', 'ram', 'weight')
    UNION ALL
    SELECT message_id, attr, NULL, op, lo, hi FROM ({{comparator_class}}) WHERE lo IS NOT NULL
)
SELECT id AS message_id, n_terms, n_bounds, coalesce(n_matches, 0) AS n_matches,
       listing_id AS cheapest_id, price_amount
FROM (SELECT id, count(term)::INT AS n_terms, count(op)::INT AS n_bounds FROM criteria GROUP BY id)
LEFT JOIN (SELECT * FROM ({{matching_listings}}) WHERE rank = 1) USING (id)
