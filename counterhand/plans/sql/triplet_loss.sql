SELECT batch, count(*) AS n_triplets, count(*) FILTER (excess > 0) AS n_active,
       sum(greatest(excess, 0)) AS loss
FROM (
    SELECT (row_number() OVER (ORDER BY anchor_id) - 1) // 128 AS batch,
           pos_dist2 - neg_dist2 + 0.4 AS excess
    FROM ({{normalized_distances}})
)
GROUP BY batch
