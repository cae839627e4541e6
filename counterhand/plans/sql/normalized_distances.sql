WITH members AS MATERIALIZED (
    SELECT example_id, dense_rank() OVER (ORDER BY intent) - 1 AS class,
           count(DISTINCT intent) OVER () AS n_classes,
           row_number() OVER (PARTITION BY intent ORDER BY example_id) - 1 AS ord,
           count(*) OVER (PARTITION BY intent) AS n,
           list_transform(vector, lambda x: x / sqrt(list_dot_product(vector, vector))) AS unit
    FROM ({{usable_examples: 'train'}})
)
SELECT a.example_id AS anchor_id, p.example_id AS positive_id, m.example_id AS negative_id,
       list_distance(a.unit, p.unit) ** 2 AS pos_dist2, list_distance(a.unit, m.unit) ** 2 AS neg_dist2
FROM members a
JOIN members p ON p.class = a.class AND p.ord = (a.ord + 1) % a.n
JOIN members m ON m.class = (a.class + 1) % a.n_classes AND m.ord = a.ord % m.n
WHERE a.n >= 2 AND a.n_classes >= 2
