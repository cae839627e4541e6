WITH train AS MATERIALIZED ({{usable_examples: 'train'}}),
test AS MATERIALIZED ({{usable_examples: 'test'}}),
neighbours AS (
    SELECT test.example_id, train.intent AS prediction
    FROM test, train
    QUALIFY row_number() OVER (
        PARTITION BY test.example_id
        ORDER BY list_distance(test.vector, train.vector), train.example_id) <= 5
), winners AS (
    SELECT example_id, prediction, count(*) AS n
    FROM neighbours
    GROUP BY example_id, prediction
    QUALIFY row_number() OVER (PARTITION BY example_id ORDER BY n DESC, prediction) = 1
)
SELECT example_id, intent, prediction, coalesce(n, 0)::INT AS votes
FROM test LEFT JOIN winners USING (example_id)
