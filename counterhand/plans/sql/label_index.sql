SELECT example_id, intent, row_number() OVER (PARTITION BY intent ORDER BY example_id) - 1 AS ord,
       count(*) OVER (PARTITION BY intent) AS n
FROM intent_examples
WHERE split = 'train' AND intent IS NOT NULL
