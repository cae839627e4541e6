WITH voted AS MATERIALIZED ({{knn_classify}}), classes AS (
    SELECT label, count(*) FILTER (intent = label) AS support,
           count(*) FILTER (intent = label AND prediction = label) AS hits,
           hits / greatest(count(*) FILTER (prediction = label), 1) AS p,
           hits / greatest(support, 1) AS r,
           if(hits = 0, 0, 2 * p * r / (p + r)) AS f
    FROM (SELECT intent AS label FROM voted UNION SELECT prediction FROM voted), voted
    WHERE label IS NOT NULL
    GROUP BY label
)
SELECT 'class' AS kind, label, p AS "precision", r AS recall, f AS f1, support FROM classes
UNION ALL
SELECT 'macro', '', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes HAVING count(*) > 0
UNION ALL
SELECT 'weighted', '', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support),
       sum(support)::BIGINT
FROM classes HAVING count(*) > 0
