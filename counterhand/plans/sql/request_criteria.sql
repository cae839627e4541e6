WITH cleaned AS ({{clean_turns}}), limits AS (
    SELECT turn_id, unnest(bounds) AS b, generate_subscripts(bounds, 1) AS place FROM guided_turns
)
SELECT turn_id, 'term' AS kind, label, term, NULL AS op, NULL AS lo, NULL AS hi
FROM ({{slot_terms: cleaned}})
WHERE nth = 1
UNION ALL
SELECT turn_id, 'bound', b.attr, NULL, b.op,
       if(b.op = 'range', least(b.amount, b.amount2), b.amount),
       if(b.op = 'range', greatest(b.amount, b.amount2), b.amount)
FROM limits
WHERE b.attr IN ('price', 'size', 'ram', 'weight') AND b.amount IS NOT NULL
  AND (b.op IN ('above', 'below', 'around', 'equal') OR b.op = 'range' AND b.amount2 IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY turn_id, b.attr ORDER BY place) = 1
