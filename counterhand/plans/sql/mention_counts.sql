SELECT asked.message_id, attr, count(label) AS n,
       CASE count(label) WHEN 0 THEN 'none' WHEN 1 THEN 'bound' ELSE 'range' END AS arity
FROM (SELECT DISTINCT message_id, unnest(['price', 'size', 'ram', 'weight']) AS attr FROM messages) asked
LEFT JOIN ({{quantity_mentions}}) found ON found.message_id = asked.message_id AND label = attr
GROUP BY asked.message_id, attr
