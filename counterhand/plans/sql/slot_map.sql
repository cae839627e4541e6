SELECT message_id, label,
       (row_number() OVER (PARTITION BY message_id, label ORDER BY start_char) - 1)::INT AS ord,
       lower(value) AS value, (count(*) OVER (PARTITION BY message_id, label))::INT AS n_values
FROM ({{entity_union}})
WHERE kept
