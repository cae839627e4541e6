WITH spans AS MATERIALIZED (
    SELECT *, message_id AS id, source <> 'rule' AS precedence
    FROM (
        SELECT 'phrase' AS source, * FROM ({{phrase_mentions}})
        UNION ALL SELECT 'rule', * FROM ({{dictionary_mentions}})
        UNION ALL SELECT 'rule', * EXCLUDE (amount) FROM ({{quantity_mentions}})
    )
)
SELECT message_id, source, label, start_char, end_char, value, NOT {{outranked}} AS kept
FROM spans span
