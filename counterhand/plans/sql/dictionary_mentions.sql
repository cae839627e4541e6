WITH texts AS ({{message_texts}})
SELECT id AS message_id, label, start_char, end_char, value
FROM ({{phrase_matches}})
WHERE label IN ('brand', 'colour') AND n_tokens = 1
