WITH texts AS ({{message_texts}})
SELECT id AS message_id, pos, token, start_char, end_char FROM ({{located_tokens}})
