SELECT DISTINCT message_id AS id, text FROM messages
