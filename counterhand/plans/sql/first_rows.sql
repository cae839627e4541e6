SELECT source, (row_number() OVER (PARTITION BY source ORDER BY row_id) - 1)::INT AS ord,
       row_id, text
FROM (
    SELECT 'listings' AS source, listing_id AS row_id, title AS text FROM listings
    UNION SELECT 'messages', message_id, text FROM messages
    UNION SELECT 'faq', faq_id, question FROM faq
)
QUALIFY ord < 5
