SELECT DISTINCT 'message' AS source, message_id AS source_id, lower(text) AS text FROM messages
UNION ALL
SELECT 'listing', listing_id, lower(title) FROM listings
