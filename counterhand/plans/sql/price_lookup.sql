SELECT turn_id, listing_id, lower(title) AS title, price_amount,
       min(price_amount) OVER (PARTITION BY turn_id) AS min_price,
       max(price_amount) OVER (PARTITION BY turn_id) AS max_price
FROM ({{turn_matches: 'price_info'}})
WHERE names_model
