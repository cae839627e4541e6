SELECT turn_id, count(listing_id) AS n_matches, count(price_amount) AS n_priced,
       min(price_amount) AS min_price, max(price_amount) AS max_price
FROM ({{clean_turns}}) LEFT JOIN ({{turn_matches: 'price_info'}}) USING (turn_id)
WHERE intent = 'price_info'
GROUP BY turn_id
