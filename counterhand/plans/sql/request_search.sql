SELECT turn_id, rank, listing_id, price_amount, n_matches
FROM ({{turn_matches: 'buy_info'}})
WHERE rank <= 5
