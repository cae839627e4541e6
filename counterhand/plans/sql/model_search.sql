SELECT turn_id, listing_id, title, price_amount FROM ({{turn_matches: 'buy_info'}}) WHERE names_model
