SELECT listing_id, price_amount, size_in, ram_gb, weight_kg FROM ({{typed: listings}})
