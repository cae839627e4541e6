SELECT listing_id, brand, product, title_norm FROM ({{typed: listings}})
