SELECT split_part(title_link, '?', 1) AS page, listing_id, brand, product, title_norm,
       price_amount, size_in, ram_gb, weight_kg
FROM ({{typed: listings}})
WHERE {{trimmed: page}} <> ''
QUALIFY row_number() OVER (PARTITION BY page ORDER BY scraped_at DESC, listing_id DESC) = 1
