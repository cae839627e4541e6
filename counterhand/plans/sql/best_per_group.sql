SELECT product, listing_id, title, price_amount, count(*) OVER (PARTITION BY product) AS n_listings
FROM (SELECT * REPLACE (lower(product) AS product) FROM ({{typed: listings}}))
WHERE product IS NOT NULL AND price_amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product ORDER BY price_amount, listing_id) = 1
