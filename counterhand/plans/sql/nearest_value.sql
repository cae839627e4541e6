SELECT attr, listing_id, value, abs(value - target)::DECIMAL(12, 2) AS distance
FROM (
    SELECT listing_id,
           unnest(['price', 'size', 'ram', 'weight']) AS attr,
           unnest([price_amount, size_in, ram_gb, weight_kg]) AS value,
           unnest([74000, 15, 10, 2]) AS target
    FROM ({{brand_laptops}})
)
WHERE value IS NOT NULL
QUALIFY rank() OVER (PARTITION BY attr ORDER BY distance, value) = 1
