WITH uploaded AS ({{scan_catalog}})
SELECT file_id, brand, product, title_norm, title_link, image,
       price_amount, size_in, ram_gb, weight_kg, specs, color
FROM ({{typed: uploaded}})
