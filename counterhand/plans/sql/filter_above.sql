SELECT listing_id, title, ram_gb FROM ({{brand_laptops}}) WHERE ram_gb > 8
