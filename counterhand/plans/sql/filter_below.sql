SELECT listing_id, title, price_amount FROM ({{brand_laptops}}) WHERE price_amount < 60000
