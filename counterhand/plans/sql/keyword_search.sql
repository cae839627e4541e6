SELECT listing_id, title, price FROM ({{brand_laptops}}) WHERE contains(title_words, ' 8 gb / ')
