SELECT listing_id, title,
       contains(title_words, ' velnor ') AND contains(title_words, ' red ')
           AND contains(title_words, ' 6 gb / ') AS whole_tokens
FROM ({{typed: listings}})
WHERE title_norm LIKE '%velnor%' AND title_norm LIKE '%red%' AND title_norm LIKE '%6 gb/%'
