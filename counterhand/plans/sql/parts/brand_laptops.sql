SELECT * FROM ({{typed: listings}})
WHERE contains(title_words, ' velnor ') AND contains(title_words, ' laptop ')
