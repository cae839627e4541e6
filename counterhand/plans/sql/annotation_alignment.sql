WITH texts AS (SELECT annotation_id AS id, text, entities FROM annotations)
SELECT id AS annotation_id, ord, label, status,
       if(status LIKE '%aligned', substr(text, start_char + 1, end_char - start_char), NULL) AS value
FROM ({{alignment}})
