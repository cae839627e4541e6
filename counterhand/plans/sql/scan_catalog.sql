SELECT file_id, fields[1] AS title, fields[2] AS title_link, fields[3] AS image,
       fields[4] AS price, fields[5] AS size, fields[6] AS ram, fields[7] AS weight,
       fields[8] AS specs, fields[9] AS color
FROM ({{csv_records}})
WHERE kind = 'catalog' AND good
