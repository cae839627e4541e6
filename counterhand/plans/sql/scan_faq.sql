SELECT file_id,
       {{trimmed_or_null: fields[1]}} AS device,
       {{trimmed_or_null: fields[2]}} AS question,
       {{trimmed_or_null: fields[3]}} AS answer
FROM ({{csv_records}})
WHERE kind = 'faq' AND good
