SELECT file_id, kind, count(*) FILTER (good) AS n_good, count(*) FILTER (NOT good) AS n_bad
FROM csv_files LEFT JOIN ({{csv_records}}) USING (file_id, kind)
WHERE kind IN ('catalog', 'faq', 'intents', 'questions')
GROUP BY file_id, kind
