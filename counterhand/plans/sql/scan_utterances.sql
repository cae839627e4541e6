SELECT file_id, kind = 'intents' AS labelled, if(labelled, fields[1], NULL) AS intent,
       fields[-1] AS text
FROM ({{csv_records}})
WHERE kind IN ('intents', 'questions') AND good
