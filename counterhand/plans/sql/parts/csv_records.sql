-- Every record after the header, with its unquoted fields; empty fields are null.
WITH files AS (
    SELECT file_id, kind,
           regexp_extract_all(replace(content, chr(13) || chr(10), chr(10)),
                              '(?:"[^"]*"|[^"\n])+') AS records
    FROM csv_files
), records AS (
    SELECT file_id, kind, unnest(records[if(kind = 'questions', 1, 2):]) AS record FROM files
)
SELECT file_id, kind,
       list_transform(
           regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
           lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) AS fields,
       len(fields) = CASE kind WHEN 'catalog' THEN 9 WHEN 'faq' THEN 3
                               WHEN 'intents' THEN 2 WHEN 'questions' THEN 1 END AS good
FROM records
