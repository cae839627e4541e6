WITH parsed AS (
    SELECT DISTINCT request_id, if(json_valid(body), body, 'null') AS document FROM web_requests
)
SELECT request_id,
       CASE WHEN json_type(document) <> 'OBJECT' THEN 'bad_json'
            WHEN json_type(document, '$.input_string') = 'VARCHAR'
                 AND {{trimmed: json_extract_string(document, '$.input_string')}} <> '' THEN 'ok'
            ELSE 'no_text' END AS status,
       if(status = 'ok', json_extract_string(document, '$.input_string'), NULL) AS text
FROM parsed
