-- Per message and attribute: its mentions in order, and the two tokens before the first.
WITH mentioned AS MATERIALIZED (
    SELECT message_id, label AS attr, count(*) AS n,
           list(struct_pack(start_char, end_char, amount) ORDER BY start_char) AS mentions
    FROM ({{quantity_mentions}})
    GROUP BY ALL
), cues AS (
    SELECT message_id, attr, token, start_char
    FROM mentioned JOIN ({{token_offsets}}) USING (message_id)
    WHERE end_char <= mentions[1].start_char
    QUALIFY row_number() OVER (PARTITION BY message_id, attr ORDER BY pos DESC) <= 2
)
SELECT * FROM mentioned LEFT JOIN (
    SELECT message_id, attr, list(DISTINCT lower(token)) AS cue, min(start_char) AS cue_start
    FROM cues GROUP BY ALL
) USING (message_id, attr)
