WITH cued AS (
    SELECT *, list_filter(range(1, n), lambda i: lower({{trimmed: substr(
                  text, mentions[i].end_char + 1, mentions[i + 1].start_char - mentions[i].end_char)}})
              IN ('to', 'and', '-'))[1] AS link
    FROM ({{cued_mentions}}) JOIN ({{message_texts}}) ON id = message_id
), cut AS (
    SELECT *,
           if(n = 1, coalesce(cue_start, mentions[1].start_char), mentions[link].start_char) AS first,
           mentions[if(n = 1, 1, link + 1)].end_char AS last
    FROM cued
)
SELECT message_id, attr, n, substr(text, first + 1, last - first) AS context FROM cut
