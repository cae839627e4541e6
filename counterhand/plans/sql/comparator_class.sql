WITH cued AS MATERIALIZED ({{cued_mentions}}), phrases AS (
    SELECT op, list_distinct(string_split({{phrase: phrase}}, ' ')) AS words
    FROM comparator_phrases
    WHERE op IN ('above', 'below', 'around') AND {{trimmed: phrase}} <> ''
), best AS (
    SELECT message_id, attr, op,
           round(len(list_intersect(cue, words)) / sqrt(len(cue) * len(words)), 9) AS score
    FROM cued, phrases
    WHERE score >= 0.6
    QUALIFY row_number() OVER (
        PARTITION BY message_id, attr
        ORDER BY score DESC, list_position(['above', 'below', 'around'], op)) = 1
), amounts AS (
    SELECT *, mentions[1].amount AS one, mentions[least(n, 2)].amount AS other FROM cued
)
SELECT message_id, attr, if(n > 1, 'range', coalesce(best.op, 'equal')) AS op,
       if(one IS NULL OR other IS NULL, NULL, least(one, other)) AS lo,
       if(one IS NULL OR other IS NULL, NULL, greatest(one, other)) AS hi
FROM amounts LEFT JOIN best USING (message_id, attr)
