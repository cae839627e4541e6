-- Checks the `entities` of a table `texts (id, text, entities)`.
WITH words AS MATERIALIZED ({{located_tokens}})
SELECT id, text, ord, e.start_char, e.end_char, e.label,
       CASE WHEN text IS NULL OR e.start_char IS NULL OR e.end_char IS NULL OR e.label IS NULL
            THEN 'incomplete'
            WHEN e.start_char < 0 OR e.start_char >= e.end_char OR e.end_char > length(text)
            THEN 'out_of_range'
            WHEN (id, e.start_char) IN (SELECT (id, start_char) FROM words)
             AND (id, e.end_char) IN (SELECT (id, end_char) FROM words) THEN 'aligned'
            ELSE 'misaligned' END AS status
FROM (SELECT *, unnest(entities) AS e, (generate_subscripts(entities, 1) - 1)::INT AS ord FROM texts)
