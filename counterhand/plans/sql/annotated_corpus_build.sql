WITH texts AS MATERIALIZED ({{corpus_texts}}), spans AS MATERIALIZED (
    SELECT *, 0 AS precedence FROM ({{phrase_matches}}) WHERE label NOT IN ('brand', 'colour')
)
SELECT source, source_id, start_char, end_char, label, value
FROM spans span JOIN texts USING (id)
WHERE NOT {{outranked}}
