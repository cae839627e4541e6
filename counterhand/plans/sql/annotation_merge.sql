WITH labelled AS MATERIALIZED (
    SELECT DISTINCT text, start_char, end_char, label
    FROM ({{annotated_corpus_build}}) JOIN ({{corpus_union}}) USING (source, source_id)
), texts AS MATERIALIZED (
    SELECT annotation_id AS id, lower(text) AS text, entities
    FROM annotations
    WHERE {{trimmed: text}} <> ''
    QUALIFY row_number() OVER (PARTITION BY lower(text) ORDER BY annotated_at DESC, id DESC) = 1
), spans AS MATERIALIZED (
    SELECT DISTINCT id, start_char, end_char, label, 0 AS precedence
    FROM ({{alignment}})
    WHERE status = 'aligned'
), merged AS (
    SELECT text, id, start_char, end_char, label
    FROM texts LEFT JOIN (SELECT * FROM spans span WHERE NOT {{outranked}}) USING (id)
    UNION ALL
    SELECT text, NULL, start_char, end_char, label FROM labelled ANTI JOIN texts USING (text)
)
SELECT text, id AS annotation_id, count(label)::INT AS n_spans,
       coalesce(string_agg(start_char || ':' || end_char || ':' || label, ';' ORDER BY start_char), '')
           AS spans
FROM merged
GROUP BY text, id
