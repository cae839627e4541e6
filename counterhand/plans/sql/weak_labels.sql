WITH labelled AS MATERIALIZED ({{annotated_corpus_build}}), texts AS MATERIALIZED (
    SELECT * FROM ({{corpus_texts}}) SEMI JOIN labelled USING (source, source_id)
)
SELECT texts.source, texts.source_id, pos, token,
       coalesce(if(word.start_char = span.start_char, 'B-', 'I-') || label, 'O') AS tag
FROM ({{located_tokens}}) word
JOIN texts USING (id)
LEFT JOIN labelled span
  ON span.source = texts.source AND span.source_id = texts.source_id
 AND word.start_char >= span.start_char AND word.end_char <= span.end_char
