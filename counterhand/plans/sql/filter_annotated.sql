SELECT source, source_id, text,
       list(struct_pack(start_char, end_char, label) ORDER BY start_char) AS spans
FROM ({{annotated_corpus_build}}) JOIN ({{corpus_union}}) USING (source, source_id)
GROUP BY source, source_id, text
