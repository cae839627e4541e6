SELECT source || ' ' || source_id AS id, * FROM ({{corpus_union}})
