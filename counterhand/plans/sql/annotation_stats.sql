SELECT coalesce(label, '(all)') AS label, count(*) AS n_mentions,
       count(DISTINCT (source, source_id)) AS n_annotated,
       (SELECT count(*) FROM ({{corpus_union}})) AS n_texts
FROM ({{annotated_corpus_build}}) labelled
GROUP BY ROLLUP (labelled.label)
