WITH answered AS MATERIALIZED ({{faq_answer}})
SELECT faq_id, device, count(question_id) AS n_answered, avg(score) AS mean_score,
       (SELECT count(*) FROM answered WHERE answered.faq_id IS NULL) AS n_fallback
FROM faq LEFT JOIN answered USING (faq_id)
GROUP BY faq_id, device
