WITH questions AS MATERIALIZED (
    SELECT question_id, embedding::DOUBLE[] AS asked FROM help_questions WHERE {{usable_vector}}
), entries AS MATERIALIZED (
    SELECT faq_id, embedding::DOUBLE[] AS known FROM faq WHERE {{usable_vector}}
)
SELECT question_id,
       row_number() OVER (PARTITION BY question_id ORDER BY round(score, 12) DESC, faq_id)::INT AS rank,
       faq_id, score
FROM (SELECT question_id, faq_id, list_cosine_similarity(asked, known) AS score FROM questions, entries)
QUALIFY rank <= 5
