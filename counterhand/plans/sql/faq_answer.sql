SELECT question_id, if(score > 0.4, faq_id, NULL) AS faq_id, score,
       if(score > 0.4, {{trimmed_or_null: answer}}, 'Sorry, I could not understand.') AS answer
FROM help_questions
LEFT JOIN (SELECT * FROM ({{cosine_scores}}) WHERE rank = 1) USING (question_id)
LEFT JOIN faq USING (faq_id)
