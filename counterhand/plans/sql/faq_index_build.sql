SELECT faq_id, device, {{trimmed_or_null: question}} AS question, {{trimmed_or_null: answer}} AS answer,
       list_transform(vector, lambda x: x / sqrt(list_dot_product(vector, vector))) AS unit_vector
FROM (SELECT *, embedding::DOUBLE[] AS vector FROM faq WHERE {{usable_vector}})
