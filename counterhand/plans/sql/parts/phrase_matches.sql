-- Every run of tokens in a table `texts (id, text)` that equals a gazetteer phrase word for word.
SELECT id, label, n_tokens, start_char, end_char,
       substr(text, start_char + 1, end_char - start_char) AS value
FROM texts JOIN (
    SELECT id, label, n_tokens, min(start_char) AS start_char, max(end_char) AS end_char
    FROM ({{located_tokens}}) JOIN (
        SELECT *, unnest(string_split(phrase, ' ')) AS word, unnest(range(n_tokens)) AS place
        FROM ({{gazetteer_table}})
    ) ON lower(token) = word
    GROUP BY id, label, phrase, n_tokens, pos - place
    HAVING count(*) = n_tokens
) USING (id)
