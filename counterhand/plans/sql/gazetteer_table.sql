SELECT label, {{phrase: gazetteer.phrase}} AS phrase,
       len({{tokens: gazetteer.phrase}})::INT AS n_tokens, count(*) AS n_entries
FROM gazetteer
WHERE label IS NOT NULL AND {{trimmed: gazetteer.phrase}} <> ''
GROUP BY ALL
