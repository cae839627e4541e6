SELECT turn_id, attr, value, count(*) AS n_listings
FROM (
    SELECT turn_id, unnest(['color', 'size', 'ram']) AS attr,
           unnest([lower({{trimmed: color}}), size_in::VARCHAR, ram_gb::VARCHAR]) AS value
    FROM ({{turn_matches: 'specs_info'}})
)
WHERE value <> ''
GROUP BY ALL
