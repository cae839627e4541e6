SELECT turn_id, listing_id, attr, {{trimmed: stated}} AS value
FROM (
    SELECT turn_id, listing_id,
           unnest(['size', 'ram', 'weight', 'color', 'additional_specs']) AS attr,
           unnest([size, ram, weight, color, additional_specs]) AS stated
    FROM ({{turn_matches: 'specs_info'}})
    WHERE names_model
)
WHERE value <> ''
