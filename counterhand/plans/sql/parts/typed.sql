-- A table of listings with its derived and numeric columns.
SELECT *,
       if({{trimmed: title}} <> '', lower(regexp_extract(title, '[^\s\v\x85\p{Z}]+')), NULL) AS brand,
       if(brand IS NULL, NULL, {{trimmed: split_part(title, '-', 1)}}) AS product,
       if(brand IS NULL, NULL, lower(title)) AS title_norm,
       concat(' ', {{phrase: title}}, ' ') AS title_words,
       {{first_number: price}} AS price_amount,
       {{first_number: size}} AS size_in,
       {{first_number: ram}} AS ram_gb,
       {{first_number: weight}} AS weight_kg
FROM <argument>
