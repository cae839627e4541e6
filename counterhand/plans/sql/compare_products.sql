WITH comparisons AS (
    SELECT * FROM ({{clean_turns}})
    WHERE intent = 'comparison_info' AND 'product_name' IN list_transform(slots, lambda s: s.label)
), sides AS MATERIALIZED (
    SELECT turn_id, side, list(' ' || term || ' ') AS terms
    FROM ({{slot_terms: comparisons}}), (VALUES (1), (2)) both_sides(side)
    WHERE nth = least(side, n_values)
    GROUP BY ALL
), offers AS MATERIALIZED (
    SELECT *, concat(' ', {{phrase: additional_specs}}, ' ') AS spec_words FROM ({{typed: listings}})
)
SELECT turn_id, side, listing_id, title, additional_specs AS specs, price_amount
FROM sides, offers
WHERE len(list_filter(terms, lambda t: contains(title_words, t) OR contains(spec_words, t))) = len(terms)
