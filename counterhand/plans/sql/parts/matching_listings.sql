-- Every listing that meets all rows of one id in a table `criteria (id, label, term, op, lo, hi)`.
WITH searches AS MATERIALIZED (
    SELECT id, coalesce(list(' ' || term || ' ') FILTER (term IS NOT NULL), []) AS terms,
           coalesce(list(struct_pack(
               attr := list_position(['price', 'size', 'ram', 'weight'], label), op, lo, hi
           )) FILTER (op IS NOT NULL), []) AS limits
    FROM criteria
    GROUP BY id
), offers AS MATERIALIZED (
    SELECT *, [price_amount, size_in, ram_gb, weight_kg] AS amounts FROM ({{typed: listings}})
), passing AS (
    SELECT id, listing_id, limits, amounts
    FROM searches, offers
    WHERE len(list_filter(terms, lambda term: contains(title_words, term))) = len(terms)
      AND len(list_filter(limits, lambda b: CASE b.op
              WHEN 'above' THEN amounts[b.attr] > b.lo
              WHEN 'below' THEN amounts[b.attr] < b.lo
              WHEN 'equal' THEN amounts[b.attr] = b.lo
              WHEN 'range' THEN amounts[b.attr] > b.lo AND amounts[b.attr] < b.hi
              ELSE amounts[b.attr] IS NOT NULL END)) = len(limits)
), near_price AS (SELECT * FROM passing QUALIFY {{nearest: 1}}),
near_size AS (SELECT * FROM near_price QUALIFY {{nearest: 2}}),
near_ram AS (SELECT * FROM near_size QUALIFY {{nearest: 3}}),
near_weight AS (SELECT * FROM near_ram QUALIFY {{nearest: 4}})
SELECT id, offers.*, count(*) OVER (PARTITION BY id) AS n_matches,
       row_number() OVER (PARTITION BY id ORDER BY price_amount NULLS LAST, listing_id)::INT AS rank
FROM near_weight JOIN offers USING (listing_id)
