WITH texts AS ({{message_texts}}), pieces AS (
    SELECT id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT id, regexp_extract_all(text, '(?s)\p{L}+|[0-9]+(?:[.,][0-9]+)*|.') AS parts FROM texts)
), located AS (
    SELECT id, place, struct_pack(
        word := lower(piece),
        first := sum(length(piece)) OVER along - length(piece),
        last := sum(length(piece)) OVER along,
        opens := NOT regexp_matches(lag(piece, 1, '') OVER along, '[\p{L}\p{N}]'),
        closes := NOT regexp_matches(lead(piece, 1, '') OVER along, '[\p{L}\p{N}]')) AS here
    FROM pieces
    WINDOW along AS (PARTITION BY id ORDER BY place)
), numbers AS (
    SELECT id, here, lag(here, 2) OVER along AS before2, lag(here) OVER along AS before1,
           lead(here) OVER along AS after1, lead(here, 2) OVER along AS after2
    FROM located
    WHERE {{trimmed: here.word}} <> ''
    WINDOW along AS (PARTITION BY id ORDER BY place)
    QUALIFY regexp_matches(here.word, '^[0-9]')
), read AS (
    SELECT *,
           CASE WHEN before1.word IN ('rs', '₹') THEN before1
                WHEN before2.word = 'rs' AND before1.word = '.' AND before2.last = before1.first
                THEN before2 END AS currency,
           after1.word IN ('lakh', 'lakhs') AND after1.closes AS lakh,
           CASE WHEN after1.word IN ('kg', 'kgs', 'kilo', 'kilos', 'kilogram', 'kilograms')
                THEN 'weight'
                WHEN after1.word IN ('inch', 'inches') THEN 'size'
                WHEN after2.word IN ('ssd', 'hdd', 'graphics') AND after2.closes THEN NULL
                WHEN after1.word IN ('gb', 'gig', 'gigs', 'gigabyte', 'gigabytes') THEN 'ram'
                END AS unit
    FROM numbers
), found AS (
    SELECT id, 'price' AS label, currency.first::INT AS start_char,
           if(lakh, after1.last, here.last)::INT AS end_char, here.word || if(lakh, 'e5', '') AS number
    FROM read WHERE currency.opens AND (lakh OR here.closes)
    UNION ALL
    SELECT id, unit, here.first::INT, after1.last::INT, here.word
    FROM read WHERE unit IS NOT NULL AND here.opens AND after1.closes
)
SELECT id AS message_id, label, start_char, end_char,
       substr(text, start_char + 1, end_char - start_char) AS value,
       try_cast(replace(number, ',', '') AS DECIMAL(12, 2)) AS amount
FROM found JOIN texts USING (id)
