-- The tokens of a table `texts (id, text)`.
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY end_char) - 1)::INT AS pos, piece AS token,
       (end_char - length(piece))::INT AS start_char, end_char::INT AS end_char
FROM (
    SELECT id, piece, sum(length(piece)) OVER (PARTITION BY id ORDER BY place) AS end_char
    FROM (
        SELECT id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
        FROM (
            SELECT id, regexp_extract_all(
                text, '(?s)\p{L}[\p{L}\p{N}]*|[0-9]+(?:[.,][0-9]+)*|.') AS pieces
            FROM texts
        )
    )
)
WHERE {{trimmed: piece}} <> ''
