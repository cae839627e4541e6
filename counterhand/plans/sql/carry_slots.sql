WITH follow_ups AS (
    SELECT turn_id, slots, lag(slots) OVER along AS earlier
    FROM ({{clean_turns}})
    WHERE session_id IS NOT NULL
    WINDOW along AS (PARTITION BY session_id ORDER BY sent_at, turn_id)
    QUALIFY lag(intent) OVER along = 'buy_info'
), entries AS (
    SELECT turn_id, unnest(slots) AS entry, generate_subscripts(slots, 1) AS place, false AS carried
    FROM follow_ups
    UNION ALL
    SELECT turn_id, unnest(earlier), generate_subscripts(earlier, 1), true FROM follow_ups
)
SELECT turn_id, entry.label,
       (row_number() OVER (PARTITION BY turn_id, entry.label, carried ORDER BY place) - 1)::INT AS ord,
       lower({{trimmed: entry.value}}) AS value, carried
FROM entries
QUALIFY carried = min(carried) OVER (PARTITION BY turn_id, entry.label)
