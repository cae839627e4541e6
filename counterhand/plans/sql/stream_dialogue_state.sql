WITH arrived AS (
    SELECT *, received_at - sent_at > INTERVAL 10 MINUTE AS is_late
    FROM ({{clean_turns}})
    WHERE session_id IS NOT NULL
), turns AS (
    SELECT * FROM arrived WHERE NOT is_late
)
SELECT turn_id, session_id, action, mode, {{slot_string: slots}} AS slots
FROM ({{dialogue_steps: INTERVAL 30 MINUTE}})
UNION ALL
SELECT turn_id, session_id, 'late', NULL, NULL FROM arrived WHERE is_late
