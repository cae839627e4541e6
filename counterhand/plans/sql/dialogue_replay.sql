WITH turns AS ({{clean_turns}})
SELECT turn_id, session_id, action, mode, {{slot_string: slots}} AS slots
FROM ({{dialogue_steps: NULL}})
