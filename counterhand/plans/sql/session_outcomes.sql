WITH turns AS ({{clean_turns}})
SELECT session_id, count(*) AS n_turns,
       count(*) FILTER (action = 'search') AS n_searches,
       count(*) FILTER (action LIKE 'ask%') AS n_questions,
       count(*) FILTER (action = 'refine') AS n_refined,
       count(*) FILTER (action = 'compare') AS n_compared,
       count(*) FILTER (action = 'goodbye') AS n_goodbyes,
       arg_max(mode, turn_no) AS final_mode,
       arg_max({{slot_string: slots}}, turn_no) AS final_slots
FROM ({{dialogue_steps: NULL}})
GROUP BY session_id
