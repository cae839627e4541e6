SELECT turn_id, session_id, row_number() OVER along AS turn_no,
       lag(intent) OVER along AS prev_intent,
       lag({{slot_string: slots}}) OVER along AS prev_slots,
       coalesce(prev_intent = 'buy_info', false) AS follows_buy
FROM ({{clean_turns}})
WHERE session_id IS NOT NULL
WINDOW along AS (PARTITION BY session_id ORDER BY sent_at, turn_id)
