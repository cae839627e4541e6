SELECT DISTINCT turn_id, session_id, sent_at, received_at, lower({{trimmed: intent}}) AS intent,
       list_filter(coalesce(slots, []), lambda s: s.label IS NOT NULL AND {{trimmed: s.value}} <> '')
           AS slots
FROM guided_turns
