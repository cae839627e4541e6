SELECT turn_id, slot, priority,
       printf('Is there any specific %s in which you want the %s or anything will do?',
              replace(slot, '_', ' '),
              coalesce(lower({{trimmed: list_filter(slots, lambda s: s.label = 'product_type')[1].value}}),
                       'product')) AS prompt
FROM ({{clean_turns}}), (VALUES ('brand', 1), ('product_name', 2), ('colour', 3)) required(slot, priority)
WHERE intent = 'buy_info' AND slot NOT IN list_transform(slots, lambda s: s.label)
