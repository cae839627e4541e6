SELECT message_id, label, start_char, end_char, value FROM ({{quantity_mentions}})
UNION ALL
SELECT * FROM ({{dictionary_mentions}})
UNION ALL
SELECT message_id, attr || '_category', 0, 0, attr || '_' || op FROM ({{comparator_class}})
