-- Every usable slot value of every turn as a search term, numbered from 1 within its label.
SELECT turn_id, intent, entry.label,
       {{phrase: entry.value}} || if(entry.label = 'ram', ' /', '') AS term,
       row_number() OVER (PARTITION BY turn_id, entry.label ORDER BY place) AS nth,
       count(*) OVER (PARTITION BY turn_id, entry.label) AS n_values
FROM (SELECT *, unnest(slots) AS entry, generate_subscripts(slots, 1) AS place FROM <argument>)
