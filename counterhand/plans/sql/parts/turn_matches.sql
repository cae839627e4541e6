-- The matches of all turns with one intent.
WITH criteria AS MATERIALIZED (
    SELECT turn_id AS id, * FROM ({{request_criteria}})
    WHERE turn_id IN (SELECT turn_id FROM ({{clean_turns}}) WHERE intent IN (<argument>))
)
SELECT id AS turn_id, *, id IN (SELECT id FROM criteria WHERE label = 'product_name') AS names_model
FROM ({{matching_listings}})
