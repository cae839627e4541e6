WITH turns AS ({{clean_turns}}), replayed AS MATERIALIZED (
    SELECT *, arg_max(turn_id, if(action = 'search', turn_no, NULL)) OVER so_far AS opening_turn_id,
           max(if(action = 'search', turn_no, NULL)) OVER so_far AS opening_no
    FROM ({{dialogue_steps: NULL}})
    WINDOW so_far AS (PARTITION BY session_id ORDER BY turn_no)
), refined AS (
    SELECT *, 'refine' AS intent FROM replayed WHERE action = 'refine'
), criteria AS (
    SELECT turn_id AS id, label, term, NULL AS op, NULL AS lo, NULL AS hi
    FROM ({{slot_terms: refined}})
    WHERE nth = 1
    UNION ALL
    SELECT refined.turn_id, label, NULL, op, lo, hi
    FROM refined
    JOIN replayed said USING (opening_turn_id)
    JOIN ({{request_criteria}}) stated ON stated.turn_id = said.turn_id
    WHERE said.turn_no <= refined.turn_no AND said.heard AND kind = 'bound'
    QUALIFY row_number() OVER (PARTITION BY refined.turn_id, label ORDER BY said.turn_no DESC) = 1
)
SELECT turn_id, session_id, opening_turn_id, (turn_no - opening_no + 1)::INT AS n_turns,
       coalesce(n_matches, 0) AS n_matches, listing_id AS cheapest_id, price_amount
FROM refined LEFT JOIN ({{matching_listings}}) ON id = turn_id AND rank = 1
