-- Steps through the sessions of a table `turns`. The argument is the silence that clears a session.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER along AS turn_no,
           coalesce(sent_at - lag(sent_at) OVER along > <argument>, false) AS cleared
    FROM turns
    WHERE session_id IS NOT NULL
    WINDOW along AS (PARTITION BY session_id ORDER BY sent_at, turn_id)
), steps AS (
    SELECT session_id, 0::BIGINT AS turn_no, turn_id, '' AS action, 'idle' AS mode, slots, true AS heard
    FROM numbered
    WHERE turn_no = 1
    UNION ALL
    SELECT session_id, turn_no, turn_id, action,
           CASE WHEN action = 'search' THEN 'after_buy'
                WHEN action = 'ask_models' THEN 'await_models'
                WHEN action = 'offer_help' THEN 'closing'
                WHEN action LIKE 'ask%' THEN action
                ELSE 'idle' END,
           merged, heard
    FROM (
        SELECT *, list_transform(merged, lambda s: s.label) AS labels,
               CASE WHEN fresh AND intent = 'buy_info' THEN 'search'
                    WHEN fresh AND intent = 'comparison_info' AND 'product_name' NOT IN labels
                    THEN 'ask_models'
                    WHEN fresh AND intent IN ('yes', 'bye') THEN 'offer_help'
                    WHEN met = 'closing' AND intent = 'no' THEN 'goodbye'
                    WHEN fresh THEN 'route'
                    WHEN met = 'await_models' THEN 'compare'
                    WHEN met = 'after_buy' AND 'brand' NOT IN labels THEN 'ask_brand'
                    WHEN met IN ('after_buy', 'ask_brand') AND 'product_name' NOT IN labels
                    THEN 'ask_product_name'
                    WHEN met <> 'ask_colour' AND 'colour' NOT IN labels THEN 'ask_colour'
                    ELSE 'refine' END AS action
        FROM (
            SELECT turn.session_id, turn.turn_no, turn.turn_id, turn.intent,
                   if(cleared, 'idle', steps.mode) AS met,
                   met IN ('idle', 'closing') AS fresh,
                   met NOT LIKE 'ask%' OR turn.intent IS DISTINCT FROM 'no' AS listens,
                   listens AS heard,
                   CASE WHEN fresh THEN turn.slots
                        WHEN NOT listens THEN steps.slots
                        ELSE turn.slots || list_filter(steps.slots, lambda old:
                            old.label NOT IN list_transform(turn.slots, lambda s: s.label))
                        END AS merged
            FROM steps JOIN numbered turn
              ON turn.session_id = steps.session_id AND turn.turn_no = steps.turn_no + 1
        )
    )
)
SELECT * FROM steps WHERE turn_no > 0
