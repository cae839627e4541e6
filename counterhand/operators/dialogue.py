"""Dialogue state tracking: the assistant's action and accumulated context at each turn.

Turns have ``turn_id``, ``session_id``, ``sent_at``, a plain ``intent`` and valid ``slots``. A turn
that arrives in idle or closing mode starts an *exchange*. After a purchase request, the exchange
merges the shopper's follow-ups and prompts once for each missing required slot, then ends in a
refined search. Context is scoped to one exchange, which has at most five turns.
"""

from datetime import timedelta
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    explode,
    expr,
    format_string,
    lit,
    posexplode,
    transform,
    translate,
)

from counterhand.functions import bounds, slots
from counterhand.operators.requests import MODEL_LABEL
from counterhand.operators.session_scan import TURN_ORDER, scan_sessions
from counterhand.operators.skew import number_rows

# The slots required for a purchase, in prompting order, and the prompt template.
REQUIRED_SLOTS = ("brand", MODEL_LABEL, "colour")
SLOT_PROMPT = "Is there any specific %s in which you want the %s or anything will do?"

# The intents that drive state transitions; the empty string represents all others.
_INTENTS = ("", "buy_info", "comparison_info", "yes", "bye", "no")


class DialogueState(NamedTuple):
    """The state of a dialogue after a turn."""

    action: str = "route"
    mode: str = "idle"
    depth: int = 0  # Turns since the exchange started.
    merges: bool = (
        True  # Whether this turn's slots and bounds are merged into the context.
    )
    unasked: tuple[str, ...] = ()  # Missing required slots not yet prompted for.


def _start_exchange(mode: str, intent: str, labels: set[str]) -> DialogueState:
    if intent == "buy_info":
        missing = tuple(label for label in REQUIRED_SLOTS if label not in labels)
        return DialogueState("search", "after_buy", unasked=missing)
    if intent == "comparison_info" and MODEL_LABEL not in labels:
        return DialogueState("ask_models", "await_models")
    if intent in ("yes", "bye"):
        return DialogueState("offer_help", "closing")
    if intent == "no" and mode == "closing":
        return DialogueState("goodbye")
    return DialogueState("route")


def advance_state(state: DialogueState, intent: str, labels: set[str]) -> DialogueState:
    """Return the next state, given a turn's intent and slot labels."""
    if state.mode in ("idle", "closing"):
        return _start_exchange(state.mode, intent, labels)
    depth = state.depth + 1
    if state.mode == "await_models":
        return DialogueState("compare", "idle", depth)
    # In reply to a slot prompt, "no" means no preference.
    should_merge = intent != "no" or state.mode == "after_buy"
    missing = [
        label for label in state.unasked if not (should_merge and label in labels)
    ]
    if not missing:
        return DialogueState("refine", "idle", depth, should_merge)
    ask_action = f"ask_{missing[0]}"
    return DialogueState(
        ask_action, ask_action, depth, should_merge, tuple(missing[1:])
    )


def _build_transition_table() -> tuple[list[DialogueState], list[list[int]]]:
    """Return all reachable states and their transitions, indexed by ``_encode_turn_symbol``."""
    symbols = [
        (
            intent,
            {label for label, is_present in zip(REQUIRED_SLOTS, flags) if is_present},
        )
        for intent, *flags in product(_INTENTS, *[(False, True)] * len(REQUIRED_SLOTS))
    ]
    states, transitions = [DialogueState()], []
    while len(transitions) < len(states):
        successors = [
            advance_state(states[len(transitions)], *symbol) for symbol in symbols
        ]
        states += [state for state in dict.fromkeys(successors) if state not in states]
        transitions.append([states.index(state) for state in successors])
    return states, transitions


def _encode_turn_symbol() -> Column:
    """Encode a turn's inputs to ``advance_state`` as a single integer."""
    cases = " ".join(
        f"WHEN '{intent}' THEN {code}" for code, intent in enumerate(_INTENTS)
    )
    symbol = f"CASE intent {cases} ELSE 0 END"
    for label in REQUIRED_SLOTS:
        symbol = f"2 * ({symbol}) + int(array_contains(slots.label, '{label}'))"
    return expr(symbol)


def replay_sessions(turns: DataFrame, timeout: timedelta | None = None) -> DataFrame:
    """Replay every session from its first turn, dropping turns without a session.

    Adds ``turn_no``, ``action``, ``mode``, the exchange's ``opening_turn_id`` and its running
    ``n_turns``. ``slots`` and, if present, ``bounds`` are replaced with their accumulated values
    after the turn. Inactivity longer than ``timeout`` resets the session state.
    """
    states, transitions = _build_transition_table()
    outcomes = ", ".join(
        f"struct('{s.action}' action, '{s.mode}' mode, {s.depth} depth)" for s in states
    )
    merge_flags = f"array({', '.join(str(s.merges) for s in states)})"
    session_turns = turns.filter("session_id IS NOT NULL").withColumn(
        "symbol", _encode_turn_symbol()
    )
    history_columns = [
        name for name in ("turn_id", "slots", "bounds") if name in turns.columns
    ]
    with_outcomes = (
        scan_sessions(
            session_turns,
            transitions,
            timeout,
            [s.depth for s in states],
            history_columns,
        )
        .withColumn("outcome", expr(f"array({outcomes})[state]"))
        .withColumn(
            "merged", expr(f"filter(recent, turn -> {merge_flags}[turn.state])")
        )
        .selectExpr(*turns.columns, "turn_no", "outcome.*", "recent", "merged")
    )

    slot_history = transform("merged", lambda turn: turn.slots)
    context_columns = {
        "slots": aggregate(slot_history, array().cast(slots.SLOTS), slots.merge_slots),
        "opening_turn_id": expr("recent[0].turn_id"),
        "n_turns": expr("depth + 1"),
    }
    if "bounds" in turns.columns:
        latest = "try_element_at(filter(merged, it -> it.bounds.{0} IS NOT NULL), -1).bounds.{0}"
        context_columns["bounds"] = bounds.build_bounds(
            lambda attr: expr(latest.format(attr))
        )
    return with_outcomes.withColumns(context_columns).drop("depth", "recent", "merged")


def summarise_sessions(replayed: DataFrame) -> DataFrame:
    """Return one row per replayed session with its action counts and final state."""
    aggregations = [
        "count(*) AS n_turns",
        "count_if(action = 'search') AS n_searches",
        "count_if(startswith(action, 'ask_')) AS n_questions",
        "count_if(action = 'refine') AS n_refined",
        "count_if(action = 'compare') AS n_compared",
        "count_if(action = 'goodbye') AS n_goodbyes",
        "max_by(mode, turn_no) AS final_mode",
        "max_by(slots, turn_no) AS final_slots",
    ]
    sessions = replayed.groupBy("session_id").agg(*map(expr, aggregations))
    return sessions.withColumn("final_slots", slots.format_slots("final_slots"))


def with_previous_turn(turns: DataFrame) -> DataFrame:
    """Add ``turn_no``, ``prev_intent``, ``prev_slots`` and ``follows_buy`` within each session."""
    session_turns = turns.filter("session_id IS NOT NULL")
    numbered = number_rows(
        session_turns, "session_id", TURN_ORDER, previous=["intent", "slots"]
    )
    return numbered.selectExpr(
        "* EXCEPT (ord)",
        "ord + 1 AS turn_no",
        "prev_intent <=> 'buy_info' AS follows_buy",
    )


def carry_over_slots(turns: DataFrame) -> DataFrame:
    """Merge each follow-up turn's slots into those of the preceding purchase request.

    Returns one row per ``turn_id``, ``label`` and position ``ord``; ``carried`` marks inherited
    values.
    """
    return (
        with_previous_turn(turns)
        .filter("follows_buy")
        .withColumn("merged", slots.merge_slots("prev_slots", "slots"))
        .select(
            "turn_id",
            "slots",
            explode(slots.as_map("merged")).alias("label", "entries"),
        )
        .selectExpr(
            "turn_id",
            "label",
            "posexplode(entries) AS (ord, value)",
            "NOT array_contains(slots.label, label) AS carried",
        )
        .withColumn("value", slots.plain("value"))
    )


def product_type() -> Column:
    """Return the product type in a request's ``slots``, defaulting to "product"."""
    return coalesce(
        slots.plain(slots.get_first_slot_value("slots", "product_type")), lit("product")
    )


def find_missing_slots(requests: DataFrame) -> DataFrame:
    """Return a row per request and missing required ``slot``, with ``priority`` and ``prompt``."""
    required = posexplode(lit(list(REQUIRED_SLOTS))).alias("position", "slot")
    prompt = format_string(SLOT_PROMPT, translate("slot", "_", " "), "product_type")
    return (
        requests.select("turn_id", "slots", product_type().alias("product_type"))
        .select("*", required)
        .filter("NOT array_contains(slots.label, slot)")
        .select(
            "turn_id", "slot", expr("position + 1 AS priority"), prompt.alias("prompt")
        )
    )
