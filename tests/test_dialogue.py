"""Tests for dialogue rules and sessions that span many partitions. All turns are synthetic."""

import random
from decimal import Decimal

import pytest
from counterhand.operators.dialogue import REQUIRED_SLOTS, replay_sessions
from counterhand.operators.requests import clean_turns
from counterhand.plans import dialogue
from counterhand.sources.tables import read_raw_table
from tests.support import at, collect_sorted_rows, write_tables

BRAND = ("brand", "Velnor")
MODEL = ("product_name", "Oddbook")
COLOUR = ("colour", "Red")


def test_session_follows_state_transitions(spark, tmp_path):
    steps = [
        ("Buy_info", [COLOUR], "search", "after_buy", "colour=red"),
        ("no", [("colour", "Blue")], "ask_brand", "ask_brand", "colour=blue"),
        ("no", [BRAND], "ask_product_name", "ask_product_name", "colour=blue"),
        ("Buy_info", [], "refine", "idle", "colour=blue"),
        ("no", [], "route", "idle", ""),
        ("Comparison_info", [BRAND], "ask_models", "await_models", "brand=velnor"),
        ("no", [MODEL], "compare", "idle", "brand=velnor;product_name=oddbook"),
        ("Comparison_info", [MODEL], "route", "idle", "product_name=oddbook"),
        ("Bye", [], "offer_help", "closing", ""),
        ("Buy_info", [MODEL], "search", "after_buy", "product_name=oddbook"),
        (
            None,
            [BRAND],
            "ask_colour",
            "ask_colour",
            "brand=velnor;product_name=oddbook",
        ),
        ("no", [COLOUR], "refine", "idle", "brand=velnor;product_name=oddbook"),
        ("yes", [], "offer_help", "closing", ""),
        ("no", [], "goodbye", "idle", ""),
    ]
    turns = [(n, 1, at(n), at(-n), *step[:2]) for n, step in enumerate(steps)]
    replayed_df = dialogue.dialogue_replay(
        spark, write_tables(tmp_path, {"guided_turns": turns})
    )
    assert [row[2:] for row in collect_sorted_rows(replayed_df)] == [
        step[2:] for step in steps
    ]


def test_generates_reply_for_every_turn(spark, tmp_path):
    prompt_template = (
        "Is there any specific {} in which you want the laptop or anything will do?"
    )
    steps = [
        ("Greetings", [], "greet", None, "Hello"),
        ("Buy_info", [("product_type", "Laptop")], "search", 3, "laptop"),
        (
            "yes",
            [BRAND],
            "ask_product_name",
            None,
            prompt_template.format("product name"),
        ),
        ("no", [], "ask_colour", None, prompt_template.format("colour")),
        ("yes", [COLOUR], "refine", 1, "laptop velnor red"),
        ("Comparison_info", [], "ask_models", None, "models"),
        ("yes", [BRAND], "compare", 0, "compare"),
        ("Price_info", [BRAND], "price", 2, "velnor"),
        ("Bye", [], "offer_help", None, "anything else"),
        ("no", [], "goodbye", None, "Goodbye"),
    ]
    tables = {
        "guided_turns": [
            (n, 1, at(n), at(n), *step[:2]) for n, step in enumerate(steps)
        ],
        "listings": list(
            enumerate(["Velnor Laptop Red", "Velnor Laptop", "Quorix Laptop Red"])
        ),
    }
    replies = collect_sorted_rows(
        dialogue.dialogue_replies(spark, write_tables(tmp_path, tables))
    )
    assert [row[3:5] for row in replies] == [step[2:4] for step in steps]
    assert all(step[4] in row[5] for row, step in zip(replies, steps))


def random_turns(n_turns: int) -> list[tuple]:
    """Generate skewed turns: about half belong to one session, and many share a timestamp."""
    rng = random.Random(5)
    intents = ["Buy_info"] * 4 + ["no"] * 2 + ["Comparison_info", "yes", "Q_A", None]
    turns = []
    for turn_id in rng.sample(range(10 * n_turns), n_turns):
        sent_minute = rng.randrange(n_turns // 20) * 15 + rng.choice([0, 0, 1]) * 16
        delay = rng.choice([-3, 0, 0, 0, 5, 10, 11])
        slots = [
            (label, f"v{turn_id}") for label in REQUIRED_SLOTS if rng.random() < 0.3
        ]
        session_id = 7 if rng.random() < 0.5 else rng.randrange(15)
        turns.append(
            (
                turn_id,
                session_id,
                at(sent_minute),
                at(sent_minute + delay),
                rng.choice(intents),
                slots,
            )
        )
    return turns


@pytest.mark.usefixtures("like_a_cluster")
def test_state_propagates_across_partitions(spark, tmp_path):
    """Fully specified requests alternate between two states, so no partition can infer its own."""
    turns = [
        (n, 1, at(0), at(0), "Buy_info", [BRAND, MODEL, COLOUR]) for n in range(1001)
    ]
    replayed_df = dialogue.dialogue_replay(
        spark, write_tables(tmp_path, {"guided_turns": turns})
    )
    expected = [(n, "refine" if n % 2 else "search") for n in range(1001)]
    assert collect_sorted_rows(replayed_df.select("turn_id", "action")) == expected


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "n_turns", [10, 600], ids=["exchanges span slices", "long slices"]
)
def test_replay_shuffles_once_and_preserves_dialogue_state(
    spark, tmp_path, rows_shuffled, n_turns
):
    def make_turn(n: int) -> tuple:
        bounds = [("price", "below", Decimal(n), None)] if n % 5 != 4 else []
        return (
            n,
            1,
            at(n),
            at(n),
            "no" if n % 5 == 3 else "Buy_info",
            [("os_spec", f"{n}")],
            bounds,
        )

    data_dir = write_tables(
        tmp_path, {"guided_turns": [*map(make_turn, range(n_turns))]}
    )
    rows_shuffled()
    replayed_df = replay_sessions(
        clean_turns(read_raw_table(spark, data_dir, "guided_turns"))
    )
    state_df = replayed_df.selectExpr(
        "turn_id", "opening_turn_id", "slots.value", "bounds.price.hi"
    )
    assert collect_sorted_rows(state_df) == [
        (n, n - n % 5, [f"{n - (n % 5 == 3)}"], n - max(n % 5 - 2, 0))
        for n in range(n_turns)
    ]
    assert rows_shuffled() == n_turns
