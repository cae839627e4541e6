"""Tests for the shuffle volume of search matches. All products are synthetic."""

import re
from decimal import Decimal

import pytest

from counterhand.operators import keyword_index
from counterhand.plans import search
from tests.support import at, executed_plan, collect_sorted_rows, write_tables

N_LISTINGS, N_TURNS = 200, 150
N_MATCHES = N_LISTINGS * N_TURNS

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def shop(data_dir, intent: str) -> str:
    """Write tables in which each turn has a distinct price limit that all listings satisfy."""
    listings = [
        (n, "Oddbook", None, None, str(n), f"{n} inch") for n in range(N_LISTINGS)
    ]
    slots = [("product_name", "Oddbook")]
    turns = [
        (
            n,
            None,
            at(0),
            at(0),
            intent,
            slots,
            [("price", "below", Decimal(1_000 + n), None)],
        )
        for n in range(N_TURNS)
    ]
    return write_tables(data_dir, {"listings": listings, "guided_turns": turns})


def test_model_search_shuffles_matches_once(spark, tmp_path, rows_shuffled):
    rows_shuffled()
    actual = collect_sorted_rows(search.model_search(spark, shop(tmp_path, "buy_info")))
    assert rows_shuffled() < 1.5 * N_MATCHES
    assert actual == [
        (t, n, "Oddbook", n) for t in range(N_TURNS) for n in range(N_LISTINGS)
    ]


def test_price_lookup_computes_range_without_extra_shuffle(
    spark, tmp_path, rows_shuffled
):
    rows_shuffled()
    actual = collect_sorted_rows(
        search.price_lookup(spark, shop(tmp_path, "price_info"))
    )
    assert rows_shuffled() < 1.5 * N_MATCHES
    assert actual == [
        (t, n, "oddbook", n, 0, N_LISTINGS - 1)
        for t in range(N_TURNS)
        for n in range(N_LISTINGS)
    ]


def test_spec_lookup_does_not_checkpoint_titles(
    spark, tmp_path, rows_shuffled, monkeypatch
):
    checkpointed_cols = set()
    original_checkpoint = keyword_index.checkpoint
    monkeypatch.setattr(
        keyword_index,
        "checkpoint",
        lambda df: checkpointed_cols.update(df.columns) or original_checkpoint(df),
    )
    rows_shuffled()
    actual = collect_sorted_rows(
        search.spec_lookup(spark, shop(tmp_path, "specs_info"))
    )
    assert (
        rows_shuffled() < 1.5 * N_MATCHES
        and "size" in checkpointed_cols
        and "title" not in checkpointed_cols
    )
    assert actual == [
        (t, n, "size", f"{n} inch") for t in range(N_TURNS) for n in range(N_LISTINGS)
    ]


def test_spec_options_reuses_join_partitioning_for_ranking(
    spark, tmp_path, rows_shuffled
):
    rows_shuffled()
    actual = collect_sorted_rows(
        search.spec_options(spark, shop(tmp_path, "specs_info"))
    )
    assert rows_shuffled() < 2.5 * N_MATCHES
    assert actual == sorted(
        (t, "size", f"{n}.00", 1) for t in range(N_TURNS) for n in range(N_LISTINGS)
    )


def test_message_search_drops_criteria_before_joining_results(spark, tmp_path):
    tables = {
        "listings": [(4, "Velnor Oddbook", None, None, "90")],
        "gazetteer": [("brand", "Velnor")],
        "messages": [
            (1, 1, at(0), at(0), "a Velnor for Rs 90"),
            (2, 1, at(0), at(0), "hello"),
        ],
    }
    result_df = search.message_search(spark, write_tables(tmp_path, tables))
    assert not re.search(
        r"Project \[message_id#.*\b(terms|bounds)#", executed_plan(result_df)
    )
    assert collect_sorted_rows(result_df) == [(1, 1, 1, 1, 4, 90)]
