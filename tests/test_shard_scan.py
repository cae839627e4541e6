"""Compare shard scans with cell aggregation for broad searches. All products are synthetic."""

import random
from decimal import Decimal
from itertools import combinations

import pytest

from counterhand.operators import catalog, search, shard_scan, summaries
from counterhand.operators.keyword_index import KeywordIndex
from tests.support import arrow_table, collect_sorted_rows
from tests.test_search import (
    LIMITS,
    REQUESTS_SCHEMA,
    WORDS,
    random_listing,
    random_request,
)
from tests.test_search_volume import NO_BOUNDS, build_index

SUMMARIES = {
    "count": summaries.match_count(),
    "cheapest": summaries.cheapest_offer(),
    "shortlist": summaries.cheapest_offers(3),
    "range": summaries.price_range(),
    "options": summaries.available_options(),
}


def build_sharded_and_unsharded_indexes(spark, listings) -> list[KeywordIndex]:
    parsed_df = catalog.parse_listings(
        spark.createDataFrame(arrow_table("listings", listings))
    )
    return [
        KeywordIndex(parsed_df, listings_per_shard) for listings_per_shard in (5, 10**6)
    ]


@pytest.mark.parametrize("name", SUMMARIES)
def test_shard_scan_matches_cell_aggregation(spark, monkeypatch, name):
    monkeypatch.setattr(shard_scan, "SEARCHES_PER_TASK", 25)
    rng = random.Random(8)
    specs = [None, "", "With Red Blue Keys", *WORDS]
    listings = [
        (
            x["id"],
            x["title"],
            None,
            None,
            *(f"{x[a]}" for a in LIMITS),
            rng.choice(specs),
            colour,
        )
        for listing_id, colour in enumerate([None, " ", " Red", "red", "Blue"] * 60)
        for x in [random_listing(rng, listing_id)]
    ]
    requests = [random_request(rng, request_id) for request_id in range(400)]
    edge_case_terms = [
        [""],
        ["laptop "],
        [" red"],
        ["red", None],
        ["blue keys"],
        ["laptop with"],
    ] * 2
    requests += [
        (400 + n + n // 6, terms, NO_BOUNDS) for n, terms in enumerate(edge_case_terms)
    ]
    requests_df = spark.createDataFrame(requests, REQUESTS_SCHEMA).selectExpr(
        "*", "id % 2 = 0 AS in_specs"
    )
    scanned, aggregated = (
        collect_sorted_rows(
            search.summarise(
                requests_df, ["id"], index, SUMMARIES[name], task_cells=80
            ).select("id", *SUMMARIES[name].columns)
        )
        for index in build_sharded_and_unsharded_indexes(
            spark, [*listings, (300, None), (301, " ")]
        )
    )
    assert scanned == aggregated and sum(row[1] is not None for row in scanned) > 200


@pytest.mark.usefixtures("like_a_cluster")
def test_broad_searches_do_not_shuffle_a_row_for_each_match(spark, rows_shuffled):
    words = [f"word{n}" for n in range(9)]
    n_listings = 3_000
    index = build_index(
        spark, [(n, " ".join(words), None, None, str(n)) for n in range(n_listings)]
    )
    requests = [
        (
            n,
            list(terms),
            (("below", Decimal(10 * n), Decimal(10 * n)), None, None, None),
        )
        for n, terms in enumerate(combinations(words, 4), 1)
    ]
    requests_df = spark.createDataFrame(requests, REQUESTS_SCHEMA)
    rows_shuffled()
    result_df = search.summarise(requests_df, ["id"], index, summaries.price_range())
    assert collect_sorted_rows(
        result_df.select("id", "n_matches", "min_price", "max_price")
    ) == [(n, 10 * n, 0, 10 * n - 1) for n, *_ in requests]
    assert rows_shuffled() < len(words) * n_listings


def test_nearest_listing_is_selected_even_without_options(spark):
    listings = [
        (1, "laptop", None, None, "100"),
        (2, "laptop", None, None, "200", "14 inch"),
    ]
    requests = [
        (n, ["laptop"], (("around", *[Decimal(n)] * 2), *[None] * 3))
        for n in (110, 190)
    ]
    requests_df = spark.createDataFrame(requests, REQUESTS_SCHEMA)
    for index in build_sharded_and_unsharded_indexes(spark, listings):
        result_df = search.summarise(
            requests_df, ["id"], index, SUMMARIES["options"], task_cells=1
        )
        assert collect_sorted_rows(result_df.select("id", "value")) == [
            (110, None),
            (190, "14.00"),
        ]


@pytest.mark.parametrize("most, longest", [(3, " 1 2 "), (2, " red laptop x123 ")])
def test_sharded_titles_are_encoded_as_term_ids_only_within_term_limit(
    spark, monkeypatch, most, longest
):
    sharded_titles = []
    original_deal = shard_scan.deal

    def deal_spy(*args):
        searches_df, listings_df = original_deal(*args)
        sharded_titles.extend(
            row.title_words for row in listings_df.select("title_words").collect()
        )
        return searches_df, listings_df

    monkeypatch.setattr(shard_scan, "deal", deal_spy)
    monkeypatch.setattr(shard_scan, "MAX_NUMBERED_TERMS", most)
    listings = [
        (1, "Red Laptop X123", None, None, "10"),
        (2, "Laptop Red", None, None, "20"),
    ]
    parsed_df = catalog.parse_listings(
        spark.createDataFrame(arrow_table("listings", listings))
    )
    term_lists = [["laptop"], ["red laptop", "laptop"], ["x123 red"]]
    requests_df = spark.createDataFrame(
        [(n, terms, NO_BOUNDS) for n, terms in enumerate(term_lists)], REQUESTS_SCHEMA
    )
    result_df = search.summarise(
        requests_df, ["id"], KeywordIndex(parsed_df, 5), summaries.price_range()
    )
    expected = [(0, 2, 20), (1, 1, 10), (2, None, None)]
    assert (
        collect_sorted_rows(result_df.select("id", "n_matches", "max_price"))
        == expected
    )
    assert max(sharded_titles, key=len) == longest
