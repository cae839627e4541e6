"""Tests for the number of rows a search shuffles. All products are synthetic."""

from decimal import Decimal

import pytest

from counterhand.artifacts import Artifacts
from counterhand.operators import catalog, key_filter, search, summaries
from counterhand.operators.key_filter import KeyBloomFilter
from counterhand.operators.keyword_index import KeywordIndex, with_search_columns
from counterhand.sources.storage import store
from tests.support import arrow_table, collect_sorted_rows, write_tables
from tests.test_search import REQUESTS_SCHEMA

NO_BOUNDS = (None,) * 4


def build_index(spark, listings) -> KeywordIndex:
    parsed_df = catalog.parse_listings(
        spark.createDataFrame(arrow_table("listings", listings))
    )
    index = KeywordIndex(parsed_df)
    assert index.listings.count() == len(listings)
    return index


@pytest.mark.usefixtures("like_a_cluster")
def test_listing_is_shuffled_once_for_all_requests_for_its_model(spark, rows_shuffled):
    words = [f"word{n}" for n in range(20)]
    index = build_index(
        spark, [(n, " ".join([f"model{n % 20}", *words])) for n in range(2_000)]
    )
    requests = [(n, [f"model{n % 20}", words[n // 20]], False) for n in range(400)]
    anchored = index.anchor(
        spark.createDataFrame(
            requests, "keywords_id long, terms array<string>, in_specs boolean"
        )
    )
    rows_shuffled()
    assert index.match(anchored).count() == 400 * 100
    assert rows_shuffled() < 2 * 2_000


def test_bloom_filter_stays_selective_with_more_keys_than_buckets(spark):
    n_keys = 2 * key_filter.N_BUCKETS
    bloom_filter = KeyBloomFilter(spark.range(n_keys), ["id"])
    assert bloom_filter.apply(spark.range(n_keys)).count() == n_keys
    assert bloom_filter.apply(spark.range(n_keys, 2 * n_keys)).count() < n_keys / 200


def test_matches_include_only_requested_columns(spark):
    index = build_index(spark, [(1, "Velnor Oddbook"), (2, "Quorix Evenbook")])
    requests_df = spark.createDataFrame([(7, ["oddbook"], NO_BOUNDS)], REQUESTS_SCHEMA)
    assert collect_sorted_rows(
        search.find_matches(requests_df, ["id"], index, ["title"])
    ) == [(7, "Velnor Oddbook")]


def test_equivalent_criteria_share_a_compact_search_id(spark):
    term_lists = [["velnor", "red"], ["red", "velnor", "red"], ["red"]]
    requests_df = spark.createDataFrame(
        [(n, terms, NO_BOUNDS) for n, terms in enumerate(term_lists)], REQUESTS_SCHEMA
    )
    _, keywords_ids, criteria_ids = zip(
        *collect_sorted_rows(
            search._with_search_ids(requests_df).select(
                "id", "keywords_id", "criteria_id"
            )
        )
    )
    assert criteria_ids[0] == criteria_ids[1] != criteria_ids[2]
    assert set(map(len, keywords_ids + criteria_ids)) == {16}


def test_stored_catalog_is_indexed_without_a_full_shuffle(
    spark, tmp_path, rows_shuffled
):
    listings = [(n, "Quorix Evenbook" if n else "Velnor Oddbook") for n in range(2_000)]
    parsed_df = catalog.parse_listings(
        spark.createDataFrame(arrow_table("listings", listings))
    )
    stored_df = store(with_search_columns(parsed_df), f"{tmp_path}/catalog")
    rows_shuffled()
    index = KeywordIndex(stored_df)
    assert (
        index.listings.count() == len(listings) and rows_shuffled() < len(listings) / 10
    )
    requests_df = spark.createDataFrame([(7, ["oddbook"], NO_BOUNDS)], REQUESTS_SCHEMA)
    assert collect_sorted_rows(
        search.find_matches(requests_df, ["id"], index, ["title"])
    ) == [(7, "Velnor Oddbook")]


def test_large_batch_of_broad_searches_avoids_cross_join_with_prices(
    spark, tmp_path, rows_shuffled
):
    listings = [(n, "Laptop", None, None, str(n)) for n in range(2_000)]
    data_dir = write_tables(tmp_path / "in", {"listings": listings})
    index = (
        Artifacts(spark, f"{tmp_path}/shop")
        .build(data_dir, ["catalog_index"])
        .keyword_index()
    )
    budgets = range(2, 1_200)
    requests = [
        (n, ["laptop"], (("below", *[Decimal(n)] * 2), *[None] * 3)) for n in budgets
    ]
    requests_df = spark.createDataFrame(requests, REQUESTS_SCHEMA)
    rows_shuffled()
    result_df = search.summarise(
        requests_df, ["id"], index, summaries.cheapest_offers(2)
    )
    assert collect_sorted_rows(
        result_df.select("id", "n_matches", "offers.listing_id")
    ) == [(n, n, [0, 1]) for n in budgets]
    assert rows_shuffled() < 10 * (len(listings) + len(requests))
