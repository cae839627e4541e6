"""Tests comparing catalog search with a full-scan reference. All products are synthetic."""

import random
from collections import Counter
from decimal import Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from counterhand.artifacts import Artifacts
from counterhand.functions.bounds import BOUND, OPS
from counterhand.functions.dominance import search_boxes
from counterhand.functions.quantities import ATTRIBUTES
from counterhand.operators import catalog, search, summaries
from counterhand.operators.cell_grid import CellGrid
from counterhand.operators.keyword_index import KeywordIndex, with_search_columns
from counterhand.operators.stored_index import StoredIndex, write_index
from counterhand.plans import catalog as catalog_jobs
from counterhand.plans import search as search_jobs
from counterhand.plans.sql import render_job_sql
from counterhand.sources.storage import store
from tests.support import (
    arrow_table,
    query_duckdb,
    at,
    collect_sorted_rows,
    write_tables,
)

WORDS = ["velnor", "quorix", "red", "blue", "k5", "k7", "edge"]
LIMITS = {"price": 4000, "size": 6, "ram": 4, "weight": 9}
BOUNDS_SCHEMA = ", ".join(f"{attr}: {BOUND}" for attr in ATTRIBUTES)
REQUESTS_SCHEMA = f"id long, terms array<string>, bounds struct<{BOUNDS_SCHEMA}>"


def random_listing(rng: random.Random, listing_id: int) -> dict:
    attributes = {
        attr: None if rng.random() < 0.1 else rng.randrange(limit)
        for attr, limit in LIMITS.items()
    }
    return {
        "id": listing_id,
        "title": " ".join([*rng.sample(WORDS, 4), "laptop"]),
        **attributes,
    }


def random_request(rng: random.Random, request_id: int) -> tuple:
    def random_bound(limit: int) -> tuple:
        op = rng.choice(OPS)
        lo, hi = sorted(Decimal(rng.randrange(-2, 2 * limit + 2)) / 2 for _ in range(2))
        return op, lo, hi if op == "range" else lo

    terms = rng.sample(
        [*WORDS, "laptop", "red blue", "k5 laptop", "absent"], rng.randrange(3)
    )
    probabilities = {"price": 0.7, "size": 0.3, "ram": 0.3, "weight": 0.3}
    bounds = [
        random_bound(limit) if rng.random() < probabilities[a] else None
        for a, limit in LIMITS.items()
    ]
    return request_id, terms, tuple(bounds)


def reference_search(
    listings: list[dict], terms: list[str], bounds: tuple
) -> list[dict]:
    filters = [(attr, *bound) for attr, bound in zip(LIMITS, bounds) if bound]
    if not terms and not filters:
        return []
    matches = [
        x for x in listings if all(f" {term} " in f" {x['title']} " for term in terms)
    ]
    for attr, op, lo, hi in filters:
        matches = [
            x for x in matches if x[attr] is not None and passes(x[attr], op, lo, hi)
        ]
    for attr, op, target, _ in filters:
        if op == "around" and matches:
            _, nearest = min((abs(x[attr] - target), x[attr]) for x in matches)
            matches = [x for x in matches if x[attr] == nearest]
    return sorted(matches, key=lambda x: (x["price"] is None, x["price"], x["id"]))


def passes(value: int, op: str, lo: Decimal, hi: Decimal) -> bool:
    if op == "range":
        return lo < value < hi
    return {
        "above": value > lo,
        "below": value < lo,
        "equal": value == lo,
        "around": True,
    }[op]


@pytest.fixture(scope="module")
def workload(spark):
    """Return an index with small shards, random requests and each request's expected matches."""
    rng = random.Random(4)
    listings = [random_listing(rng, listing_id) for listing_id in range(600)]
    requests = [random_request(rng, request_id) for request_id in range(800)]
    requests += [(request_id, *requests[0][1:]) for request_id in range(800, 1200)]
    raw_rows = [
        (x["id"], x["title"], None, None, *(str(x[a]) for a in LIMITS))
        for x in listings
    ]
    catalog_df = catalog.parse_listings(
        spark.createDataFrame(arrow_table("listings", raw_rows))
    )
    requests_df = spark.createDataFrame(requests, REQUESTS_SCHEMA)
    expected = {
        request_id: reference_search(listings, *criteria)
        for request_id, *criteria in requests
    }
    return KeywordIndex(catalog_df, listings_per_shard=70), requests_df, expected


@pytest.mark.usefixtures("like_a_cluster")
def test_find_matches_returns_all_matches(workload):
    index, requests_df, expected = workload
    matches_df = search.find_matches(requests_df, ["id"], index).select(
        "id", "listing_id"
    )
    expected_pairs = [
        (request_id, x["id"])
        for request_id, matches in expected.items()
        for x in matches
    ]
    assert collect_sorted_rows(matches_df) == sorted(expected_pairs)


@pytest.mark.parametrize(
    "common_share", [0, 0.57, 1], ids=["no", "some", "all postings"]
)
def test_stored_index_matches_reference(workload, tmp_path, common_share):
    index, requests_df, expected = workload
    catalog_df = store(with_search_columns(index.catalog), f"{tmp_path}/catalog")
    write_index(catalog_df, f"{tmp_path}/index", common_share)
    stored_index = StoredIndex(catalog_df, f"{tmp_path}/index", listings_per_shard=70)
    matches_df = search.find_matches(requests_df, ["id"], stored_index).select(
        "id", "listing_id"
    )
    assert collect_sorted_rows(matches_df) == sorted(
        (n, x["id"]) for n, matches in expected.items() for x in matches
    )


@pytest.mark.parametrize("max_kept", [3, 1_000], ids=["no room", "room"])
def test_cached_cells_match_reference_across_batches(workload, tmp_path, max_kept):
    index, requests_df, expected = workload
    catalog_df = store(with_search_columns(index.catalog), f"{tmp_path}/catalog")
    write_index(catalog_df, f"{tmp_path}/index", 0.57)
    stored_index = StoredIndex(catalog_df, f"{tmp_path}/index", max_kept=max_kept)
    for start_id, n_offers in [(0, 3), (200, 3), (400, 3), (600, 1)]:
        batch_df = requests_df.filter(col("id").between(start_id, start_id + 199))
        summary_df = search.summarise(
            batch_df, ["id"], stored_index, summaries.cheapest_offers(n_offers)
        )
        assert collect_sorted_rows(
            summary_df.select("id", "n_matches", "offers.listing_id")
        ) == [
            (
                n,
                len(expected[n]) or None,
                [x["id"] for x in expected[n][:n_offers]] or None,
            )
            for n in range(start_id, start_id + 200)
        ]


def test_repeated_broad_request_skips_catalog_scan(spark, tmp_path, rows_read):
    listings = [
        (n, f"Make{n % 100} Thin Laptop", None, None, str(n % 50)) for n in range(5_000)
    ]
    data_dir = write_tables(tmp_path / "in", {"listings": listings})
    index = (
        Artifacts(spark, f"{tmp_path}/shop")
        .build(data_dir, ["catalog_index"])
        .keyword_index()
    )

    def count_matches(budget: int, *terms: str) -> list[int | None]:
        bounds = ("below", Decimal(budget), Decimal(budget)), None, None, None
        batch_df = spark.createDataFrame(
            [(n, [term], bounds) for n, term in enumerate(terms)], REQUESTS_SCHEMA
        )
        summary_df = search.summarise(batch_df, ["id"], index, summaries.match_count())
        return [row.n_matches for row in sorted(summary_df.collect())]

    assert count_matches(10, "laptop") == [1_000]
    assert count_matches(10, "laptop thin") == [None]
    assert count_matches(20, "laptop") == [2_000]
    assert rows_read("shop/catalog")[0] >= len(listings)
    assert count_matches(30, "laptop", "laptop thin", "make7") == [3_000, None, 50]
    total_rows, index_rows, cell_rows = rows_read(
        "shop/catalog", "catalog/_index", "/cells-"
    )
    assert total_rows == index_rows < len(listings) / 4 and cell_rows == 50


def test_index_is_built_on_demand_and_invalidated_by_catalog_rebuild(spark, tmp_path):
    old_dir, new_dir = (
        write_tables(tmp_path / name, {"listings": [(1, name)]})
        for name in ("old", "new")
    )
    artifacts = Artifacts(spark, f"{tmp_path}/shop").build(old_dir, ["catalog"])
    assert not artifacts.has("catalog_index")
    assert isinstance(
        artifacts.complete(old_dir, ["catalog_index"]).keyword_index(), StoredIndex
    )
    assert not artifacts.build(new_dir, ["catalog"]).has("catalog_index")


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("pairs", [300, 10**9], ids=["with grids", "without grids"])
class TestSummaries:
    def test_cheapest_offers(self, workload, pairs):
        index, requests_df, expected = workload
        summary_df = search.summarise(
            requests_df, ["id"], index, summaries.cheapest_offers(3), pairs, 9
        )
        assert collect_sorted_rows(
            summary_df.select("id", "n_matches", "offers.listing_id", "max_price")
        ) == [
            (
                request_id,
                len(matches) or None,
                [x["id"] for x in matches[:3]] or None,
                max(
                    (x["price"] for x in matches if x["price"] is not None),
                    default=None,
                ),
            )
            for request_id, matches in expected.items()
        ]

    def test_cheapest_offer(self, workload, pairs):
        index, requests_df, expected = workload
        summary_df = search.summarise(
            requests_df, ["id"], index, summaries.cheapest_offer(), pairs
        )
        cheapest_df = summary_df.filter("n_matches > 0").select(
            "id", "cheapest_id", "price_amount"
        )
        assert collect_sorted_rows(cheapest_df) == [
            (request_id, matches[0]["id"], matches[0]["price"])
            for request_id, matches in expected.items()
            if matches
        ]

    def test_options(self, workload, pairs):
        index, requests_df, expected = workload
        summary_df = search.summarise(
            requests_df, ["id"], index, summaries.available_options(), pairs, 50
        )
        expected_counts = Counter(
            (request_id, attr, f"{x[attr]:.2f}")
            for request_id, matches in expected.items()
            for x in matches
            for attr in ("size", "ram")
            if x[attr] is not None
        )
        options_df = summary_df.filter("n_matches > 0").select(
            "id", "attr", "value", "n_matches"
        )
        assert collect_sorted_rows(options_df) == sorted(
            (*option, n) for option, n in expected_counts.items()
        )


@pytest.mark.parametrize("n_axes", [1, 2, 3, 4])
def test_search_boxes_matches_brute_force(n_axes):
    rng = np.random.default_rng(n_axes)
    points = rng.integers(20, size=(300, n_axes))
    weights = rng.integers(9, size=(300, 2))
    low = rng.integers(-8, 14, (200, n_axes))
    order = rng.permutation(300)
    high = low + rng.integers(-1, 30, low.shape)
    totals, (top_k,) = search_boxes(points, low, high, weights, [(order, 4)])
    in_box = ((points >= low[:, None]) & (points <= high[:, None])).all(axis=2)
    assert (totals == in_box @ weights).all()
    assert top_k.tolist() == [
        [*order[mask[order]], -1, -1, -1, -1][:4] for mask in in_box
    ]


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("n_bounds", [2, 3])
def test_grid_row_counts_scale_near_linearly_with_listings_and_requests(
    spark, monkeypatch, n_bounds
):
    input_counts = []
    rows_per_task = []
    original_deal = CellGrid.deal
    original_search = CellGrid.search

    def deal_spy(*args):
        join_sides = original_deal(*args)
        input_counts.extend(df.count() for df in join_sides)
        return join_sides

    def search_spy(*args):
        result_df = original_search(*args).checkpoint()
        rows_per_task.extend(
            n for _, n in result_df.groupBy(spark_partition_id()).count().collect()
        )
        return result_df

    def measure_row_counts(n: int) -> np.ndarray:
        size, ram, weight, *limits = (
            np.random.default_rng(k).permutation(n) for k in range(6)
        )
        indexed_specs = enumerate(zip(size, ram, weight))
        raw_rows = [
            (k, "laptop", None, None, "1", *map(str, values))
            for k, values in indexed_specs
        ]
        catalog_df = catalog.parse_listings(
            spark.createDataFrame(arrow_table("listings", raw_rows))
        )
        requests, expected = [], []
        for k, (min_size, max_weight, min_ram) in enumerate(
            np.transpose(limits).tolist()
        ):
            size_bound = ("above", *[Decimal(min_size)] * 2)
            weight_bound = ("below", *[Decimal(max_weight)] * 2)
            ram_bound = (
                ("range", Decimal(min_ram), Decimal(min_ram + n // 2))
                if n_bounds == 3
                else None
            )
            requests.append(
                (k, ["laptop"], (None, size_bound, ram_bound, weight_bound))
            )
            ram_mask = ((ram > min_ram) & (ram < min_ram + n // 2)) | (
                ram_bound is None
            )
            expected.append(
                (
                    k,
                    np.sum((size > min_size) & (weight < max_weight) & ram_mask)
                    or None,
                )
            )
        input_counts.clear()
        rows_per_task.clear()
        requests = spark.createDataFrame(requests, REQUESTS_SCHEMA)
        index = KeywordIndex(catalog_df)
        summary_df = search.summarise(requests, ["id"], index, summaries.match_count())
        assert collect_sorted_rows(summary_df.select("id", "n_matches")) == expected
        return np.array([sum(input_counts), sum(rows_per_task)])

    monkeypatch.setattr(CellGrid, "deal", deal_spy)
    monkeypatch.setattr(CellGrid, "search", search_spy)
    baseline = measure_row_counts(10_000)
    doubled = measure_row_counts(20_000)
    assert (doubled <= 2.3 * baseline).all() and doubled[1] < 5 * 20_000
    assert max(rows_per_task) < sum(rows_per_task) / 4


def test_candidates_are_limited_to_listings_with_two_rarest_tokens(
    spark, like_a_cluster
):
    brands, colours = (
        [f"{prefix}{n}" for n in range(40)] for prefix in ("brand", "colour")
    )
    pairs = list(product(brands, colours))
    titles = [
        *(f"{brand} {colour} laptop" for brand, colour in pairs),
        " ".join(brands + colours),
    ]
    catalog_df = catalog.parse_listings(
        spark.createDataFrame(arrow_table("listings", enumerate(titles)))
    )
    keyword_sets = [
        *map(list, pairs),
        ["brand3"],
        ["brand0 brand1"],
        ["brand0", "absent"],
        [],
    ]
    keyword_sets_df = spark.createDataFrame(
        [(keywords_id, terms, False) for keywords_id, terms in enumerate(keyword_sets)],
        "keywords_id long, terms array<string>, in_specs boolean",
    )
    index = KeywordIndex(catalog_df, listings_per_shard=30)
    candidates_df = index.candidates(index.anchor(keyword_sets_df))
    assert collect_sorted_rows(candidates_df.select("keywords_id", "listing_id")) == [
        (keywords_id, listing_id)
        for keywords_id, terms in enumerate(keyword_sets)
        for listing_id, title in enumerate(titles)
        if all(f" {term} " in f" {title} " for term in terms)
    ]


def test_keyword_search_treats_values_as_literals(spark, tmp_path):
    titles = [
        "Velnor C++ Kit (16 GB/1 TB)",
        "Velnor Tempered (6 GB/1 TB)",
        "Velnor 6 GB Graphics",
    ]
    data_dir = write_tables(tmp_path, {"listings": list(enumerate(titles))})

    def find_ids(request):
        return [
            row[0]
            for row in collect_sorted_rows(
                catalog_jobs.keyword_search(spark, data_dir, request)
            )
        ]

    assert find_ids({"ram": ["6GB", "16 gb"]}) == [1]
    assert find_ids({"other_spec": ["c + + KIT"]}) == [0]
    assert (
        find_ids({"colour": ["red"]})
        == find_ids({"brand": [".*"]})
        == find_ids({})
        == []
    )


def test_similar_products_samples_other_brands_uniformly(spark, tmp_path):
    brands = ["Velnor", "Quorix", "Taldra", "Okanto"]
    listings = [
        (n, f"{brands[n % 4]} M{n} Laptop", None, None, str(100 - n)) for n in range(12)
    ]
    slots = [("brand", "VELNOR"), ("product_name", "m0"), ("product_type", "laptop")]
    bounds = [("price", "above", Decimal(90), None)]
    turns = [
        (n, None, at(0), at(0), "similar_product", slots, bounds) for n in range(900)
    ]
    data_dir = write_tables(tmp_path, {"listings": listings, "guided_turns": turns})
    suggestions = collect_sorted_rows(search_jobs.similar_products(spark, data_dir))
    suggestion_counts = Counter(row[1:] for row in suggestions)
    assert set(suggestion_counts) == {
        ("velnor", "quorix", 3, 9),
        ("velnor", "taldra", 2, 6),
        ("velnor", "okanto", 2, 7),
    }
    assert all(250 < count < 350 for count in suggestion_counts.values())


def test_similar_products_returns_no_alternative_for_single_brand_catalog(
    spark, tmp_path
):
    slots = [("brand", "velnor"), ("product_type", "laptop")]
    tables = {
        "listings": [(1, "Velnor Laptop")],
        "guided_turns": [(7, None, at(0), at(0), "similar_product", slots)],
    }
    suggestions_df = search_jobs.similar_products(spark, write_tables(tmp_path, tables))
    assert collect_sorted_rows(suggestions_df) == [(7, "velnor", None, 0, None)]


def test_route_replies_counts_match_search_jobs(spark, odd_dir):
    expected_sql = f"""
        SELECT DISTINCT turn_id, n_matches FROM ({render_job_sql("request_search")})
        UNION ALL SELECT turn_id, count(*) FROM ({render_job_sql("compare_products")}) GROUP BY ALL
    """
    routed_df = search_jobs.route_replies(spark, odd_dir)
    matched_df = routed_df.filter(col("action").isin("search", "compare")).filter(
        "n_results > 0"
    )
    assert collect_sorted_rows(
        matched_df.select("turn_id", "n_results")
    ) == collect_sorted_rows(query_duckdb(odd_dir, expected_sql))
