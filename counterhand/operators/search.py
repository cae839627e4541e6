"""Batch catalog search over a DataFrame of requests.

A listing matches a request if its title contains all ``terms`` and its numeric attributes satisfy
all ``bounds``. "Around" bounds are applied last and keep the listings with the nearest value. A
request with neither terms nor bounds matches nothing. The optional ``in_specs`` column also lets
terms match the additional specifications. Identical requests are deduplicated before searching.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from counterhand.functions import bounds
from counterhand.functions.quantities import ATTRIBUTES
from counterhand.operators import catalog_cells, shard_scan, skew
from counterhand.operators.catalog_cells import ATTRIBUTE_BITS, GROUP_KEYS
from counterhand.operators.cell_grid import CellGrid
from counterhand.operators.hot_keys import salted_look_up, salt_join_inputs
from counterhand.operators.keyword_index import KeywordIndex
from counterhand.operators.summaries import Summary
from counterhand.session import run_concurrently
from counterhand.sources.bucketed_table import MAX_COLLECTED_KEYS
from counterhand.sources.storage import checkpoint

# Maximum number of search-cell pairs that one group may send to a single task.
MAX_PAIRS = 2_000_000
MAX_CELLS_PER_TASK = 1 << 17

# Approximate cost of scanning a shard for one search, measured in search-cell pairs.
_PAIRS_PER_SCAN = 400
_TERM_SET_EXPR = "sort_array(array_distinct(terms))"


def has_criteria() -> Column:
    """Return whether a request has at least one term or bound."""
    return size("terms") + bounds.count_bounds("bounds") > 0


def find_matches(
    requests: DataFrame,
    keys: Sequence[str],
    index: KeywordIndex,
    columns: Sequence[str] | None = None,
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``keys`` and listing ``columns`` (all by default) per request and matching listing.

    Intended for requests that name a model; ``summarise`` is much cheaper for broad requests.
    ``aggregates`` are computed from those columns over all of a request's matches.
    """
    keyed_requests, aggregates = _with_search_ids(requests), aggregates or {}
    columns = columns or index.listings.columns
    required_columns = list(
        dict.fromkeys(["listing_id", *ATTRIBUTES.values(), *columns])
    )
    keyword_matches = index.match(
        index.anchor(_get_distinct_keyword_sets(keyed_requests))
    )
    searches, listings = salt_join_inputs(
        _get_distinct_searches(keyed_requests),
        keyword_matches.select("keywords_id", *required_columns),
        "keywords_id",
        "criteria_id",
    )
    # All listings for a search land in one partition, so ranking them needs no extra shuffle.
    search_keys = ["keywords_id", "salt", "criteria_id"]
    within_bounds = (
        searches.join(listings.hint("merge"), ["keywords_id", "salt"])
        .filter(bounds.satisfies_all_bounds(ATTRIBUTES))
        .select(*search_keys, bounds.nearness(ATTRIBUTES), *required_columns)
    )
    # Most requests have no "around" bound. Their matches all tie, so they can be split freely.
    is_unranked = isnull(coalesce(*(f"nearness.{attr}" for attr in ATTRIBUTES)))
    candidates = within_bounds.withColumn(
        "spread", when(is_unranked, col("listing_id"))
    )
    matches = skew.top_with_ties(candidates, [*search_keys, "spread"], ["nearness"])
    search_window = Window.partitionBy(*search_keys)
    matches = matches.withColumns(
        {name: agg.over(search_window) for name, agg in aggregates.items()}
    )
    request_ids = keyed_requests.select(*keys, "criteria_id")
    joined = salted_look_up(
        request_ids, matches.drop("salt"), "criteria_id", struct(*keys)
    )
    return joined.select(*keys, *columns, *aggregates)


def summarise(
    requests: DataFrame,
    keys: Sequence[str],
    index: KeywordIndex,
    summary: Summary,
    max_pairs: int = MAX_PAIRS,
    task_cells: int = MAX_CELLS_PER_TASK,
    keep: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Add the summary columns to each request, with nulls for requests that match nothing.

    A broad request matches much of the catalog, so partial aggregates are merged instead of
    materialising its matches. Requests with a rare token share the cells of their keyword set; the
    rest scan shards of ``task_cells`` listings. A group whose cost would still exceed ``max_pairs``
    pairs is searched through a grid with ``task_cells`` cells per task.

    ``keep`` materialises the requests; ``stage`` suits large, wide inputs. ``max_pairs``,
    ``task_cells`` and ``keep`` affect only performance, not the results.
    """
    keyed_requests = _with_search_ids(requests, keep)
    partial_results = _compute_partial_results(
        keyed_requests, index, summary, max_pairs, task_cells
    )
    by_nearness = summary.roll_up(partial_results, ["criteria_id", "nearness"])
    request_rows = keyed_requests.select(*requests.columns, "criteria_id")
    join_keys = ["criteria_id", "salt"]
    request_rows, by_nearness = salt_join_inputs(
        request_rows, by_nearness, "criteria_id", struct(*keys)
    )
    results = skew.top_with_ties(by_nearness, join_keys, ["nearness"]).drop("nearness")
    if summary.by:
        results = results.dropna(subset=list(summary.by))
    return request_rows.join(results, join_keys, "left").drop(*join_keys)


def _compute_partial_results(
    keyed_requests: DataFrame,
    index: KeywordIndex,
    summary: Summary,
    max_pairs: int,
    task_cells: int,
) -> DataFrame:
    """Compute partial results per distinct search. The caller keeps the lowest ``nearness``."""
    keyword_sets, searches = run_concurrently(
        keyed_requests.sparkSession,
        lambda: index.anchor(_get_distinct_keyword_sets(keyed_requests)),
        lambda: checkpoint(_get_distinct_searches(keyed_requests)),
    )
    groups = checkpoint(
        _find_large_groups(searches, keyword_sets, index, max_pairs, task_cells)
    )
    n_groups, n_hot_groups, n_cacheable, n_cacheable_pairs = groups.selectExpr(
        "count(*)",
        "count_if(is_crowded)",
        "count_if(is_kept AND NOT is_crowded)",
        "zeroifnull(sum(n_pairs) FILTER (WHERE is_kept AND NOT is_crowded))",
    ).first()
    hot_groups = (
        groups.filter("is_crowded").select(*GROUP_KEYS) if n_hot_groups else None
    )
    scan_groups = groups.filter("NOT is_crowded")
    n_scan_groups = n_groups - n_hot_groups
    # Each cacheable group aggregates much of the catalog, and its searches join to all its cells.
    # That only pays off for small batches; large batches use a single scan instead.
    if n_scan_groups <= MAX_COLLECTED_KEYS and n_cacheable_pairs <= max_pairs:
        scan_groups = scan_groups.filter("NOT is_kept")
        n_scan_groups = n_scan_groups - n_cacheable
    if not n_scan_groups or not summary.of_listing:
        cells = index.cells(keyword_sets, summary)
        return _summarise_from_cells(searches, cells, hot_groups, summary, task_cells)

    scan_searches = checkpoint(searches.join(scan_groups, list(GROUP_KEYS)))
    cells = index.cells(checkpoint(_exclude_groups(keyword_sets, scan_groups)), summary)
    return _summarise_from_cells(
        searches, cells, hot_groups, summary, task_cells
    ).unionByName(
        shard_scan.scan_shards(
            scan_searches, partial(index.postings_of, scan_groups), summary, task_cells
        )
    )


def _summarise_from_cells(
    searches: DataFrame,
    cells: DataFrame,
    hot_groups: DataFrame | None,
    summary: Summary,
    task_cells: int,
) -> DataFrame:
    """Compute partial results for searches whose groups have cells; ``hot_groups`` use a grid."""

    def join_cells(searches: DataFrame, cells: DataFrame) -> DataFrame:
        joined = catalog_cells.join_cells_within_bounds(searches, cells)
        return joined.select(
            "criteria_id",
            bounds.nearness(catalog_cells.CELL_VALUE_COLUMNS),
            *summary.columns,
        )

    if hot_groups is None:
        return join_cells(searches, cells)
    group_keys = list(GROUP_KEYS)
    grid_ids = checkpoint(hot_groups.withColumn("grid", monotonically_increasing_id()))
    searches, cells = checkpoint(
        searches.join(grid_ids, group_keys, "left")
    ), checkpoint(cells)
    grid = CellGrid(cells.join(grid_ids, group_keys), task_cells)
    grid_results = grid.search(searches.filter("grid IS NOT NULL"), summary)
    return join_cells(searches.filter("grid IS NULL"), cells).unionByName(
        grid_results, allowMissingColumns=True
    )


def _find_large_groups(
    searches: DataFrame,
    keyword_sets: DataFrame,
    index: KeywordIndex,
    max_pairs: int,
    task_cells: int,
) -> DataFrame:
    """Find groups that exceed ``max_pairs`` or lack a rare token, flagging those worth caching.

    A group's cell count is bounded by both its number of candidate listings and the number of
    possible combinations of their attribute values.
    """
    n_combinations_sql = " * ".join(
        f"IF(bounded & {bit} = 0, 1D, {index.n_values[attr] + 1}D)"
        for attr, bit in ATTRIBUTE_BITS.items()
    )
    n_cells = expr(f"least(n_listings, {n_combinations_sql})")
    cost_columns = {
        "is_crowded": col("count") * least(n_cells, lit(_PAIRS_PER_SCAN)) > max_pairs,
        "is_kept": index.keeps_cells() & (n_cells <= task_cells),
        "n_pairs": col("count") * n_cells,
    }
    group_stats = (
        searches.groupBy(*GROUP_KEYS)
        .count()
        .join(keyword_sets, "keywords_id")
        .withColumns(cost_columns)
    )
    large_groups = group_stats.filter(col("is_crowded") | ~index.is_rare())
    return large_groups.select(
        *GROUP_KEYS, "terms", "in_specs", "token", "n_listings", *cost_columns
    )


def _exclude_groups(keyword_sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Remove ``groups`` from ``bounded_sets`` and drop the keyword sets left without any group."""
    excluded = groups.groupBy("keywords_id").agg(expr("collect_list(bounded) AS taken"))
    remaining_sets = expr("array_except(bounded_sets, coalesce(taken, array()))")
    pruned = keyword_sets.join(excluded, "keywords_id", "left").withColumn(
        "bounded_sets", remaining_sets
    )
    return pruned.filter("size(bounded_sets) > 0").drop("taken")


def _with_search_ids(
    requests: DataFrame, keep: Callable[[DataFrame], DataFrame] = checkpoint
) -> DataFrame:
    """Add ``keywords_id`` and ``criteria_id``, hashes of each request's keywords and criteria.

    The ids pass through every shuffle and cannot be compressed, so they are 16 raw bytes each.
    """

    def build_hash_sql(*columns: str) -> str:
        return f"unhex(left(sha1(to_json(struct({', '.join(columns)}))), 32))"

    if "in_specs" not in requests.columns:
        requests = requests.withColumn("in_specs", lit(False))
    bit_exprs = (
        f"IF(bounds.{attr} IS NULL, 0, {bit})" for attr, bit in ATTRIBUTE_BITS.items()
    )
    return keep(
        requests.selectExpr(
            "*",
            f"{_TERM_SET_EXPR} AS term_set",
            f"{' + '.join(bit_exprs)} AS bounded",
            f"{build_hash_sql('term_set', 'in_specs')} AS keywords_id",
            f"IF(bounded = 0, keywords_id, {build_hash_sql('keywords_id', 'bounds')}) AS criteria_id",
        ).drop("term_set")
    )


def _get_distinct_searches(keyed_requests: DataFrame) -> DataFrame:
    """Return the distinct, non-empty search criteria."""
    columns = ["criteria_id", *GROUP_KEYS, "bounds"]
    return keyed_requests.filter(has_criteria()).select(*columns).distinct()


def _get_distinct_keyword_sets(keyed_requests: DataFrame) -> DataFrame:
    """Return the distinct keyword sets, each with the sets of bounded attributes used with it."""
    agg_exprs = [
        f"first({_TERM_SET_EXPR}) AS terms",
        "first(in_specs) AS in_specs",
        "collect_set(bounded) AS bounded_sets",
        "count(bounds.price) AS n_priced",
    ]
    return (
        keyed_requests.filter(has_criteria())
        .groupBy("keywords_id")
        .agg(*map(expr, agg_exprs))
    )
