"""Evaluate many broad searches without materialising a row per keyword set and matching listing.

A listing matches dozens of broad keyword sets, each bounded in several ways, so building their
cells would copy the catalog hundreds of times. Instead, the listings of a common token are sharded
once and shared by all searches that have it as their rarest token. Each search scans all of those
shards and produces a few partial results per shard.
"""

from collections.abc import Callable, Collection, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    contains,
    expr,
    get,
    lit,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from counterhand.functions import bounds, text
from counterhand.functions.quantities import AMOUNT, ATTRIBUTES
from counterhand.functions.vectors import to_matrix
from counterhand.operators.catalog_cells import ATTRIBUTE_BITS, CELL_VALUE_COLUMNS
from counterhand.operators.cell_grid import box_limits
from counterhand.operators.key_filter import KeyBloomFilter
from counterhand.operators.summaries import Summary

SEARCHES_PER_TASK = 20_000
# Above this many distinct terms, the full listing text is shuffled. This affects only performance.
MAX_NUMBERED_TERMS = 512

_TASK_KEYS = ("token", "shard", "party")
_CRITERIA_COLUMNS = (
    "criteria_id",
    "keywords_id",
    "terms",
    "in_specs",
    "bounds",
    "bounded",
)

_AggregateFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def deal(
    searches: DataFrame, postings: DataFrame, shard_size: int
) -> tuple[DataFrame, DataFrame]:
    """Batch each token's searches and shard its listings, replicating both to cover all pairs."""
    token_filter = KeyBloomFilter(
        searches,
        ["token"],
        f"ceil(max(n_listings) / {shard_size}) AS n_shards",
        f"ceil(count(*) / {SEARCHES_PER_TASK}) AS n_parties",
    )
    sharded_searches = token_filter.apply(searches).selectExpr(
        *searches.columns,
        "explode(sequence(0, n_shards - 1)) AS shard",
        "pmod(xxhash64(criteria_id), n_parties) AS party",
    )
    sharded_postings = token_filter.apply(postings).selectExpr(
        *postings.columns,
        "pmod(xxhash64(listing_id), n_shards) AS shard",
        "explode(sequence(0, n_parties - 1)) AS party",
    )
    return sharded_searches, sharded_postings


def _encode_terms(
    searches: DataFrame, postings: Callable[..., DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Dictionary-encode the search terms and replace each posting's text with its term ids.

    Broad searches use few distinct terms, and a listing is replicated to the shards of many tokens,
    so it only needs to record which of those terms it contains.
    """
    distinct_terms = searches.selectExpr("explode(terms) AS term").dropna().distinct()
    terms = [
        row.term
        for row in distinct_terms.orderBy("term")
        .limit(MAX_NUMBERED_TERMS + 1)
        .collect()
    ]
    if len(terms) > MAX_NUMBERED_TERMS:
        return searches, postings()
    padded_terms = lit([f" {term} " for term in terms]).cast("array<string>")

    def encode_text(column: str) -> Column:
        term_ids = transform(
            padded_terms, lambda term, i: when(contains(column, term), i + 1)
        )
        return text.padded(array_join(term_ids.cast("array<string>"), " "))

    search_term_ids = transform(
        "terms", lambda term: array_position(padded_terms, text.padded(term))
    )
    encoded_postings = postings(
        in_title=encode_text("title_words"), in_spec=encode_text("spec_words")
    )
    return (
        searches.withColumn("terms", search_term_ids.cast("array<string>")),
        encoded_postings.withColumns(
            {"title_words": col("in_title"), "spec_words": col("in_spec")}
        ),
    )


def scan_shards(
    searches: DataFrame,
    postings: Callable[..., DataFrame],
    summary: Summary,
    shard_size: int,
) -> DataFrame:
    """Compute partial results and their ``nearness`` for searches joined to anchored keyword sets.

    ``postings`` is the index's ``postings_of`` method, bound to those keyword sets.
    """
    sharded_searches, sharded_postings = deal(
        *_encode_terms(searches, postings), shard_size
    )
    sharded_searches = sharded_searches.select(
        *_TASK_KEYS, *_CRITERIA_COLUMNS, *box_limits()
    )
    amounts = (
        expr(f"double({ATTRIBUTES[attr]} * 100) AS {name}")
        for attr, name in CELL_VALUE_COLUMNS.items()
    )
    sort_key_exprs = (
        f"{sort_key} AS witness_{i}" for i, sort_key in enumerate(summary.witnesses)
    )
    sharded_postings = sharded_postings.select(
        *_TASK_KEYS, "title_words", "spec_words", *amounts, *summary.of_listing()
    )
    scalar_group_columns = {name: get(name, 0) for name in summary.by}
    fields = [
        *sharded_searches.select("criteria_id", "bounds").schema,
        *sharded_postings.withColumns(scalar_group_columns)
        .select(*CELL_VALUE_COLUMNS.values(), *summary.columns)
        .schema,
    ]
    schema = StructType(fields).toNullable()
    return (
        sharded_searches.groupBy(*_TASK_KEYS)
        .cogroup(sharded_postings.selectExpr("*", *sort_key_exprs).groupBy(*_TASK_KEYS))
        .applyInArrow(partial(_scan_shard, summary, to_arrow_schema(schema)), schema)
        .withColumns(
            {
                name: (col(name) / 100).cast(AMOUNT)
                for name in CELL_VALUE_COLUMNS.values()
            }
        )
        .select("criteria_id", bounds.nearness(CELL_VALUE_COLUMNS), *summary.columns)
    )


def _build_term_bitmaps(
    texts: pa.ChunkedArray, terms: Collection[str]
) -> dict[str, np.ndarray]:
    """Build a bitmap per term, marking the padded texts that contain its tokens consecutively."""
    token_lists = pc.split_pattern(texts.cast(pa.large_string()).combine_chunks(), " ")
    vocabulary = sorted({token for term in terms for token in term.split(" ")})
    token_to_id = {token: i for i, token in enumerate(vocabulary)}
    offsets = token_lists.offsets.to_numpy()
    token_ids = np.array(
        pc.index_in(token_lists.values, pa.array(vocabulary, pa.string())).fill_null(-1)
    )
    token_ids[offsets[:-1]] = token_ids[offsets[1:] - 1] = -1
    text_indices = pc.list_parent_indices(token_lists).to_numpy()
    bitmaps = {}
    for term in terms:
        first_id, *remaining_ids = map(token_to_id.get, term.split(" "))
        match_ends = np.flatnonzero(token_ids == first_id)
        has_term = np.zeros(len(texts), bool)
        for token_id in remaining_ids:
            match_ends = match_ends[token_ids[match_ends + 1] == token_id] + 1
        has_term[text_indices[match_ends]] = True
        bitmaps[term] = np.packbits(has_term)
    return bitmaps


def _iter_matches(
    searches: pa.Table, listings: pa.Table
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (search index, listing indices) per search with matches. Expects keyword-sorted input."""
    keyword_sets = searches.select(["terms", "in_specs"]).to_pylist()
    terms = {term for keyword_set in keyword_sets for term in keyword_set["terms"]} - {
        None
    }
    title_bitmaps, spec_bitmaps = (
        _build_term_bitmaps(listings[name], terms)
        for name in ("title_words", "spec_words")
    )
    points = np.array(
        [listings[name].to_numpy() for name in CELL_VALUE_COLUMNS.values()]
    )
    low, high, target = (
        to_matrix(searches[name], len(CELL_VALUE_COLUMNS))
        for name in ("low", "high", "target")
    )
    is_bounded = searches["bounded"].to_numpy()[:, None] & list(ATTRIBUTE_BITS.values())

    for keyword_set, search_indices in groupby(
        range(len(searches)), keyword_sets.__getitem__
    ):
        bitmap = np.packbits(np.ones(len(listings), bool))
        for term in keyword_set["terms"]:
            bitmap &= title_bitmaps.get(term, 0) | (
                spec_bitmaps.get(term, 0) if keyword_set["in_specs"] else 0
            )
        candidates = np.flatnonzero(np.unpackbits(bitmap).view(bool))
        values = points.take(candidates, axis=1)
        for i in search_indices if len(candidates) else ():
            in_bounds = np.ones(len(candidates), bool)
            for axis in np.flatnonzero(is_bounded[i]):
                in_bounds &= (values[axis] >= low[i, axis]) & (
                    values[axis] <= high[i, axis]
                )
            if len(matches := candidates.compress(in_bounds)):
                for axis in np.flatnonzero(~np.isnan(target[i])):
                    match_values = points[axis][matches]
                    distances = np.abs(match_values - target[i, axis])
                    matches = matches[
                        match_values == match_values[distances == distances.min()].min()
                    ]
                yield i, matches


def _build_witness_aggregator(
    summary: Summary, listings: pa.Table
) -> tuple[dict, _AggregateFn]:
    """Return the merge columns and a function that reduces matches to their top-ranked rows.

    Only the first of those rows carries the sums, to avoid double counting.
    """
    weights = [listings[name].to_numpy() for name in summary.sums]
    rankings = []
    for i, limit in enumerate(summary.witnesses.values()):
        sort_indices = (
            pc.sort_indices(listings[f"witness_{i}"]).to_numpy().astype(np.int64)
        )
        rankings.append(
            (sort_indices, np.argsort(sort_indices).astype(np.int32), limit)
        )

    def aggregate(matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        top_indices = [
            sort_indices[
                np.partition(ranks[matches], min(limit, len(matches)) - 1)[:limit]
            ]
            for sort_indices, ranks, limit in rankings
        ]
        row_indices = (
            np.unique(np.concatenate(top_indices))
            if top_indices
            else np.array([matches[0]])
        )
        sums = np.zeros((len(weights), len(row_indices)), np.int64)
        sums[:, 0] = [weight[matches].sum() for weight in weights]
        return row_indices, sums

    return {name: listings[name] for name in summary.merge}, aggregate


def _build_group_aggregator(
    summary: Summary, listings: pa.Table
) -> tuple[dict, _AggregateFn]:
    """Return the ``by`` columns and a function that reduces matches to a row and sums per group."""
    weights = [listings[name].to_numpy() for name in summary.sums]
    columns = {name: listings[name].combine_chunks().flatten() for name in summary.by}
    group_ids = np.int64(0)
    for column in columns.values():
        codes = column.dictionary_encode("encode").indices.to_numpy()
        _, first_row_by_group, group_ids = np.unique(
            group_ids * len(codes) + codes, True, True
        )
    group_ids = group_ids.reshape(len(listings), -1)

    def aggregate(matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        match_groups = group_ids.take(matches, axis=0).ravel()
        distinct_groups = np.flatnonzero(np.bincount(match_groups))
        sums = [
            np.bincount(match_groups, weight[matches].repeat(group_ids.shape[1]))[
                distinct_groups
            ]
            for weight in weights
        ]
        return first_row_by_group[distinct_groups], np.array(sums, np.int64)

    return columns, aggregate


def _scan_shard(
    summary: Summary, schema: pa.Schema, searches: pa.Table, listings: pa.Table
) -> pa.Table:
    """Return each search's partial results, with one match's amounts for computing ``nearness``."""
    if not len(searches) or not len(listings):
        return schema.empty_table()
    searches = searches.sort_by("keywords_id")
    columns, aggregate = (
        _build_group_aggregator if summary.by else _build_witness_aggregator
    )(summary, listings)
    results = [
        (i, matches[0], *aggregate(matches))
        for i, matches in _iter_matches(searches, listings)
    ]
    if not results:
        return schema.empty_table()
    search_indices, match_indices, row_indices, sums = zip(*results)
    search_indices, match_indices = (
        np.repeat(indices, list(map(len, row_indices)))
        for indices in (search_indices, match_indices)
    )
    output = {
        name: searches[name].take(search_indices) for name in ("criteria_id", "bounds")
    }
    output |= {
        name: listings[name].take(match_indices) for name in CELL_VALUE_COLUMNS.values()
    }
    output |= {
        name: column.take(np.concatenate(row_indices))
        for name, column in columns.items()
    }
    output |= dict(zip(summary.sums, np.hstack(sums)))
    return pa.table(output).select(schema.names).cast(schema)
