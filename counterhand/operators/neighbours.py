"""Nearest-neighbour joins between a table of queries and a table of points.

Points have a unique ``point_id``, a ``vector`` and any further columns. An index adds
``neighbours`` to each query: its ``k`` nearest points, ordered by distance and then by id, as
structs of the squared ``distance`` and the point's other columns. A query with a null vector has
no neighbours.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    coalesce,
    collect_list,
    explode,
    expr,
    lit,
    min_by,
    octet_length,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from counterhand.functions import vectors
from counterhand.functions.draws import DEFAULT_SEED, draw, random_sort_key
from counterhand.models.cells import Cells, fit_centres, place
from counterhand.operators.hot_keys import lookup_join
from counterhand.operators.skew import top_n_per_group
from counterhand.sources.storage import checkpoint

MAX_BROADCAST_BYTES = 32 << 20
MAX_CELLS = 8_192
BLOCK_ROWS = 20_000
COSINE_DECIMALS = 14

_PAIR_BATCH_SIZE = 1_024
_QUERY_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class Nearest:
    """Search parameters for the ``k`` nearest neighbours among vectors of dimension ``width``.

    ``decimals`` rounds distances before ranking, so that floating-point error cannot break a tie.
    """

    k: int
    width: int
    decimals: int | None = None

    @classmethod
    def by_cosine(cls, k: int, width: int) -> "Nearest":
        """Configure a search on unit vectors, where cosine is 1 minus half the squared distance."""
        return cls(k, width, COSINE_DECIMALS - 1)

    def among(
        self, queries: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of each query's nearest points within one block."""
        k = min(self.k, len(points))
        indices = np.empty((len(queries), k), np.int64)
        distances = np.empty((len(queries), k))
        for rows, approx_distances in (
            vectors.iter_distance_blocks(queries, points) if k else []
        ):
            indices[rows], distances[rows] = self._rank(
                queries[rows], points, approx_distances, k
            )
        return indices, distances

    def _rank(
        self,
        queries: np.ndarray,
        points: np.ndarray,
        approx_distances: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        # A matrix product is fast, but its rounding error varies by position. Use it only to select
        # candidates, then recompute their distances so that equal vectors get equal distances.
        kth_distance = np.partition(approx_distances, k - 1, axis=1)[:, k - 1].clip(0)
        threshold = kth_distance + 1e-10 * (
            kth_distance + np.square(queries).sum(axis=1)
        )
        query_idx, point_idx = np.divmod(
            np.flatnonzero(approx_distances <= threshold[:, None]), len(points)
        )
        # Work in batches: with many equidistant points, every pair can be a candidate.
        distances = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            distances[batch] = np.square(
                queries[query_idx[batch]] - points[point_idx[batch]]
            ).sum(axis=1)
        if self.decimals is not None:
            distances = distances.round(self.decimals)
        query_starts = np.searchsorted(query_idx, np.arange(len(queries)))
        top_k = np.lexsort((point_idx, distances, query_idx))[
            query_starts[:, None] + np.arange(k)
        ]
        return point_idx[top_k], distances[top_k]


def _neighbour_schema(points: DataFrame) -> StructType:
    return points.selectExpr(
        "double(NULL) AS distance", "* EXCEPT (vector)"
    ).schema.toNullable()


def _build_neighbour_table(
    details: pa.Table, indices: np.ndarray, distances: np.ndarray
) -> pa.Table:
    return details.take(indices.ravel()).add_column(
        0, "distance", pa.array(distances.ravel())
    )


class BroadcastIndex:
    """Exact search over a set of points small enough to broadcast. Requires no shuffle."""

    def __init__(self, points: DataFrame, nearest: Nearest):
        table = points.toArrow().sort_by("point_id")
        matrix = vectors.to_matrix(table["vector"], nearest.width)
        self._points = points.sparkSession.sparkContext.broadcast(
            (matrix, table.drop("vector"))
        )
        self._schema = _neighbour_schema(points)
        self._nearest = nearest

    def join(self, queries: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add ``neighbours`` to each query, uniquely identified by ``keys``."""
        broadcast_points = self._points
        nearest = self._nearest

        @arrow_udf(ArrayType(self._schema))
        def find_neighbours(batch: pa.Array) -> pa.Array:
            matrix, details = broadcast_points.value
            indices, distances = nearest.among(
                vectors.to_matrix(batch, nearest.width), matrix
            )
            neighbours = _build_neighbour_table(details, indices, distances)
            columns = [column.combine_chunks() for column in neighbours.columns]
            entries = pa.StructArray.from_arrays(columns, neighbours.column_names)
            return vectors.to_lists(entries, vectors.not_null(batch) * indices.shape[1])

        return queries.withColumn("neighbours", find_neighbours("vector"))


class _PartitionedPoints:
    """Points partitioned by ``cell``.

    The points and queries of skewed cells are split into blocks, so a task holds at most two.
    """

    def __init__(self, points: DataFrame, nearest: Nearest, block_rows: int):
        self._points = points
        self._nearest = nearest
        self._block_rows = block_rows
        self._schema = _neighbour_schema(points.drop("cell"))

    def keep_nearest(self, candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the ``k`` nearest candidates for each query."""
        return top_n_per_group(
            candidates, keys, ["distance", "point_id"], self._nearest.k
        )

    def attach(
        self, queries: DataFrame, candidates: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Add the nearest candidates to their queries as ``neighbours``."""
        ranked = sort_array(collect_list(struct(*self._schema.names)))
        top_k = (
            self.keep_nearest(candidates, keys)
            .groupBy(*keys)
            .agg(ranked.alias("neighbours"))
        )
        joined = queries.join(top_k, list(keys), "left")
        return joined.withColumn("neighbours", coalesce("neighbours", array()))

    def workload(self, queries: DataFrame) -> DataFrame:
        """Return ``n_queries`` and ``n_points`` for each ``cell`` in the queries' ``cells``."""
        query_counts = (
            queries.select(explode("cells").alias("cell")).groupBy("cell").count()
        )
        point_counts = self._points.groupBy("cell").count()
        return query_counts.toDF("cell", "n_queries").join(
            point_counts.toDF("cell", "n_points"), "cell"
        )

    def visit(self, queries: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Probe each query's ``cells`` and return the nearest points from each block."""
        nearest = self._nearest
        detail_columns = self._schema.names[1:]
        cell_counts = checkpoint(self.workload(queries))
        query_hash = f"xxhash64({', '.join(keys)})"
        n_query_blocks, n_point_blocks = (
            f"int(ceil({size} / {self._block_rows}))"
            for size in ("n_queries", "n_points")
        )
        probes = queries.selectExpr(*keys, "vector", "explode(cells) AS cell")
        query_blocks = lookup_join(
            probes, cell_counts, "cell", expr(query_hash), count="n_queries"
        ).selectExpr(
            "bigint(cell) AS cell",
            f"int(pmod({query_hash}, {n_query_blocks})) AS query_block",
            f"explode(sequence(0, {n_point_blocks} - 1)) AS point_block",
            *keys,
            "vector",
        )
        point_blocks = lookup_join(
            self._points, cell_counts, "cell", "point_id", count="n_points"
        ).selectExpr(
            "bigint(cell) AS cell",
            f"explode(sequence(0, {n_query_blocks} - 1)) AS query_block",
            f"int(pmod(xxhash64(point_id), {n_point_blocks})) AS point_block",
            *detail_columns,
            "vector",
        )

        def search_block(query_table: pa.Table, points: pa.Table) -> pa.Table:
            points = points.sort_by("point_id")
            matrix = vectors.to_matrix(points["vector"], nearest.width)
            starts = range(0, max(len(query_table), 1), _QUERY_BATCH_SIZE)
            batches = (
                query_table["vector"].slice(start, _QUERY_BATCH_SIZE)
                for start in starts
            )
            results = (
                nearest.among(vectors.to_matrix(batch, nearest.width), matrix)
                for batch in batches
            )
            indices, distances = map(np.concatenate, zip(*results))
            neighbours = _build_neighbour_table(
                points.select(detail_columns), indices, distances
            )
            query_idx = np.repeat(np.arange(len(query_table)), indices.shape[1])
            for key in keys:
                neighbours = neighbours.append_column(
                    key, query_table[key].take(query_idx)
                )
            return neighbours

        block_keys = ["cell", "query_block", "point_block"]
        schema = StructType([*self._schema, *queries.select(*keys).schema])
        cogrouped = query_blocks.groupBy(*block_keys).cogroup(
            point_blocks.groupBy(*block_keys)
        )
        return cogrouped.applyInArrow(search_block, schema)


class PartitionedIndex:
    """Exact search over any number of points, partitioned into cells around sampled centroids.

    A query probes its nearest cells, and then every other cell that, by the triangle inequality,
    could contain a closer point. ``max_cells`` limits the centroids that each task holds. It
    affects how much can be pruned, never the results. If the points already have a ``cell``
    column, pass the corresponding ``cells``.
    """

    def __init__(
        self,
        points: DataFrame,
        nearest: Nearest,
        max_cells: int = MAX_CELLS,
        block_rows: int = BLOCK_ROWS,
        seed: int = DEFAULT_SEED,
        cells: Cells | None = None,
    ):
        if cells is None:
            centres = fit_centres(points, nearest.width, max_cells, seed)
            assigned = place(points, centres)
            points = assigned.drop("radius")
            cells = Cells.of(assigned, centres)
        self._points = _PartitionedPoints(points, nearest, block_rows)
        self._cells, self._k = cells, nearest.k

    def join(self, queries: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add ``neighbours`` to each query, uniquely identified by ``keys``."""
        keys, points = list(keys), self._points
        valid_queries = queries.filter("vector IS NOT NULL").select(*keys, "vector")
        # No cell is empty, so k cells contain at least k points.
        initial_probes = checkpoint(
            valid_queries.withColumn("cells", self._cells.closest("vector", self._k))
        )
        candidates = checkpoint(
            points.keep_nearest(points.visit(initial_probes, keys), keys)
        )
        distance_bounds = candidates.groupBy(*keys).agg(expr("max(distance) AS reach"))
        unprobed_cells = array_except(
            self._cells.within_reach("vector", "reach"), "cells"
        )
        extra_probes = checkpoint(
            initial_probes.join(distance_bounds, keys).withColumn(
                "cells", unprobed_cells
            )
        )
        return points.attach(
            queries, candidates.unionByName(points.visit(extra_probes, keys)), keys
        )


@dataclass(frozen=True)
class ProbeSettings:
    """IVF settings: a query scans its ``probes`` nearest cells of about ``cell_size`` points each.

    Up to ``top_cells`` centroids are searched by brute force to find those cells. Beyond that, the
    centroids are themselves clustered into cells.
    """

    cell_size: int = 64
    probes: int = 12
    top_cells: int = 2_048
    refinements: int = 2
    seed: int = DEFAULT_SEED

    def cells_for(self, k: int) -> int:
        """Return the probe count for ``k`` neighbours. No cell is empty, so ``k`` cells suffice."""
        return max(self.probes, k)


@dataclass(frozen=True)
class ProbedIndex:
    """Approximate inverted-file (IVF) search, with a fixed cell size for any number of points.

    ``members_of`` takes a table of cells and returns at least their points, each with its ``cell``.
    Finding the nearest ``centres`` is the same problem on fewer points, so the cost per query grows
    only with the number of levels.
    """

    members_of: Callable[[DataFrame], DataFrame]
    centres: "VectorIndex"
    nearest: Nearest

    def join(self, queries: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add ``neighbours`` to each query, uniquely identified by ``keys``."""
        valid_queries = queries.filter("vector IS NOT NULL").select(*keys, "vector")
        probed = self.centres.join(valid_queries, keys)
        probed = checkpoint(
            probed.selectExpr(*keys, "vector", "neighbours.point_id AS cells")
        )
        members = self.members_of(probed.selectExpr("explode(cells) AS cell"))
        points = _PartitionedPoints(members, self.nearest, BLOCK_ROWS)
        return points.attach(queries, points.visit(probed, keys), keys)


class BroadcastCentroidIndex:
    """Search over centroids that are too many for brute force but few enough to broadcast.

    A query scans the same centroids as in a ``ProbedIndex``, without being shuffled to their cells.
    """

    def __init__(self, centres: DataFrame, nearest: Nearest, probing: ProbeSettings):
        assigned, parent_centres = fit_cells(centres, nearest.width, probing)
        cell_search = Nearest(probing.cells_for(nearest.k), nearest.width)
        self._upper = _build_centroid_index(parent_centres, cell_search, probing)
        self._nearest = nearest
        table = assigned.select("cell", "point_id", "vector").toArrow()
        sorted_table = table.sort_by([("cell", "ascending"), ("point_id", "ascending")])
        self._centres = centres.sparkSession.sparkContext.broadcast(
            sorted_table.combine_chunks()
        )

    def join(self, queries: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add ``neighbours`` to each query, uniquely identified by ``keys``."""
        broadcast_centres = self._centres
        nearest = self._nearest

        @arrow_udf("array<struct<distance: double, point_id: long>>")
        def find_neighbours(batch: pa.Array, probes: pa.Array) -> pa.Array:
            centres = broadcast_centres.value
            query_matrix = vectors.to_matrix(batch, nearest.width)
            cell_ids = centres["cell"].to_numpy()
            point_ids = centres["point_id"].to_numpy()
            matrix = (
                centres["vector"]
                .chunk(0)
                .flatten()
                .to_numpy()
                .reshape(-1, nearest.width)
            )
            probed_cells = probes.flatten().to_numpy()
            query_idx = pc.list_parent_indices(probes).to_numpy()
            probe_rank = np.arange(len(query_idx)) - query_idx.searchsorted(query_idx)
            row_idx = np.cumsum(vectors.not_null(batch))[query_idx] - 1
            cell_order = np.argsort(probed_cells)
            cells, starts = np.unique(probed_cells[cell_order], return_index=True)

            shape = len(batch), (probe_rank.max(initial=0) + 1) * nearest.k
            candidate_ids = np.zeros(shape, np.int64)
            distances = np.full(shape, np.inf)
            for cell, probe_idx in zip(cells, np.split(cell_order, starts[1:])):
                members = slice(*cell_ids.searchsorted([cell, cell + 1]))
                top_k, top_distances = nearest.among(
                    query_matrix[row_idx[probe_idx]], matrix[members].astype(np.float64)
                )
                columns = probe_rank[probe_idx, None] * nearest.k + np.arange(
                    top_k.shape[1]
                )
                idx = query_idx[probe_idx, None], columns
                candidate_ids[idx], distances[idx] = (
                    point_ids[members][top_k],
                    top_distances,
                )

            idx = (
                np.arange(len(batch))[:, None],
                np.lexsort((candidate_ids, distances))[:, : nearest.k],
            )
            is_valid = distances[idx] < np.inf
            fields = {
                "distance": distances[idx][is_valid],
                "point_id": candidate_ids[idx][is_valid],
            }
            entries = pa.StructArray.from_arrays(fields.values(), list(fields))
            return vectors.to_lists(entries, is_valid.sum(axis=1))

        probed = self._upper.join(queries, keys)
        return probed.withColumn(
            "neighbours", find_neighbours("vector", "neighbours.point_id")
        )


VectorIndex = BroadcastIndex | PartitionedIndex | ProbedIndex | BroadcastCentroidIndex
IndexFactory = Callable[[DataFrame, Nearest], VectorIndex]


def assign_cells(points: DataFrame, centres: VectorIndex) -> DataFrame:
    """Add the id of each point's nearest centroid as its ``cell``."""
    members = points.selectExpr("point_id AS member", "struct(*) AS point", "vector")
    assigned = centres.join(members, ["member"])
    return checkpoint(assigned.selectExpr("point.*", "neighbours[0].point_id AS cell"))


def fit_cells(
    points: DataFrame, width: int, probing: ProbeSettings, first_cell: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Run k-means on all points; return them with their ``cell``, and the centroids as points.

    Cells are numbered from ``first_cell`` and never outnumber the points.
    """
    n_cells = max(math.ceil(points.count() / max(probing.cell_size, 2)), 1)
    sampled_vector = min_by("vector", random_sort_key(probing.seed, "point_id"))
    random_cell = first_cell + draw(n_cells, probing.seed, "cell", "point_id")
    mean = expr(f"array({', '.join(f'float(avg(vector[{k}]))' for k in range(width))})")
    centres = checkpoint(
        points.groupBy(random_cell.alias("point_id")).agg(
            sampled_vector.alias("vector")
        )
    )
    for _ in range(max(probing.refinements, 1)):
        assigned = assign_cells(
            points, _build_centroid_index(centres, Nearest(1, width), probing)
        )
        centres = checkpoint(
            assigned.groupBy(expr("cell AS point_id")).agg(mean.alias("vector"))
        )
    return assigned, centres


def _build_probed_index(
    points: DataFrame, nearest: Nearest, probing: ProbeSettings
) -> ProbedIndex:
    assigned, centres = fit_cells(points, nearest.width, probing)
    cell_search = Nearest(probing.cells_for(nearest.k), nearest.width)
    return ProbedIndex(
        lambda _: assigned,
        _build_centroid_index(centres, cell_search, probing),
        nearest,
    )


def _build_centroid_index(
    centres: DataFrame, nearest: Nearest, probing: ProbeSettings
) -> VectorIndex:
    if (n_centres := centres.count()) <= probing.top_cells:
        return BroadcastIndex(centres, nearest)
    if n_centres <= MAX_BROADCAST_BYTES // (4 * nearest.width + 20):
        return BroadcastCentroidIndex(centres, nearest, probing)
    return _build_probed_index(centres, nearest, probing)


def limit_duplicate_vectors(points: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` smallest ids per distinct vector; other duplicates can never be neighbours."""
    # Sorting by a 128-bit digest is many times faster than by the vectors themselves.
    digest = {"digest_1": xxhash64("vector"), "digest_2": xxhash64(lit(2), "vector")}
    top_k = top_n_per_group(points.withColumns(digest), list(digest), ["point_id"], k)
    return checkpoint(top_k.drop(*digest).selectExpr("point_id", "* EXCEPT (point_id)"))


def fits_broadcast_index(
    points: DataFrame, nearest: Nearest, max_broadcast_bytes: int
) -> bool:
    """Check whether the measured size of the points is small enough for a ``BroadcastIndex``."""
    detail_bytes = octet_length(to_json(struct(*points.drop("vector").columns)))
    return (
        points.agg(F.sum(detail_bytes + 8 * nearest.width)).first()[0] or 0
    ) <= max_broadcast_bytes


def exact_index(
    points: DataFrame, nearest: Nearest, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> VectorIndex:
    """Build an exact index: broadcast if the points fit the size limit, otherwise partitioned."""
    points = limit_duplicate_vectors(points, nearest.k)
    if fits_broadcast_index(points, nearest, max_broadcast_bytes):
        return BroadcastIndex(points, nearest)
    return PartitionedIndex(points, nearest)


def approximate_index(
    points: DataFrame,
    nearest: Nearest,
    probing: ProbeSettings = ProbeSettings(),
    distinct: bool = False,
) -> VectorIndex:
    """Build an index that probes only each query's nearest cells. Distances are still exact.

    Set ``distinct`` to skip deduplication if the points are checkpointed and have unique vectors.
    """
    if not distinct:
        points = limit_duplicate_vectors(points, nearest.k)
    if points.isEmpty():
        return BroadcastIndex(points, nearest)
    return _build_probed_index(points, nearest, probing)
