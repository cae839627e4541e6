"""Exact range search for rows whose integer inner product with an anchor is in a score window.

Every row stores its norm and its angles to a few reference directions. By the triangle inequality,
these angles bound the angle between any two rows. That bounds their cosine and, after multiplying
by the norms and rounding outwards, their score. A row is scored only if its bounds overlap a
window. The same test prunes whole *cells* (the rows nearest to one direction), so an anchor is
routed only to cells that may contain a match.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from counterhand.functions.draws import DEFAULT_SEED, random_sort_key
from counterhand.functions.vectors import not_null, to_lists, to_matrix, to_vectors
from counterhand.sources.storage import checkpoint

# Well above the rounding error of an arccosine near 0, and of float32 differences and cosines.
_ANGLE_TOLERANCE = 1e-4
_COSINE_TOLERANCE = 1e-6
# If the product of two norms is below this limit, every partial sum of the score fits in int32.
_SMALL_SCORE_LIMIT = 1 << 30
_KMEANS_ITERATIONS = 8
_MIN_BLOCK_ROWS = 256
_RESULT_COLUMNS = ("anchor_id", "window", "id", "score")


@dataclass(frozen=True)
class AngularIndexSettings:
    """Index layout settings. They affect performance but never the results.

    The directions are fitted on at most ``sample_per_direction`` rows each. A task holds a block of
    anchors and a block of indexed rows, each with about ``block_values`` vector components.
    """

    n_directions: int = 16
    sample_per_direction: int = 64
    block_values: int = 1 << 21
    seed: int = DEFAULT_SEED


class Extent(NamedTuple):
    """Angle and norm bounds, one column per indexed row or cell and one angle row per direction."""

    least_angles: np.ndarray
    most_angles: np.ndarray
    least_norm: np.ndarray
    most_norm: np.ndarray

    def part(self, columns: slice) -> "Extent":
        """Return a view of the bounds for a slice of the rows or cells."""
        return Extent(*(bounds[..., columns] for bounds in self))

    def _least_angle_to(self, angles: np.ndarray) -> np.ndarray:
        anchor_angles = angles.astype(self.least_angles.dtype)[:, None]
        return np.maximum(
            (self.least_angles - anchor_angles).max(0),
            (anchor_angles - self.most_angles).max(0),
        )

    def score_bounds(
        self, angles: np.ndarray, norm: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return integer lower and upper score bounds for an anchor's angles and norm."""
        min_angle = self._least_angle_to(angles)
        # A lower bound on the angle to the negated anchor gives an upper bound for the anchor.
        max_angle = np.pi - self._least_angle_to(np.pi - angles)
        max_cosine = (
            np.cos((min_angle - _ANGLE_TOLERANCE).clip(0, np.pi)) + _COSINE_TOLERANCE
        )
        min_cosine = (
            np.cos((max_angle + _ANGLE_TOLERANCE).clip(0, np.pi)) - _COSINE_TOLERANCE
        )
        return (
            np.floor(
                norm
                * np.minimum(min_cosine * self.least_norm, min_cosine * self.most_norm)
            ),
            np.ceil(
                norm
                * np.maximum(max_cosine * self.least_norm, max_cosine * self.most_norm)
            ),
        )

    def overlaps(self, anchor: dict) -> np.ndarray:
        """Return a mask of rows or cells whose score bounds overlap any of the anchor's windows."""
        min_score, max_score = self.score_bounds(
            np.array(anchor["angles"]), anchor["norm"]
        )
        return np.any(
            [
                (max_score >= window["low"]) & (min_score <= window["high"])
                for window in anchor["windows"]
            ],
            axis=0,
        )


def _pad_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return a matrix of the vectors, truncated or zero-padded to ``dim`` components."""
    truncated = pc.list_slice(vectors, 0, dim)
    matrix = np.zeros((len(vectors), dim), np.int64)
    lengths = pc.list_value_length(truncated).to_numpy()
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(truncated).to_numpy()
    return matrix


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Return the L2-normalised non-zero rows, or the first basis vector if there are none."""
    norms = np.linalg.norm(matrix, axis=1)
    return (
        matrix[norms > 0] / norms[norms > 0, None]
        if norms.any()
        else np.eye(1, matrix.shape[1])
    )


def _fit_directions(rows: DataFrame, settings: AngularIndexSettings) -> np.ndarray:
    """Run spherical k-means on a sample, with farthest-first initialisation."""
    sample_size = settings.n_directions * settings.sample_per_direction
    sampled_vectors = (
        rows.orderBy(random_sort_key(settings.seed, "id"))
        .limit(sample_size)
        .toArrow()["vector"]
    )
    dim = pc.approximate_median(pc.list_value_length(sampled_vectors)).as_py() or 0
    sample = _normalise_rows(_pad_vectors(sampled_vectors, max(int(dim), 1)))
    directions = sample[:1]
    while len(directions) < min(settings.n_directions, len(sample)):
        directions = np.vstack(
            [directions, sample[(sample @ directions.T).max(axis=1).argmin()]]
        )
    for _ in range(_KMEANS_ITERATIONS):
        cluster_sums = np.zeros_like(directions)
        np.add.at(cluster_sums, (sample @ directions.T).argmax(axis=1), sample)
        directions = _normalise_rows(cluster_sums)
    return directions


def _add_angles(rows: DataFrame, directions: np.ndarray) -> DataFrame:
    @arrow_udf("array<float>")
    def compute_angles(vectors: pa.Array, norms: pa.Array) -> pa.Array:
        # An integer vector's norm is 0 or at least 1, so clipping only affects zero vectors.
        clipped_norms = norms.to_numpy().clip(1)[:, None]
        cosines = (
            _pad_vectors(vectors, directions.shape[1]) @ directions.T / clipped_norms
        )
        return to_vectors(
            np.arccos(cosines.clip(-1, 1)).astype(np.float32), not_null(vectors)
        )

    return (
        rows.selectExpr(
            "*", "sqrt(aggregate(vector, 0L, (total, x) -> total + x * x)) AS norm"
        )
        .withColumn("angles", compute_angles("vector", "norm"))
        .selectExpr("*", "int(array_position(angles, array_min(angles))) - 1 AS cell")
    )


def _find_candidate_rows(
    extent: Extent, anchor: dict, label_slice: slice, same_label: bool
) -> np.ndarray:
    """Return candidate row indices: inside ``label_slice`` if ``same_label``, else outside it."""
    if same_label:
        return label_slice.start + np.flatnonzero(
            extent.part(label_slice).overlaps(anchor)
        )
    is_candidate = extent.overlaps(anchor)
    is_candidate[label_slice] = False
    return np.flatnonzero(is_candidate)


def _search_block(
    count: int, same_label: bool, n_scored: Accumulator, asks: pa.Table, rows: pa.Table
) -> pa.Table:
    """Return the top ``count`` rows of one block for each anchor and window."""
    results = [np.empty((0, len(_RESULT_COLUMNS)), np.int64)]
    if len(asks) and len(rows):
        rows = rows.sort_by("label")
        ids = rows["id"].to_numpy()
        norms = rows["norm"].to_numpy()
        angles = to_matrix(rows["angles"], len(rows["angles"][0])).T.copy()
        extent = Extent(angles, angles, norms, norms)
        dim = min(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (asks, rows)
        )
        anchor_vectors, vectors = (
            _pad_vectors(table["vector"], max(dim, 1)) for table in (asks, rows)
        )
        if norms.max() * pc.max(asks["norm"]).as_py() < _SMALL_SCORE_LIMIT:
            anchor_vectors = anchor_vectors.astype(np.int32)
            vectors = vectors.astype(np.int32)
        distinct_labels = rows["label"].unique()
        anchor_labels, row_labels = (
            pc.index_in(table["label"], distinct_labels).fill_null(-1).to_numpy()
            for table in (asks, rows)
        )
        anchors = asks.select(["id", "norm", "angles", "windows"]).to_pylist()
        label_slices = map(
            slice, *np.searchsorted(row_labels, [anchor_labels, anchor_labels + 1])
        )
        for anchor, anchor_vector, label_slice in zip(
            anchors, anchor_vectors, label_slices
        ):
            candidates = _find_candidate_rows(extent, anchor, label_slice, same_label)
            candidates = candidates[ids[candidates] != anchor["id"]]
            scores = np.einsum(
                "ij,j->i", vectors.take(candidates, axis=0), anchor_vector
            ).astype(np.int64)
            n_scored.add(len(candidates))
            for window_index, window in enumerate(anchor["windows"]):
                matches = np.flatnonzero(
                    (scores >= window["low"]) & (scores <= window["high"])
                )
                top_k = matches[
                    np.lexsort((ids[candidates[matches]], -scores[matches]))[:count]
                ]
                result_keys = np.tile([anchor["id"], window_index], (len(top_k), 1))
                results.append(
                    np.column_stack(
                        [result_keys, ids[candidates[top_k]], scores[top_k]]
                    )
                )
    return pa.table(list(np.concatenate(results).T), _RESULT_COLUMNS)


class AngularIndex:
    """An index of rows with a unique ``id``, a ``label`` and an integer ``vector``, all non-null.

    ``rows`` holds the input with ``norm``, ``angles`` and ``cell`` added. The ``n_scored``
    accumulator counts the pairs that the bounds could not prune.
    """

    def __init__(
        self, rows: DataFrame, settings: AngularIndexSettings = AngularIndexSettings()
    ):
        spark = rows.sparkSession
        directions = _fit_directions(rows, settings)
        self.rows = checkpoint(_add_angles(rows, directions))
        self.n_scored = spark.sparkContext.accumulator(0)

        angle_columns = [col("angles")[k] for k in range(len(directions))]
        angle_bounds = [array(*map(agg_fn, angle_columns)) for agg_fn in (F.min, F.max)]
        aggregations = (
            F.count("*"),
            F.max(size("vector")),
            *angle_bounds,
            F.min("norm"),
            F.max("norm"),
        )
        cells, cell_sizes, dims, *cell_bounds = (
            np.array(column.to_pylist())
            for column in self.rows.groupBy("cell").agg(*aggregations).toArrow().columns
        )
        self._cells = cells.astype(np.int32)
        self._extent = Extent(*(bounds.T for bounds in cell_bounds))

        self._block_rows = max(
            settings.block_values // int(dims.max(initial=len(directions))), 1
        )
        # Split a small table into more blocks than memory requires, so that every task gets work.
        rows_per_partition = cell_sizes.sum() / int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        n_blocks = np.zeros(len(directions), int)
        n_blocks[self._cells] = np.ceil(
            cell_sizes / min(max(rows_per_partition, _MIN_BLOCK_ROWS), self._block_rows)
        )
        self._n_blocks = lit(n_blocks.tolist())[col("cell")]
        self._own_block = pmod(xxhash64("id"), self._n_blocks).cast("int")

    def search(self, asks: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Return the top ``count`` matches per anchor, window and block.

        ``asks`` holds the anchors: a subset of ``rows`` with a non-empty ``windows`` array of
        inclusive ``(low, high)`` score ranges, numbered from 0. Each anchor is compared with other
        rows that share its label if ``same_label``, and with rows of other labels otherwise. The
        output columns are ``anchor_id``, ``window``, ``id`` and ``score``.
        """
        cells, extent = self._cells, self._extent

        @arrow_udf("array<int>")
        def find_candidate_cells(anchors: pa.Array) -> pa.Array:
            is_candidate = np.array(
                [extent.overlaps(anchor) for anchor in anchors.to_pylist()]
            )
            return to_lists(
                pa.array(cells[np.nonzero(is_candidate)[1]]), is_candidate.sum(axis=1)
            )

        routed_df = asks.withColumn(
            "cells", find_candidate_cells(struct("angles", "norm", "windows"))
        )
        probes_df = (
            checkpoint(routed_df).withColumn("cell", explode("cells")).drop("cells")
        )
        all_blocks = explode(sequence(lit(0), self._n_blocks - 1))
        return self._visit(probes_df, all_blocks, count, same_label)

    def search_nearby(self, asks: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Search only each anchor's own block, as a cheap way to narrow an unbounded window."""
        return self._visit(asks, self._own_block, count, same_label)

    def _visit(
        self, probes_df: DataFrame, block: Column, count: int, same_label: bool
    ) -> DataFrame:
        probe_counts = dict(probes_df.groupBy("cell").count().collect())
        cells = range(self._cells.max(initial=0) + 1)
        n_salts = lit(
            [-(-probe_counts.get(cell, 0) // self._block_rows) for cell in cells]
        )
        n_salts = n_salts[col("cell")]
        salt = pmod(xxhash64("cell", "id"), n_salts).cast("int")
        salted_df = probes_df.withColumn("party", salt).withColumn("block", block)
        # Replicate each index block once per salt value (the "party" column).
        index_df = self.rows.filter(n_salts > 0).withColumn("block", self._own_block)
        index_df = index_df.withColumn("party", explode(sequence(lit(0), n_salts - 1)))

        group_keys = ["cell", "block", "party"]
        cogrouped = (
            salted_df.toDF(*salted_df.columns)
            .groupBy(*group_keys)
            .cogroup(index_df.groupBy(*group_keys))
        )
        search_block = partial(_search_block, count, same_label, self.n_scored)
        return cogrouped.applyInArrow(
            search_block, ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
        )
