"""Cell index with centroids and radii, used to prune exact nearest-neighbour searches."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from counterhand.functions import vectors
from counterhand.functions.arrays import ColumnOrName
from counterhand.functions.draws import random_sort_key
from counterhand.sources.storage import checkpoint

_SAMPLES_PER_CELL = 12
_KMEANS_ITERATIONS = 6


def fit_centres(points: DataFrame, width: int, max_cells: int, seed: int) -> np.ndarray:
    """Fit about sqrt(n) centroids for n points by running k-means on a sample.

    The centroids affect only the speed of an exact search, never its results.
    """
    n_cells = min(math.isqrt(points.count()), max_cells)
    sample_df = points.orderBy(random_sort_key(seed, "point_id")).limit(
        n_cells * _SAMPLES_PER_CELL
    )
    sample = vectors.to_matrix(sample_df.toArrow()["vector"], width)
    centres = sample[:n_cells].copy()
    for _ in range(_KMEANS_ITERATIONS):
        cell_ids = vectors.find_nearest_neighbours(sample, centres, 1)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, cell_ids, sample)
        counts = np.bincount(cell_ids, minlength=len(centres))
        centres = sums[counts > 0] / counts[counts > 0, None]
    return centres


def place(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Assign each point to its nearest centroid, adding ``cell`` (ID) and ``radius`` (distance)."""

    @arrow_udf("struct<cell: int, radius: double>")
    def assign_cells(batch: pa.Array) -> pa.Array:
        rows = vectors.to_matrix(batch, centres.shape[1])
        cell_ids = vectors.find_nearest_neighbours(rows, centres, 1)[:, 0]
        distances = np.linalg.norm(rows - centres[cell_ids], axis=1)
        return pa.StructArray.from_arrays([cell_ids, distances], ["cell", "radius"])

    assigned_df = points.withColumn("place", assign_cells("vector"))
    return checkpoint(assigned_df.select(*points.columns, "place.*"))


@dataclass(frozen=True)
class Cells:
    """The non-empty cells, with their IDs (``numbers``), ``centres`` and ``radii``."""

    numbers: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def of(cls, assigned_df: DataFrame, centres: np.ndarray) -> "Cells":
        """Build the index from points that ``place`` assigned to these centroids."""
        cell_radii = assigned_df.groupBy("cell").agg(F.max("radius")).collect()
        cell_ids, radii = map(np.array, zip(*sorted(cell_radii)))
        return cls(cell_ids.astype(np.int32), centres[cell_ids], radii)

    def closest(self, vector: ColumnOrName, count: int) -> Column:
        """Return the IDs of the ``count`` cells whose centroids are nearest to a vector."""
        count = min(count, len(self.centres))

        @arrow_udf("array<int>")
        def find_nearest_cells(batch: pa.Array) -> pa.Array:
            rows = vectors.to_matrix(batch, self.centres.shape[1])
            cell_ids = self.numbers[
                vectors.find_nearest_neighbours(rows, self.centres, count)
            ]
            return vectors.to_vectors(cell_ids, vectors.not_null(batch))

        return find_nearest_cells(vector)

    def within_reach(self, vector: ColumnOrName, max_sq_dist: ColumnOrName) -> Column:
        """Return all cells that may hold a point within the given squared distance of a vector."""

        @arrow_udf("array<int>")
        def find_candidate_cells(batch: pa.Array, max_sq_dists: pa.Array) -> pa.Array:
            rows = vectors.to_matrix(batch, self.centres.shape[1])
            radius = np.sqrt(max_sq_dists.to_numpy())[:, None]
            chunks = []
            for block, sq_dists in vectors.iter_distance_blocks(rows, self.centres):
                in_range = (
                    self._least_distances(rows[block], sq_dists.clip(0))
                    <= radius[block]
                )
                cell_ids = pa.array(self.numbers[np.nonzero(in_range)[1]])
                chunks.append(vectors.to_lists(cell_ids, in_range.sum(axis=1)))
            return pa.concat_arrays(chunks)

        return find_candidate_cells(vector, max_sq_dist)

    def _least_distances(self, rows: np.ndarray, sq_dists: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each row to any point in each cell.

        A cell's points lie within its radius, and beyond the hyperplane halfway between its
        centroid and the centroid nearest to the row.
        """
        nearest_centres = self.centres[sq_dists.argmin(axis=1)]
        spacing = np.sqrt(
            vectors.pairwise_squared_distances(nearest_centres, self.centres)
        )
        scale = np.linalg.norm(rows, axis=1)[:, None] + np.linalg.norm(
            self.centres, axis=1
        )
        eps = 1e-5 * (scale + self.radii) + np.finfo(float).tiny
        plane_dist = (sq_dists - sq_dists.min(axis=1, keepdims=True) - eps**2) / (
            2 * spacing + eps
        )
        return np.maximum(np.sqrt(sq_dists) - self.radii, plane_dist) - eps
