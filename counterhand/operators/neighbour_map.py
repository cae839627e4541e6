"""A 2D layout of vectors that uses t-SNE forces to keep nearest neighbours close.

Every distinct vector is a node in a k-nearest-neighbour graph, initialised by PCA. Each iteration
joins nodes to their neighbours' positions to compute attraction. Repulsion is approximated from
node counts on a grid (Linderman et al., 2019), so no iteration compares all pairs and only the grid
is collected. The layout's area scales with the number of nodes.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    sort_array,
    stddev_pop,
    struct,
    tanh,
    xxhash64,
)

from counterhand.functions.draws import DEFAULT_SEED
from counterhand.models.layout import project_pca_2d
from counterhand.operators.hot_keys import lookup_join, choose_lookup_join
from counterhand.operators.neighbours import Nearest, ProbeSettings, approximate_index
from counterhand.sources.storage import checkpoint

# Forces decay over a distance of about 1, which cells of this width can resolve.
_CELL_WIDTH = 0.4
_FEWEST_CELLS, MOST_CELLS = 256, 1_024
_INITIAL_SPREAD = 0.2
_MOMENTUM = 0.5
_STATE_COLUMNS = ("x", "y", "dx", "dy")


class _Grid(NamedTuple):
    """A square grid centred on the origin. ``cells`` is the number of cells per side."""

    cells: int
    width: float

    @classmethod
    def for_nodes(cls, n_nodes: int, max_cells: int) -> "_Grid":
        """Allow about one cell's area per node. Beyond ``max_cells`` per side, widen the cells."""
        side = max(math.isqrt(n_nodes), _FEWEST_CELLS)
        return cls(min(side, max_cells), _CELL_WIDTH * max(side / max_cells, 1))

    @property
    def radius(self) -> float:
        return (self.cells // 2 - 2) * self.width


def _init_positions(nodes: DataFrame, width: int, grid: _Grid) -> DataFrame:
    projected = checkpoint(project_pca_2d(nodes, width).drop("vector"))
    stddevs = projected.agg(stddev_pop("x"), stddev_pop("y")).first()
    scaled_coords = (
        (grid.radius * tanh(col(axis) * _INITIAL_SPREAD / (stddev or 1))).alias(axis)
        for axis, stddev in zip("xy", stddevs)
    )
    return projected.select("node", *scaled_coords).selectExpr(
        "*", "0D AS dx", "0D AS dy"
    )


def _build_knn_edges(nodes: DataFrame, width: int, k: int, seed: int) -> DataFrame:
    """Return an edge per node and ``neighbour``, with ``rank`` from 1 and a self-loop at rank 0."""
    points = nodes.selectExpr("node AS point_id", "vector")
    index = approximate_index(
        points, Nearest(k + 1, width), ProbeSettings(seed=seed), distinct=True
    )
    ranked = "posexplode(array_prepend(array_remove(neighbours.point_id, node), node))"
    return index.join(nodes, ["node"]).selectExpr(
        "node", f"{ranked} AS (rank, neighbour)"
    )


def _compute_repulsion(positions: DataFrame, grid: _Grid) -> np.ndarray:
    """Compute the repulsive force from all nodes at each grid point, as a complex number."""
    cells = (
        (F.round(col(axis) / grid.width) + grid.cells // 2).cast("int") for axis in "xy"
    )
    column, row, count = positions.groupBy(*cells).count().toArrow().columns
    density = np.zeros((2 * grid.cells, 2 * grid.cells))
    density[column.to_numpy(), row.to_numpy()] = count.to_numpy()

    axis_offsets = np.fft.fftfreq(len(density)) * len(density) * grid.width
    offsets = axis_offsets[:, None] + 1j * axis_offsets
    kernel = 1 / (1 + np.abs(offsets) ** 2)
    density_fft = np.fft.fft2(density)
    kernel_sums, repulsion = (
        np.fft.ifft2(density_fft * np.fft.fft2(k))
        for k in (kernel, kernel**2 * offsets)
    )
    return (
        repulsion[: grid.cells, : grid.cells]
        * density.sum()
        / max((kernel_sums.real * density).sum(), 1)
    )


def _interpolate_forces(
    forces: np.ndarray, coords: np.ndarray, grid: _Grid
) -> np.ndarray:
    corner, fractions = np.divmod(np.array([coords.real, coords.imag]) / grid.width, 1)
    (column, row), (frac_x, frac_y) = corner.astype(int) + grid.cells // 2, fractions
    return sum(
        forces[column + a, row + b] * np.abs((1 - a - frac_x) * (1 - b - frac_y))
        for a in (0, 1)
        for b in (0, 1)
    )


def _update_positions(
    positions: DataFrame, neighbour_states: DataFrame, grid: _Grid
) -> DataFrame:
    repulsion = _compute_repulsion(positions, grid)

    @arrow_udf(", ".join(f"{name} double" for name in _STATE_COLUMNS))
    def update_state(neighbourhoods: pa.Array) -> pa.Array:
        rank, x, y, dx, dy = (
            field.to_numpy() for field in neighbourhoods.flatten().flatten()
        )
        parent_idx = pc.list_parent_indices(neighbourhoods).to_numpy()
        coords = x + 1j * y
        self_idx = np.flatnonzero(rank == 0)
        offsets = coords - coords[self_idx][parent_idx]
        weights = (rank > 0) / np.maximum(rank, 1)
        attraction = weights / (1 + np.abs(offsets) ** 2)
        force = np.add.reduceat(attraction * offsets, self_idx)
        force += np.add.reduceat(weights, self_idx) * _interpolate_forces(
            repulsion, coords[self_idx], grid
        )
        velocity = _MOMENTUM * (dx + 1j * dy)[self_idx] + force / np.maximum(
            np.add.reduceat(attraction, self_idx), 1e-9
        )
        new_coords = np.clip(
            [x[self_idx] + velocity.real, y[self_idx] + velocity.imag],
            -grid.radius,
            grid.radius,
        )
        return pa.StructArray.from_arrays(
            [*new_coords, *(new_coords - [x[self_idx], y[self_idx]])], _STATE_COLUMNS
        )

    # Only a node's own velocity is used, and zeros compress away in the shuffle.
    velocities = {name: expr(f"IF(rank = 0, {name}, 0D)") for name in ("dx", "dy")}
    return (
        neighbour_states.withColumns(velocities)
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("rank", *_STATE_COLUMNS))).alias(
                "neighbourhood"
            )
        )
        .select("node", update_state("neighbourhood").alias("state"))
        .select("node", "state.*")
    )


def compute_layout(
    df: DataFrame,
    width: int,
    k: int = 10,
    steps: int = 20,
    seed: int = DEFAULT_SEED,
    max_cells: int = MOST_CELLS,
) -> DataFrame:
    """Add ``x`` and ``y`` to rows with a unique ``example_id``; equal vectors share coordinates."""
    keyed = df.withColumn("node", xxhash64("vector"))
    nodes = checkpoint(
        keyed.filter("vector IS NOT NULL")
        .select("node", "vector")
        .dropDuplicates(["node"])
    )
    edges = checkpoint(_build_knn_edges(nodes, width, k, seed))
    grid = _Grid.for_nodes(nodes.count(), max_cells)
    positions = _init_positions(nodes, width, grid)
    join = choose_lookup_join(positions)
    for _ in range(steps):
        neighbour_states = join(
            edges,
            positions.withColumnRenamed("node", "neighbour"),
            "neighbour",
            "node",
            "inner",
        )
        positions = checkpoint(_update_positions(positions, neighbour_states, grid))
    return lookup_join(keyed, positions, "node", "example_id", "left").select(
        *df.columns, "x", "y"
    )
