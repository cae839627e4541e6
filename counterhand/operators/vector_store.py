"""Persisted nearest-neighbour indexes that support inserts, updates and deletes.

A store is a log of rows that are assigned to cells and sorted by cell. A row is deleted by
appending a tombstone with its key, so a change writes only the affected rows, and compaction drops
matching row and tombstone pairs. Points are the rows at level 0 and have a ``point_id`` of type
long, a ``vector`` and any additional columns.
"""

import uuid
from abc import ABC, abstractmethod
from functools import partial, reduce
from itertools import count
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit, xxhash64

from counterhand.functions.draws import DEFAULT_SEED
from counterhand.models.cells import Cells, fit_centres, place
from counterhand.models.weights import load_weights, save_weights
from counterhand.operators import neighbours
from counterhand.operators.hot_keys import lookup_join
from counterhand.operators.neighbours import (
    MAX_BROADCAST_BYTES,
    MAX_CELLS,
    BroadcastIndex,
    Nearest,
    PartitionedIndex,
    ProbedIndex,
    ProbeSettings,
    VectorIndex,
)
from counterhand.session import run_concurrently
from counterhand.sources.bucketed_table import collect_distinct_if_small
from counterhand.sources.part_log import Manifest, PartLog
from counterhand.sources.storage import checkpoint

_METADATA_COLUMN_TYPES = {
    "level": "int",
    "cell": "long",
    "radius": "double",
    "digest": "long",
    "step": "long",
    "is_mark": "boolean",
}
_ENTRY_KEYS = ["level", "point_id", "step"]
# A cell is split, and an exact index refitted, once it has grown by more than this factor.
_GROWTH_FACTOR = 4


def _to_entries(df: DataFrame, level: int) -> DataFrame:
    return df.drop("step").withColumns({"level": lit(level), "is_mark": lit(False)})


def _to_tombstones(df: DataFrame) -> DataFrame:
    return df.filter("step IS NOT NULL").selectExpr(
        *_ENTRY_KEYS, "cell", "true AS is_mark"
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _sort_entries(entries: DataFrame) -> DataFrame:
    return entries.orderBy("is_mark", "level", "cell", "point_id")


def _merged(entries: DataFrame) -> DataFrame:
    rows = entries.filter("NOT is_mark")
    tombstones = entries.filter("is_mark")
    return _sort_entries(
        _union_by_name(
            rows.join(tombstones, _ENTRY_KEYS, "anti"),
            tombstones.join(rows, _ENTRY_KEYS, "anti"),
        )
    )


def _drop_metadata(df: DataFrame, *kept: str) -> DataFrame:
    return df.drop(*(name for name in _METADATA_COLUMN_TYPES if name not in kept))


class VectorStore(ABC):
    """An index of ``width``-dimensional vectors persisted in a folder. Changes are atomic."""

    def __init__(self, spark: SparkSession, folder: str, width: int):
        self.log = PartLog(spark, folder, {"levels": "level", "marks": "int(is_mark)"})
        self.width = width

    def points(self) -> DataFrame:
        """Return the points currently in the store."""
        return _drop_metadata(self._rows(0))

    def insert(self, points: DataFrame) -> None:
        """Upsert points by ``point_id``. Unchanged points are not rewritten."""
        added = self._new(self._digested(points))
        self._change(added, self._rows(0).join(added, "point_id", "semi"))

    def remove(self, ids: DataFrame) -> None:
        """Delete the points whose ``point_id`` appears in ``ids``."""
        stored = self._rows(0)
        self._change(
            _drop_metadata(stored.limit(0)), stored.join(ids, "point_id", "semi")
        )

    def up_to_date(self, points: DataFrame, nearest: Nearest) -> VectorIndex:
        """Incrementally sync the store to match ``points`` exactly, and return its index."""
        incoming = self._digested(points)
        self._change(
            self._new(incoming),
            self._rows(0).join(incoming, ["point_id", "digest"], "anti"),
        )
        return self.index(nearest)

    @abstractmethod
    def index(self, nearest: Nearest) -> VectorIndex:
        """Load the current index without fitting or writing anything."""

    @abstractmethod
    def _entries(
        self, added: DataFrame, removed: DataFrame, details: dict[str, Any]
    ) -> list[DataFrame]:
        """Build the rows and tombstones for a change, updating ``details`` in place."""

    def _digested(self, points: DataFrame) -> DataFrame:
        if not self.log.manifest().version:
            metadata_columns = {
                name: lit(None).cast(dtype)
                for name, dtype in _METADATA_COLUMN_TYPES.items()
            }
            self.log.commit(
                Manifest(1, points.withColumns(metadata_columns).schema.jsonValue())
            )
        return points.withColumn("digest", xxhash64(*sorted(points.columns)))

    def _new(self, incoming: DataFrame) -> DataFrame:
        return incoming.join(self._rows(0), ["point_id", "digest"], "anti")

    def _change(self, added: DataFrame, removed: DataFrame) -> None:
        added, removed = run_concurrently(
            self.log.spark, partial(checkpoint, added), partial(checkpoint, removed)
        )
        n_added, n_removed = run_concurrently(
            self.log.spark, added.count, removed.count
        )
        if n_added or n_removed:
            details = dict(self.log.manifest().details)
            details["n_points"] = details.get("n_points", 0) + n_added - n_removed
            entries = _union_by_name(
                self.log.read().limit(0), *self._entries(added, removed, details)
            )
            versioned = entries.fillna({"step": self.log.manifest().version + 1})
            self.log.commit(
                self.log.prepare(_sort_entries(versioned), _merged, details)
            )

    def _rows(self, level: int) -> DataFrame:
        level_filter = f"level = {level}"
        rows = self.log.read(levels=(level, level)).filter(
            f"{level_filter} AND NOT is_mark"
        )
        tombstones = self.log.read(levels=(level, level), marks=(1, 1)).filter(
            f"{level_filter} AND is_mark"
        )
        return rows.join(tombstones, _ENTRY_KEYS, "anti")


class ExactStore(VectorStore):
    """A store for exact search. Each new point is assigned to the nearest stored centroid.

    Centroids affect only how much a search can prune. They are refitted whenever the point count
    grows by more than ``_GROWTH_FACTOR``, so each point is rewritten only a few times in total.
    """

    def index(
        self, nearest: Nearest, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> VectorIndex:
        stored = _drop_metadata(self._rows(0), "cell", "radius")
        assigned = neighbours.limit_duplicate_vectors(stored, nearest.k)
        if neighbours.fits_broadcast_index(
            points := _drop_metadata(assigned), nearest, max_broadcast_bytes
        ):
            return BroadcastIndex(points, nearest)
        cells = Cells.of(assigned, self._centres(self.log.manifest().details))
        return PartitionedIndex(assigned.drop("radius"), nearest, cells=cells)

    def _entries(
        self, added: DataFrame, removed: DataFrame, details: dict[str, Any]
    ) -> list[DataFrame]:
        if details["n_points"] > _GROWTH_FACTOR * details.get("n_fitted", 0):
            retained = _drop_metadata(
                self._rows(0).join(removed, "point_id", "anti"), "digest"
            )
            added = _union_by_name(added, retained)
            removed = self._rows(0)
            details |= {
                "n_fitted": details["n_points"],
                "centres": f"centres/{uuid.uuid4().hex}",
            }
            weights = {
                "centres": fit_centres(added, self.width, MAX_CELLS, DEFAULT_SEED)
            }
            save_weights(
                self.log.spark, f"{self.log.folder}/{details['centres']}", weights
            )
        return [
            _to_tombstones(removed),
            _to_entries(place(added, self._centres(details)), 0),
        ]

    def _centres(self, details: dict[str, Any]) -> np.ndarray:
        weights, _ = load_weights(
            self.log.spark, f"{self.log.folder}/{details['centres']}"
        )
        return weights["centres"]


class ProbedStore(VectorStore):
    """A store for approximate search in similarly sized cells, whose centroids form the next level.

    It grows like a B-tree. Each new row is assigned to its nearest cell. Overflowing cells are
    reclustered from their own members and empty cells are dropped, which in turn updates the level
    above. When the top level exceeds ``top_cells``, it is clustered to create a new level.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        width: int,
        probing: ProbeSettings = ProbeSettings(),
    ):
        super().__init__(spark, folder, width)
        self._probing = probing

    def index(self, nearest: Nearest, level: int = 0) -> VectorIndex:
        rows = self._rows(level)
        if self._rows(level + 1).isEmpty():
            return BroadcastIndex(self._as_points(rows, level).drop("cell"), nearest)

        def read_cell_members(cells: DataFrame) -> DataFrame:
            cell_ids = collect_distinct_if_small(cells)
            candidates = (
                rows
                if cell_ids is None
                else rows.filter(col("cell").isin([cell for cell, in cell_ids]))
            )
            return neighbours.limit_duplicate_vectors(
                self._as_points(candidates, level), nearest.k
            )

        centroid_index = self.index(
            Nearest(self._probing.cells_for(nearest.k), self.width), level + 1
        )
        return ProbedIndex(read_cell_members, centroid_index, nearest)

    def _as_points(self, df: DataFrame, level: int) -> DataFrame:
        return (
            df.select("point_id", "vector", "cell")
            if level
            else _drop_metadata(df, "cell")
        )

    def _entries(
        self, added: DataFrame, removed: DataFrame, details: dict[str, Any]
    ) -> list[DataFrame]:
        entries = []
        for level in count():
            entries.append(_to_tombstones(removed))
            retained = self._rows(level).join(removed, _ENTRY_KEYS, "anti")
            centroids = self._rows(level + 1)
            if centroids.isEmpty():
                unassigned = checkpoint(_union_by_name(retained, added))
                removed = centroids
                if level and unassigned.count() <= self._probing.top_cells:
                    return [*entries, _to_entries(added, level)]
            else:
                assigned, unassigned, dropped_cells = self._route(
                    level, retained, added, removed
                )
                entries.append(_to_entries(assigned, level))
                if dropped_cells.isEmpty():
                    return entries
                removed = checkpoint(
                    centroids.join(dropped_cells.toDF("point_id"), "point_id", "semi")
                )

            first_cell_id = details.get("next_cell", 0)
            n_unassigned = unassigned.count()
            details["next_cell"] = first_cell_id + n_unassigned
            members = _drop_metadata(unassigned, "digest")
            reassigned, added = neighbours.fit_cells(
                members, self.width, self._probing, first_cell_id
            )
            entries += [_to_tombstones(unassigned), _to_entries(reassigned, level)]

    def _route(
        self, level: int, kept: DataFrame, added: DataFrame, removed: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the new rows that fit their cells, the rows to recluster, and the cells to drop."""
        assigned = neighbours.assign_cells(
            added, self.index(Nearest(1, self.width), level + 1)
        )
        affected_cells = checkpoint(
            assigned.select("cell").union(removed.select("cell")).distinct()
        )
        members = checkpoint(
            _union_by_name(
                lookup_join(kept, affected_cells, "cell", "point_id", "semi"), assigned
            )
        )
        # Duplicate vectors cannot be split across cells, so count distinct vectors.
        cell_sizes = members.groupBy("cell").agg(
            count_distinct(xxhash64("vector")).alias("size")
        )
        valid_cells = cell_sizes.filter(
            f"size <= {_GROWTH_FACTOR * self._probing.cell_size}"
        )
        dropped_cells = checkpoint(affected_cells.join(valid_cells, "cell", "anti"))
        unassigned = checkpoint(
            lookup_join(members, dropped_cells, "cell", "point_id", "semi")
        )
        return (
            lookup_join(assigned, dropped_cells, "cell", "point_id", "anti"),
            unassigned,
            dropped_cells,
        )
