"""Cache rolled-up cells across batches for broad searches that recur in a stream.

"A laptop under some price" matches most of the catalog, so an inverted index cannot make it cheap.
However, its cells do not depend on the amount, and there is only one per distinct price. Once
cached, they serve every later request with the same keywords and bounded attributes.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws
from pyspark.sql.types import StructType

from counterhand.functions.arrays import ColumnOrName
from counterhand.sources import storage

MAX_GROUPS = 1 << 16

_GROUP_COLUMN = "cell_group"


def group_name(bounded: ColumnOrName = "bounded") -> Column:
    """Build a path-safe group name from a row's ``keywords_id`` and its bounded attributes."""
    return concat_ws("-", F.hex("keywords_id"), bounded)


class CellCache:
    """A cache of one summary's cells for a fixed catalog, partitioned by group in shared storage.

    Only folder paths are held in memory, up to ``max_groups``. A group is registered only after
    its cells are fully written, so a failed batch is safe to retry.
    """

    def __init__(self, spark: SparkSession, max_groups: int = MAX_GROUPS):
        self._spark, self._max_groups = spark, max_groups
        self._folders: dict[str, str | None] = {}
        self._schema = StructType()

    def has_room_for(self, groups: Collection[str]) -> bool:
        """Check whether the cache has capacity for all of these groups."""
        return len(self._folders) + len(self._missing(groups)) <= self._max_groups

    def read(
        self, groups: Collection[str], roll_up: Callable[[list[str]], DataFrame]
    ) -> DataFrame:
        """Read the cells of one or more groups, calling ``roll_up`` for cache misses."""
        if missing := self._missing(groups):
            self._keep(missing, roll_up(missing))
        folders = filter(None, map(self._folders.get, groups))
        return self._spark.read.schema(self._schema).parquet(*folders)

    def _missing(self, groups: Collection[str]) -> list[str]:
        return [group for group in groups if group not in self._folders]

    def _keep(self, groups: Collection[str], cells: DataFrame) -> None:
        """Write cells to the cache. Groups with no matches get no folder but are still recorded."""
        folder = storage.new_work_folder(self._spark, "cells")
        cells.withColumn(_GROUP_COLUMN, group_name()).write.partitionBy(
            _GROUP_COLUMN
        ).parquet(folder)
        self._schema, written_partitions = cells.schema, set(
            storage.list_names(self._spark, folder)
        )
        for group in groups:
            partition = f"{_GROUP_COLUMN}={group}"
            self._folders[group] = (
                f"{folder}/{partition}" if partition in written_partitions else None
            )
