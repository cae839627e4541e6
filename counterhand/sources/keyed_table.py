"""Upserts into plain Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from counterhand.sources import storage

# Parts are compacted until each is at least this many times the size of all newer parts combined.
_SIZE_RATIO = 2


def _get_load_range(part: str) -> range:
    first, last = map(int, part.split("-"))
    return range(first, last + 1)


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table that keeps the latest row per ``key``, as ranked by the ``order`` columns.

    Each upsert appends a new part, so its cost scales with the batch rather than the table.
    Size-tiered compaction keeps the number of parts low, and small upserts never rewrite a large
    table. A part is an immutable directory named after the range of loads it contains, and becomes
    visible only once fully written. A failed upsert therefore loses no data, and loads may be
    replayed or arrive out of order. Only one writer at a time is supported.

    A writer deletes its own parts one compaction after they are superseded, which gives readers
    time to finish. Parts from earlier writers are left in place and listed by ``superseded``.
    """

    spark: SparkSession
    folder: str
    key: str
    order: Sequence[str]
    _own_parts: set[str] = field(
        default_factory=set, init=False, compare=False, repr=False
    )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        if not (parts := self._live_parts()):
            raise FileNotFoundError(f"nothing is stored in {self.folder}")
        return self._merged(parts)

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys and replace the entire row of any key that has a newer version."""
        older_parts = self._live_parts()
        load_id = _get_load_range(older_parts[-1]).stop if older_parts else 1
        parts_to_merge = [self._write(self._newest(df), load_id, load_id)]
        while older_parts and self._size(older_parts[-1]) < _SIZE_RATIO * sum(
            map(self._size, parts_to_merge)
        ):
            parts_to_merge.insert(0, older_parts.pop())
        self._merge(parts_to_merge)

    def compact(self) -> None:
        """Merge all parts into one, which can then be read without a shuffle."""
        self._merge(self._live_parts())

    def superseded(self) -> list[str]:
        """Return the names of the parts that are no longer read."""
        return sorted(
            set(storage.list_names(self.spark, self.folder)) - set(self._live_parts())
        )

    def _merge(self, parts: list[str]) -> None:
        if len(parts) > 1:
            for expired_part in self._own_parts.intersection(self.superseded()):
                storage.remove(self.spark, f"{self.folder}/{expired_part}")
                self._own_parts.remove(expired_part)
            self._write(
                self._merged(parts),
                _get_load_range(parts[0])[0],
                _get_load_range(parts[-1])[-1],
            )

    def _merged(self, parts: list[str]) -> DataFrame:
        df = self.spark.read.parquet(*(f"{self.folder}/{part}" for part in parts))
        return df if len(parts) == 1 else self._newest(df)

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name != self.key]
        latest_row = max_by(struct(*value_columns), struct(*self.order))
        return (
            df.groupBy(self.key)
            .agg(latest_row.alias("newest"))
            .select(self.key, "newest.*")
        )

    def _write(self, df: DataFrame, first_load_id: int, last_load_id: int) -> str:
        part = f"{first_load_id:09d}-{last_load_id:09d}"
        storage.write_table(df, f"{self.folder}/{part}")
        self._own_parts.add(part)
        return part

    def _size(self, part: str) -> int:
        return storage.size_in_bytes(self.spark, f"{self.folder}/{part}")

    def _live_parts(self) -> list[str]:
        """Return complete parts covering all loads, oldest first, preferring wider load ranges."""
        names = storage.list_names(self.spark, self.folder)
        parts = []
        next_load_id = 1
        for part in sorted(
            names,
            key=lambda name: (_get_load_range(name).start, -_get_load_range(name).stop),
        ):
            if _get_load_range(part).start == next_load_id and storage.is_complete(
                self.spark, f"{self.folder}/{part}"
            ):
                parts.append(part)
                next_load_id = _get_load_range(part).stop
        return parts
