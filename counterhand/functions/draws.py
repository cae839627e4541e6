"""Deterministic random sampling.

Each value is a hash of a seed and a key. Unlike ``rand``, it does not depend on row order or
partitioning, so a retried task produces the same values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, struct, when, xxhash64

from counterhand.functions.arrays import ColumnOrName

DEFAULT_SEED = 42


def draw(n_choices: Column | int, seed: int, salt: str, *keys: ColumnOrName) -> Column:
    """Sample a uniform integer from 0 to ``n_choices - 1``, independently per salt and key."""
    return pmod(xxhash64(lit(f"{salt}:{seed}"), *keys), lit(n_choices))


def skip_excluded_index(index: Column, excluded: Column) -> Column:
    """Map an index over all choices but ``excluded`` to the full range; null excludes nothing."""
    return when(index >= excluded, index + 1).otherwise(index)


def random_sort_key(seed: int, key: ColumnOrName) -> Column:
    """Return a sort key that puts rows in a reproducible pseudorandom order."""
    return struct(xxhash64(lit(seed), key), key)
