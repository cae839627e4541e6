"""Vector operations on array columns, and conversions between Arrow and NumPy inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    greatest,
    lit,
    negative,
    sqrt,
    transform,
    try_divide,
    zip_with,
)

from counterhand.functions.arrays import ColumnOrName, as_column, let

EMBEDDING_SIZE = 64

_BLOCK_VALUES = 1 << 18
_MIN_BLOCK_ROWS = 48


def _cast_to_doubles(vector: ColumnOrName) -> Column:
    return as_column(vector).cast("array<double>")


def _sum_of_squares(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)


def is_valid_vector(vector: ColumnOrName, size: int = EMBEDDING_SIZE) -> Column:
    """Check that a vector has ``size`` finite values that are not all zero."""
    infinity = float("inf")
    # NaN sorts above infinity, so it shows up as the maximum.
    max_abs = greatest(array_max(vector), negative(array_min(vector)))
    # Evaluates to null, and so fails the check, if any element is null.
    has_no_nulls = ~array_contains(vector, lit(infinity).cast("float"))
    is_valid = (
        (F.size(vector) == size) & has_no_nulls & (max_abs > 0) & (max_abs < infinity)
    )
    return coalesce(is_valid, lit(False))


def unit_vector(vector: ColumnOrName) -> Column:
    """L2-normalise a valid vector in double precision."""
    values = _cast_to_doubles(vector)
    return let(
        sqrt(_sum_of_squares(values)),
        lambda norm: transform(values, lambda value: try_divide(value, norm)),
    )


def unit_vector_in_batches(vector: ColumnOrName, size: int = EMBEDDING_SIZE) -> Column:
    """Compute ``unit_vector`` in an Arrow UDF, which is cheap if the vectors go to NumPy anyway."""

    @arrow_udf("array<double>")
    def normalise_batch(batch: pa.Array) -> pa.Array:
        return to_unit_vectors(to_matrix(batch, size), not_null(batch))

    return normalise_batch(vector)


def squared_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the squared Euclidean distance in double precision."""
    return _sum_of_squares(
        zip_with(_cast_to_doubles(left), _cast_to_doubles(right), lambda a, b: a - b)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert the non-null vectors to the rows of a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(-1, dim)
    )


def to_lists(
    values: pa.Array, lengths: np.ndarray, valid_mask: np.ndarray | None = None
) -> pa.Array:
    """Split ``values`` into consecutive lists, with nulls where ``valid_mask`` is false."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    null_mask = None if valid_mask is None else pa.array(~valid_mask)
    return pa.ListArray.from_arrays(offsets, values, mask=null_mask)


def to_vectors(matrix: np.ndarray, valid_mask: np.ndarray) -> pa.Array:
    """Convert matrix rows to Arrow vectors, inserting nulls where ``valid_mask`` is false."""
    return to_lists(pa.array(matrix.ravel()), valid_mask * matrix.shape[1], valid_mask)


def to_unit_vectors(
    matrix: np.ndarray, valid_mask: np.ndarray, dtype: type = np.float64
) -> pa.Array:
    """Like ``to_vectors``, but L2-normalise each row. A zero or non-finite norm gives null."""
    norms = np.linalg.norm(matrix, axis=1)
    has_valid_norm = np.isfinite(norms) & (norms > 0)
    output_mask = valid_mask.copy()
    output_mask[valid_mask] = has_valid_norm
    return to_vectors(
        (matrix[has_valid_norm] / norms[has_valid_norm, None]).astype(dtype),
        output_mask,
    )


def split_list_batch(lists: pa.Array) -> list[pa.Array]:
    """Split a batch of lists into chunks by total element count, since some lists are long."""
    cumulative_lengths = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
    boundaries = [
        0,
        *np.flatnonzero(np.diff(cumulative_lengths // _BLOCK_VALUES)) + 1,
        len(lists),
    ]
    return [lists[start:stop] for start, stop in pairwise(boundaries)]


def not_null(values: pa.Array) -> np.ndarray:
    """Return a boolean mask of the non-null values."""
    return values.is_valid().to_numpy(zero_copy_only=False)


def iter_distance_blocks(
    queries: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield squared distances to all ``candidates``, using one matrix product per query block."""
    candidate_terms = np.column_stack(
        [-2 * candidates, np.square(candidates).sum(axis=1), np.ones(len(candidates))]
    )
    block_size = max(_MIN_BLOCK_ROWS, _BLOCK_VALUES // max(len(candidates), 1))
    for start in range(0, len(queries), block_size):
        block = queries[start : start + block_size]
        query_terms = np.column_stack(
            [block, np.ones(len(block)), np.square(block).sum(axis=1)]
        )
        yield slice(start, start + block_size), query_terms @ candidate_terms.T


def pairwise_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between two small sets of vectors."""
    distances = left @ (-2 * right.T)
    distances += np.square(left).sum(axis=1)[:, None]
    distances += np.square(right).sum(axis=1)
    return np.maximum(distances, 0, out=distances)


def find_nearest_neighbours(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's ``k`` nearest candidates, in no particular order."""
    neighbours = np.empty((len(queries), k), np.int32)
    for block, distances in iter_distance_blocks(queries, candidates):
        neighbours[block] = np.argpartition(distances, k - 1, axis=1)[:, :k]
    return neighbours
