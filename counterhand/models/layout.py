"""2D projection of vectors, for visualising how well the intents separate."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from counterhand.functions import vectors
from counterhand.models.weights import sum_over_batches

_POINT_SCHEMA = "struct<x: double, y: double>"


def _with_coordinates(
    df: DataFrame, width: int, project: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    @arrow_udf(_POINT_SCHEMA)
    def project_batch(batch: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(project(vectors.to_matrix(batch, width)).T), "xy"
        )

    return df.withColumn("point", project_batch("vector")).select(
        *df.columns, "point.*"
    )


def project_pca_2d(df: DataFrame, width: int) -> DataFrame:
    """Project each centred ``vector`` onto the top two principal components as ``x`` and ``y``.

    The moments are aggregated in a single pass. Each component's sign is chosen so that its
    largest-magnitude entry is positive.
    """
    first_row = df.select("vector").first()
    if first_row is None:
        return _with_coordinates(df, width, lambda block: block[:, :2])
    # Shift by one of the vectors to keep the moments numerically stable for data far from zero.
    origin = np.array(first_row.vector)

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        shifted = vectors.to_matrix(batch["vector"], width) - origin
        augmented = np.pad(shifted, ((0, 0), (0, 1)), constant_values=1)
        return augmented.T @ augmented

    moments = sum_over_batches(df.select("vector"), compute_moments).reshape(
        width + 1, width + 1
    )
    mean = moments[-1, :-1] / moments[-1, -1]
    covariance = moments[:-1, :-1] / moments[-1, -1] - np.outer(mean, mean)
    components = np.linalg.eigh(covariance).eigenvectors[:, [-1, -2]]
    components *= np.sign(components[np.abs(components).argmax(axis=0), [0, 1]])
    return _with_coordinates(
        df, width, lambda block: (block - origin - mean) @ components
    )
