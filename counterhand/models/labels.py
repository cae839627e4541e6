"""The set of labels that a model is trained on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

MAX_MODEL_BYTES = 1 << 30


def count_labels(
    df: DataFrame,
    column: str,
    bytes_per_label: int = 8,
    max_bytes: int = MAX_MODEL_BYTES,
) -> dict[str, int]:
    """Return the row count per label, sorted by label in code point order.

    Label cardinality is not capped. Because the labels become part of a model that is sent to
    every task, their size including weights is checked before collecting them, and ``ValueError``
    is raised if it exceeds ``max_bytes``.
    """
    counts = df.groupBy(column).count()
    n_bytes = counts.agg(F.sum(octet_length(column) + bytes_per_label)).first()[0] or 0
    if n_bytes > max_bytes:
        raise ValueError(
            f"a model of every {column} takes {n_bytes} bytes, over the {max_bytes} allowed"
        )
    return dict(sorted(counts.collect()))
