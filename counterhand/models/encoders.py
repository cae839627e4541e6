"""Sentence encoders that map a text column to a column of unit-length embeddings."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lower, when

from counterhand.functions import text, vectors
from counterhand.functions.arrays import ColumnOrName, as_column
from counterhand.models.hashed_features import hashed_vector, hashed_vector_in_batches

HASHED_DIM = 256

EncodeTexts = Callable[[list[str]], np.ndarray]


@dataclass(frozen=True)
class Encoder:
    """A text encoder. ``encode`` returns a unit vector of ``width`` floats, or null for blank text.

    ``encode_in_batches`` returns the same result and is optimised for vectors that feed a Python
    step. Vectors from different encoders are not comparable, so saved models record the ``name``.
    """

    name: str
    width: int
    encode: Callable[[ColumnOrName], Column]
    encode_in_batches: Callable[[ColumnOrName], Column]

    def caseless(self) -> "Encoder":
        """Return a copy of this encoder that lowercases its input."""
        return replace(
            self,
            encode=lambda column: self.encode(lower(column)),
            encode_in_batches=lambda column: self.encode_in_batches(lower(column)),
        )


def hashed_encoder(width: int = HASHED_DIM) -> Encoder:
    """Create a feature-hashing encoder over words and character trigrams.

    It needs no download, training or Python worker. It captures lexical overlap and tolerates
    typos, but does not recognise synonyms.
    """
    encode_fns = (
        partial(fn, width) for fn in (hashed_vector, hashed_vector_in_batches)
    )
    return Encoder(f"hashed-{width}", width, *encode_fns)


def model_encoder(
    name: str, width: int, load_model: Callable[[], EncodeTexts], batch_size: int = 64
) -> Encoder:
    """Create an encoder that wraps a user-supplied model.

    ``load_model`` runs once per task and returns a function that maps a list of texts to a matrix
    with one row per text. Texts are deduplicated within each Arrow batch, then batched by length
    to minimise padding.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            texts = batch.drop_null().dictionary_encode()
            length_order = pc.sort_indices(pc.utf8_length(texts.dictionary)).to_numpy()
            embeddings = np.empty((len(length_order), width))
            for start in range(0, len(length_order), batch_size):
                indices = length_order[start : start + batch_size]
                embeddings[indices] = model(texts.dictionary.take(indices).to_pylist())
            rows = embeddings[texts.indices.to_numpy()]
            yield vectors.to_unit_vectors(rows, vectors.not_null(batch), np.float32)

    def encode(column: ColumnOrName) -> Column:
        non_blank_text = when(text.has_text(column), as_column(column))
        return arrow_udf(encode_batches, "array<float>")(non_blank_text)

    return Encoder(name, width, encode, encode)
