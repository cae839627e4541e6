"""Build and load the assistant's serving artifacts: persisted tables and models."""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from counterhand.functions import vectors
from counterhand.functions.draws import DEFAULT_SEED
from counterhand.models.encoders import Encoder, hashed_encoder
from counterhand.models.projection import (
    EPOCHS,
    LAYER_WIDTHS,
    TRIPLETS_PER_EPOCH,
    Projection,
    fit_projection,
)
from counterhand.models.svc import LinearClassifier
from counterhand.models.tagger import PASSES, Tagger, TaggerSettings
from counterhand.operators import catalog, examples, faq, gazetteer, labelling
from counterhand.operators.keyword_index import KeywordIndex, with_search_columns
from counterhand.operators.stored_index import StoredIndex, write_index
from counterhand.session import run_concurrently
from counterhand.sources import storage
from counterhand.sources.tables import read_table, table_path, validate_tables

PROJECTED_WIDTH = LAYER_WIDTHS[-1]

# Artifacts built from encoded text are only compatible with the encoder that produced them.
_ENCODER_SPECIFIC_ARTIFACTS = (
    "text_classifier",
    "text_projection",
    "text_svc",
    "faq_text_index",
)
# File in each artifact's directory that records the inputs it was built from.
_INPUT_FINGERPRINT_FILE = "_inputs"
# The index is nested in the catalog directory so that it is deleted along with the catalog. The
# underscore prefix makes Spark skip it when reading the catalog.
_PATH_OVERRIDES = {"catalog_index": "catalog/_index"}
# File in the tagger's directory that identifies the updates subdirectory for the current build.
_LINEAGE_FILE = "_lineage"


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training length and model size. Increase them for large inputs."""

    tagger_passes: int = PASSES
    tagger: TaggerSettings = TaggerSettings()
    projection_epochs: int = EPOCHS
    triplets_per_epoch: int = TRIPLETS_PER_EPOCH


@dataclass(frozen=True)
class Artifacts:
    """An artifact store with one subdirectory per table or model."""

    spark: SparkSession
    folder: str
    encoder: Encoder = field(default_factory=hashed_encoder)
    seed: int = DEFAULT_SEED
    training: TrainingSettings = TrainingSettings()

    def path(self, name: str) -> str:
        """Return the storage path of an artifact."""
        suffix = f"/{self.encoder.name}" if name in _ENCODER_SPECIFIC_ARTIFACTS else ""
        return f"{self.folder}/{_PATH_OVERRIDES.get(name, name)}{suffix}"

    def has(self, name: str) -> bool:
        """Check whether an artifact has been fully written."""
        return storage.is_complete(self.spark, self.path(name))

    def table(self, name: str) -> DataFrame:
        """Read a stored table."""
        if not self.has(name):
            raise FileNotFoundError(f"no complete table in {self.path(name)}")
        return self.spark.read.parquet(self.path(name))

    def keyword_index(self) -> KeywordIndex:
        """Load the catalog for keyword search, using ``catalog_index`` if it has been built."""
        if self.has("catalog_index"):
            return StoredIndex(self.table("catalog"), self.path("catalog_index"))
        return KeywordIndex(self.table("catalog"))

    def tagger(self) -> Tagger:
        """Load the active tagger: the latest complete update, falling back to the base model."""
        updates_dir = self._tagger_updates()
        update_paths = (
            f"{updates_dir}/{name}"
            for name in reversed(storage.list_names(self.spark, updates_dir))
        )
        complete_paths = (
            path for path in update_paths if storage.is_complete(self.spark, path)
        )
        return Tagger.load(self.spark, next(complete_paths, self.path("tagger")))

    def update_tagger(self, annotations: DataFrame, passes: int = PASSES) -> Tagger:
        """Fine-tune the active tagger on manual annotations and save it as a new version.

        Other artifacts and earlier versions are left unchanged. The new version becomes active as
        soon as it is fully written, and is superseded when the tagger is rebuilt.
        """
        records = storage.checkpoint(labelling.get_latest_manual_records(annotations))
        updated_tagger = self.tagger().resume(records, passes, self.seed)
        updates_dir = self._tagger_updates()
        version = (
            max(map(int, storage.list_names(self.spark, updates_dir)), default=0) + 1
        )
        updated_tagger.save(self.spark, f"{updates_dir}/{version:06d}")
        return updated_tagger

    def projection(self, name: str = "projection") -> Projection:
        """Load the projection for precomputed embeddings, or the encoder's ``text_projection``."""
        return Projection.load(self.spark, self.path(name))

    def classifier(self, name: str) -> LinearClassifier:
        """Load an intent classifier: ``svc``, ``text_svc`` or ``text_classifier``."""
        return LinearClassifier.load(self.spark, self.path(name))

    def build(
        self, data_dir: str, names: Collection[str], afresh: bool = False
    ) -> "Artifacts":
        """Bring the named artifacts and their dependencies up to date with the input tables.

        All inputs are validated before anything is written. Unless ``afresh`` is set, complete
        artifacts whose input files and settings are unchanged are skipped, so an interrupted build
        can be resumed by rerunning it.
        """
        chains = _get_required_chains(names)
        fingerprints = self._stamps(data_dir, chains)
        to_build = {
            name
            for name, expected in fingerprints.items()
            if afresh or self._stamp(name) != expected
        }
        if "catalog" in to_build:
            to_build |= fingerprints.keys() & {"catalog_index"}
        return self._make(
            data_dir, chains, {name: fingerprints[name] for name in to_build}
        )

    def complete(self, data_dir: str, names: Collection[str]) -> "Artifacts":
        """Build only missing artifacts, keeping existing ones even if they are stale."""
        required = _get_required_chains([name for name in names if not self.has(name)])
        chains = [
            [spec for spec in chain if not self.has(spec.name)] for chain in required
        ]
        return self._make(data_dir, chains, self._stamps(data_dir, chains))

    def _tagger_updates(self) -> str:
        path = f"{self.path('tagger')}/{_LINEAGE_FILE}"
        lineage = (
            storage.read_bytes(self.spark, path)
            if storage.exists(self.spark, path)
            else b""
        )
        return f"{self.path('tagger')}/_updates{lineage.decode()}"

    def _stamps(self, data_dir: str, chains: "_Chains") -> dict[str, bytes]:
        """Fingerprint each artifact's input files and settings, including upstream ones."""
        tables = sorted(
            {table for chain in chains for spec in chain for table in spec.tables}
        )
        validate_tables(self.spark, data_dir, tables)
        paths = (table_path(data_dir, table) for table in tables)
        results = run_concurrently(
            self.spark, *(partial(storage.fingerprint, self.spark, p) for p in paths)
        )
        table_fingerprints = dict(zip(tables, results))
        artifact_fingerprints = {}
        for chain in chains:
            inputs = {"seed": self.seed}
            for spec in chain:
                inputs |= {table: table_fingerprints[table] for table in spec.tables}
                inputs |= {name: asdict(self.training)[name] for name in spec.settings}
                artifact_fingerprints[spec.name] = json.dumps(inputs).encode()
        return artifact_fingerprints

    def _stamp(self, name: str) -> bytes | None:
        path = f"{self.path(name)}/{_INPUT_FINGERPRINT_FILE}"
        has_fingerprint = self.has(name) and storage.exists(self.spark, path)
        return storage.read_bytes(self.spark, path) if has_fingerprint else None

    def _make(
        self, data_dir: str, chains: "_Chains", to_build: Mapping[str, bytes]
    ) -> "Artifacts":
        def build_chain(chain: Sequence[_ArtifactSpec]) -> None:
            for name, tables, build_fn, _ in (
                spec for spec in chain if spec.name in to_build
            ):
                build_fn(
                    self,
                    self.path(name),
                    *(read_table(self.spark, data_dir, t) for t in tables),
                )
                storage.write_bytes(
                    self.spark,
                    f"{self.path(name)}/{_INPUT_FINGERPRINT_FILE}",
                    to_build[name],
                )

        run_concurrently(
            self.spark, *(partial(build_chain, chain) for chain in chains if chain)
        )
        return self


def _make_catalog(_: Artifacts, path: str, listings: DataFrame) -> None:
    storage.write_table(with_search_columns(catalog.parse_listings(listings)), path)


def _make_catalog_index(built: Artifacts, path: str) -> None:
    write_index(built.table("catalog"), path)


def _make_comparators(_: Artifacts, path: str, phrases: DataFrame) -> None:
    storage.write_table(phrases, path)


def _make_gazetteer(_: Artifacts, path: str, entries: DataFrame) -> None:
    storage.write_table(gazetteer.normalise(entries), path)


def _make_corpus(
    built: Artifacts, path: str, messages: DataFrame, listings: DataFrame
) -> None:
    gazetteer_df = built.table("gazetteer")
    storage.write_table(
        labelling.annotated_corpus(messages, listings, gazetteer_df), path
    )


def _make_tagger(built: Artifacts, path: str) -> None:
    corpus = built.table("annotated_corpus")
    training = built.training
    Tagger.fit(corpus, training.tagger_passes, built.seed, training.tagger).save(
        built.spark, path
    )
    storage.write_bytes(
        built.spark, f"{path}/{_LINEAGE_FILE}", f"-{uuid.uuid4().hex}".encode()
    )


def _make_faq_index(built: Artifacts, path: str, entries: DataFrame) -> None:
    invalid_df = entries.filter(~vectors.is_valid_vector("embedding"))
    storage.write_table(invalid_df, f"{built.folder}/quarantine/faq")
    storage.write_table(faq.index_by_embedding(entries), path)


def _make_faq_text_index(built: Artifacts, path: str, entries: DataFrame) -> None:
    storage.write_table(faq.index_by_wording(entries, built.encoder), path)


def _save_projection(
    built: Artifacts, path: str, train_df: DataFrame, input_dim: int
) -> None:
    training_args = (
        built.training.projection_epochs,
        built.seed,
        built.training.triplets_per_epoch,
    )
    state = fit_projection(
        train_df, f"{built.folder}/checkpoints", input_dim, *training_args
    )
    state.projection.save(built.spark, path)


def _make_projection(built: Artifacts, path: str, intent_examples: DataFrame) -> None:
    _save_projection(
        built,
        path,
        examples.filter_usable(intent_examples, "train"),
        vectors.EMBEDDING_SIZE,
    )


def _make_knn(built: Artifacts, path: str, intent_examples: DataFrame) -> None:
    train_df = examples.filter_usable(intent_examples, "train")
    storage.write_table(
        train_df.withColumn("vector", built.projection().project("vector")), path
    )


def _make_svc(built: Artifacts, path: str) -> None:
    LinearClassifier.fit(built.table("knn"), PROJECTED_WIDTH).save(built.spark, path)


def _make_text_classifier(
    built: Artifacts, path: str, intent_examples: DataFrame
) -> None:
    train_df = examples.encode_examples(intent_examples, "train", built.encoder)
    LinearClassifier.fit(train_df, built.encoder.width).save(built.spark, path)


def _make_text_projection(
    built: Artifacts, path: str, intent_examples: DataFrame
) -> None:
    train_df = storage.checkpoint(
        examples.encode_examples(intent_examples, "train", built.encoder.caseless())
    )
    _save_projection(built, path, train_df, built.encoder.width)


def _make_text_svc(built: Artifacts, path: str, intent_examples: DataFrame) -> None:
    train_df = examples.encode_examples(
        intent_examples, "train", built.encoder.caseless()
    )
    projected_df = train_df.withColumn(
        "vector", built.projection("text_projection").project("vector")
    )
    LinearClassifier.fit(projected_df, PROJECTED_WIDTH).save(built.spark, path)


class _ArtifactSpec(NamedTuple):
    name: str
    tables: Sequence[str]
    make: Callable[..., None]
    settings: Sequence[str] = ()


_Chains = Sequence[Sequence[_ArtifactSpec]]
_PROJECTION_SETTINGS = ("projection_epochs", "triplets_per_epoch")

# Each artifact depends on its input tables and on the preceding artifacts in its chain.
_DEPENDENCY_CHAINS = (
    [
        _ArtifactSpec("catalog", ["listings"], _make_catalog),
        _ArtifactSpec("catalog_index", [], _make_catalog_index),
    ],
    [_ArtifactSpec("comparator_phrases", ["comparator_phrases"], _make_comparators)],
    [
        _ArtifactSpec("gazetteer", ["gazetteer"], _make_gazetteer),
        _ArtifactSpec("annotated_corpus", ["messages", "listings"], _make_corpus),
        _ArtifactSpec("tagger", [], _make_tagger, ["tagger_passes", "tagger"]),
    ],
    [_ArtifactSpec("faq_index", ["faq"], _make_faq_index)],
    [_ArtifactSpec("faq_text_index", ["faq"], _make_faq_text_index)],
    [
        _ArtifactSpec(
            "projection", ["intent_examples"], _make_projection, _PROJECTION_SETTINGS
        ),
        _ArtifactSpec("knn", ["intent_examples"], _make_knn),
        _ArtifactSpec("svc", [], _make_svc),
    ],
    [_ArtifactSpec("text_classifier", ["intent_examples"], _make_text_classifier)],
    [
        _ArtifactSpec(
            "text_projection",
            ["intent_examples"],
            _make_text_projection,
            _PROJECTION_SETTINGS,
        ),
        _ArtifactSpec("text_svc", ["intent_examples"], _make_text_svc),
    ],
)
ARTIFACT_NAMES = tuple(spec.name for chain in _DEPENDENCY_CHAINS for spec in chain)


def _get_required_chains(names: Collection[str]) -> _Chains:
    """Return each dependency chain truncated after its last requested artifact."""
    if unknown := set(names) - set(ARTIFACT_NAMES):
        raise ValueError(f"unknown artifacts: {sorted(unknown)}")
    end_indices = (
        max((i for i, spec in enumerate(chain, 1) if spec.name in names), default=0)
        for chain in _DEPENDENCY_CHAINS
    )
    return [chain[:end] for chain, end in zip(_DEPENDENCY_CHAINS, end_indices)]
