"""Shared fixtures: a local Spark session, input data directories and I/O metrics."""

import os
from contextlib import suppress
from pathlib import Path

import pytest

from counterhand.artifacts import ARTIFACT_NAMES, Artifacts
from counterhand.session import get_session
from counterhand.sources import storage
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import get_file_scans, write_tables

# The optimising JIT compiler is not worth its overhead on tables this small.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def get_test_data_dir(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path of a dataset large enough to evaluate model quality."""
    return str(get_test_data_dir("sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Write a copy of the smallest dataset with edge-case rows added to each table."""
    base_dir = get_test_data_dir("sf0.001")
    return write_tables(tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS, base_dir)


@pytest.fixture(scope="session")
def artifacts(spark, sample_dir, tmp_path_factory):
    """Build all assistant artifacts from the sample tables."""
    artifacts_dir = str(tmp_path_factory.mktemp("artifacts"))
    return Artifacts(spark, artifacts_dir).build(sample_dir, ARTIFACT_NAMES)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(configure):
    """Simulate large inputs by forcing many partitions, small Arrow batches and shuffle joins."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
            "spark.sql.shuffle.partitions": "11",
        }
    )


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Return a function that counts rows scanned from each given directory since its last call."""
    dataframe_cls, scans = type(spark.range(0)), {}

    def track_scans(action):
        def wrapper(df):
            result = action(df)
            scans.update(get_file_scans(df))
            return result

        return wrapper

    def count_since_last_call(*folders: str) -> list[int]:
        totals = [
            sum(n_rows for paths, n_rows in scans.values() if folder in paths)
            for folder in folders
        ]
        scans.clear()
        return totals

    for name in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, name, track_scans(getattr(dataframe_cls, name))
        )
    return count_since_last_call


@pytest.fixture
def rows_shuffled(spark):
    """Return a function that counts shuffle records written since its last call."""
    jvm_context = spark.sparkContext._jsc.sc()
    next_stage_id = [0]

    def count_since_last_call() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            jvm_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        first_stage_id, total = next_stage_id[0], 0
        while stages.hasNext() and (stage := stages.next()).stageId() >= first_stage_id:
            next_stage_id[0] = max(next_stage_id[0], stage.stageId() + 1)
            total += stage.shuffleWriteRecords()
        return total

    return count_since_last_call


@pytest.fixture
def bytes_kept(spark):
    """Return a function that counts bytes checkpointed or staged since its last call."""
    sc, seen_paths = spark.sparkContext, set()

    def count_since_last_call() -> int:
        total = 0
        # Scan only this session's directories, as other sessions may use the same shared root.
        for folder in (
            sc.getCheckpointDir(),
            sc.getLocalProperty(storage._SCRATCH_SETTING),
        ):
            entries = os.walk(folder.removeprefix("file:"))
            for path in {
                Path(root, name) for root, _, names in entries for name in names
            } - seen_paths:
                with suppress(FileNotFoundError):
                    total += path.stat().st_size
                seen_paths.add(path)
        return total

    with storage.scratch(spark):
        yield count_since_last_call
