import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import messy_export
from tracklake import scratch
from tracklake.lake import Lake
from tracklake.session import apply_default_settings, session_builder

FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        session_builder("tracklake-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        # Tests run many small plans, so the optimizing JIT compiler is not worth its overhead.
        .config("spark.driver.extraJavaOptions", FAST_JVM_OPTIONS)
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.showConsoleProgress", "false")
        # Catch session time zone dependence: use a half-hour offset, not UTC or the lake's zone.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


def export_dir(name: str) -> str:
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(root, name))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample export directory."""
    return export_dir("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Generate a small export with many nulls, duplicates, ties and malformed files."""
    return messy_export.write(
        tmp_path_factory.mktemp("messy"), messy_export.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Generate an export with empty tables."""
    return messy_export.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["messy_dir", "empty_dir"])
def odd_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize over the generated edge-case exports."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize over the sample export and the generated edge-case exports."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def learning_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize over the exports that are large enough for model evaluation."""
    return export_dir(request.param)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    """Create an empty lake at a path that requires URI escaping."""
    return Lake(spark, str(tmp_path / "a lake")).create()


@pytest.fixture
def nothing_is_small(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Disable size-based broadcasting so that joins are planned as for large tables."""
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", -1)
    with apply_default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
