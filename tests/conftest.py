"""Shared fixtures: a single local Spark application and the trial datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from cohortspark.operators import sieve
from cohortspark.session import build_session
from tests import trials

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "2m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def crowded(spark: SparkSession) -> SparkSession:
    return trials.create_constrained_session(spark)


@pytest.fixture(params=["roomy", "crowded"])
def either_session(request: pytest.FixtureRequest, spark: SparkSession) -> SparkSession:
    """Run a test with both the default session and a constrained one that forces the large-data code paths."""
    return (
        spark if request.param == "roomy" else trials.create_constrained_session(spark)
    )


def sample_tables(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_trial() -> str:
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_trial() -> str:
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def awkward_trial(tmp_path_factory: pytest.TempPathFactory) -> str:
    return trials.write_tables(
        tmp_path_factory.mktemp("awkward"), trials.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_trial(tmp_path_factory: pytest.TempPathFactory) -> str:
    return trials.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["medium_trial", "awkward_trial"])
def trial_run(
    request: pytest.FixtureRequest, spark: SparkSession
) -> tuple[SparkSession, str]:
    """Return a session and data directory: the medium trial with defaults, or the edge-case trial on large-data paths."""
    session = (
        trials.create_constrained_session(spark)
        if request.param == "awkward_trial"
        else spark
    )
    return session, request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def hand_sheet_path(tmp_path_factory: pytest.TempPathFactory) -> str:
    path = tmp_path_factory.mktemp("hand") / "sheet.csv"
    path.write_text(trials.HAND_WORKED_SHEET)
    return str(path)


@pytest.fixture
def sieved(monkeypatch: pytest.MonkeyPatch) -> list[sieve.Sieved]:
    """Record every ``Sieved`` table split created during the test."""
    splits, original_cls = [], sieve.Sieved

    def record_split(*dfs: DataFrame) -> sieve.Sieved:
        splits.append(original_cls(*dfs))
        return splits[-1]

    monkeypatch.setattr(sieve, "Sieved", record_split)
    return splits
