"""Test that store commits are atomic and that scratch tables are written to the shared folder."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from cohortspark.errors import ConcurrentModificationError, MissingInputError
from cohortspark.plans.cohorts import get_enriched_samples
from cohortspark.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_cleanup,
    get_shared_folder,
    short_lived_scratch,
)
from cohortspark.session import run_concurrently
from cohortspark.sources.project_counts import ProjectCountStore
from cohortspark.sources.store import Store
from cohortspark.sources.tables import TrialTables


def sizes(snapshot) -> dict[str, int]:
    return dict(snapshot.row_counts(*snapshot.tables).collect())


def test_readers_see_only_committed_changes(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.change() as txn:
        txn.write_all({"a": spark.range(1), "b": spark.range(2)})
    old_snapshot = store.snapshot()

    with pytest.raises(KeyboardInterrupt), store.change() as txn:
        txn.write("a", spark.range(10))
        raise KeyboardInterrupt
    assert sizes(store.snapshot()) == {"a": 1, "b": 2}

    with store.change() as txn:
        txn.write("a", spark.range(10))
        assert sizes(store.snapshot()) == {"a": 1, "b": 2}
        txn.write("b", spark.range(20))
    assert sizes(store.snapshot()) == {"a": 10, "b": 20}
    assert sizes(old_snapshot) == {"a": 1, "b": 2}

    superseded = store.superseded_folders()
    assert len(superseded) == 2 and not any(
        store.snapshot().paths("a")[0].startswith(folder) for folder in superseded
    )


def test_failed_transaction_deletes_its_files(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), Store(spark, tmp_path).change() as txn:
        txn.write("a", spark.range(1))
        raise ZeroDivisionError
    assert not list(tmp_path.iterdir())


def test_transaction_keeps_or_drops_unmodified_tables(spark, tmp_path):
    store = Store(spark, tmp_path)
    for name in "aab":
        with store.change() as txn:
            txn.append(name, spark.range(3))
    assert (
        sizes(store.snapshot()) == {"a": 6, "b": 3} and store.superseded_folders() == []
    )
    with store.change(keep_tables=False) as txn:
        txn.write("c", spark.range(0))
    assert sizes(store.snapshot()) == {"c": 0}
    with pytest.raises(MissingInputError, match="a, b"):
        store.snapshot().require("a", "b", "c")


def test_second_concurrent_commit_fails(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(
        ConcurrentModificationError
    ), store.change() as outer_txn, store.change() as inner_txn:
        outer_txn.marks["writer"], inner_txn.marks["writer"] = 1, 2
    assert store.snapshot().marks == {"writer": 2}


def test_snapshot_resolves_latest_version(spark, tmp_path):
    store = Store(spark, tmp_path)
    for version in range(20):
        assert store.snapshot().version == version
        with store.change():
            pass


def test_project_partition_is_read_and_overwritten_independently(
    spark, awkward_trial, tmp_path
):
    tables = TrialTables.open(spark, awkward_trial)
    counts = ProjectCountStore(Store(spark, tmp_path))
    counts.replace_all(tables["cell_counts"], get_enriched_samples(tables, "project"))
    projects = [None, *(row.project for row in tables.names("project").collect())]
    files = {project: set(counts.read(project).inputFiles()) for project in projects}
    folders = {
        str(Path(file).parent).lower()
        for project_files in files.values()
        for file in project_files
    }
    assert len(folders) == len(projects)
    for project in projects:
        assert counts.read(project).select("project").distinct().collect() == [
            (project,)
        ]

    counts.replace("ONC-7", counts.read("ONC-7").filter("count = 4"))
    assert [
        project
        for project in projects
        if set(counts.read(project).inputFiles()) != files[project]
    ] == ["ONC-7"]
    assert counts.read_all().filter("project = 'ONC-7'").select(
        "count"
    ).distinct().collect() == [(4,)]
    assert counts.read("no such project").isEmpty()
    (superseded,) = Store(spark, tmp_path).superseded_folders()
    assert {Path(file).parent for file in files["ONC-7"]} == {Path(superseded)}


def test_scratch_tables_are_written_to_shared_folder(spark):
    df, n_rows = materialize_with_count(spark.range(5))
    assert n_rows == 5 and all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in df.inputFiles()
    )


def test_short_lived_scratch_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with short_lived_scratch(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(spark.range(1))])
    files_exist = [
        Path(df.inputFiles()[0].removeprefix("file:")).exists()
        for df in (outer_df, scoped_df)
    ]
    assert files_exist == [True, False]


def test_materialize_with_cleanup_deletes_intermediate_files(spark):
    intermediate_files = []

    def build_result():
        intermediate_df = materialize(spark.range(3))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id > 0")

    assert materialize_with_cleanup(spark, build_result).count() == 2
    assert intermediate_files and not any(
        Path(file.removeprefix("file:")).exists() for file in intermediate_files
    )


def test_shared_folder_rejects_local_fallback_on_cluster():
    conf = {"spark.sql.warehouse.dir": "file:/home/analyst/spark-warehouse"}
    cluster_session = Mock(
        conf=conf, **{"sparkContext.getCheckpointDir.return_value": None}
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
    conf["spark.sql.warehouse.dir"] = "hdfs:/warehouse"
    assert get_shared_folder(cluster_session) == "hdfs:/warehouse"
