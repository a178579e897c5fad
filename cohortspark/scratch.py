"""Intermediate tables in the cluster's shared checkpoint folder.

Results that are read more than once are materialized there as Parquet. Unlike caching, this survives executor
loss, truncates the lineage of downstream plans, and gives the optimizer accurate size statistics.
"""

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from cohortspark.files import ManagedFolder

COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}
"""Parquet write options that roughly halve the storage size of ids, codes and counts."""

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_scoped_scratch_folder: ContextVar[str] = ContextVar("block_folder")


class MaterializedResult(NamedTuple):
    """A materialized DataFrame and its row count."""

    rows: DataFrame
    n_rows: int


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Where that is unset, the session's warehouse folder stands in.

    A cluster whose warehouse is a plain local folder is refused, since its executors would each write to their own.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if (
        warehouse_dir.startswith("file:")
        and context.master.partition("[")[0] != "local"
    ):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return warehouse_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted when the application exits."""
    shared_folder = get_shared_folder(spark)
    app_key = (spark.sparkContext.applicationId, shared_folder)
    with _lock:
        if app_key not in _application_folders:
            folder = ManagedFolder(
                spark, f"{shared_folder}/cohortspark-{uuid.uuid4().hex}"
            )
            folder.remove_at_exit()
            _application_folders[app_key] = folder.uri
    return f"{_scoped_scratch_folder.get(_application_folders[app_key])}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete a ``with`` block's scratch tables on exit, so they do not accumulate in streaming jobs."""
    folder = ManagedFolder(spark, new_scratch_path(spark, "block"))
    token = _scoped_scratch_folder.set(folder.uri)
    try:
        yield
    finally:
        _scoped_scratch_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, *, compact: bool = False) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using ``COMPACT_PARQUET`` if ``compact`` is set."""
    return _write(
        rows,
        new_scratch_path(rows.sparkSession, "table"),
        **(COMPACT_PARQUET if compact else {}),
    )


def materialize_with_cleanup(
    spark: SparkSession, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``steps`` and delete the intermediate scratch tables it created."""
    path = new_scratch_path(spark, "table")
    with short_lived_scratch(spark):
        return _write(steps(), path)


def materialize_with_count(rows: DataFrame) -> MaterializedResult:
    """Like :func:`materialize`, but also count the rows during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, expr("count(*) AS n_rows")))
    return MaterializedResult(materialized_df, observation.get["n_rows"])


def _write(rows: DataFrame, path: str, **options: str) -> DataFrame:
    # Some rows hold a large block of values, so check the page size after one row instead of the default 100.
    rows.write.options(**options).option(
        "parquet.page.size.row.check.min", "1"
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
