"""Cell counts partitioned by project, so that each project can be read or overwritten independently."""

import hashlib
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cohortspark.schema import STORED_TABLE_SCHEMAS
from cohortspark.sources.store import Store

_COLUMNS = ("project", "sample_id", "population_id", "count")

# Project codes may contain slashes, look numeric or differ only in case, so they are unsafe as folder names.
# Partition names use a sanitized prefix and a hash of the code; the exact code is stored as a data column.
_UNSAFE = "[^A-Za-z0-9-]"
_HINT_LENGTH = 40
_DIGEST_LENGTH = 32
_PROJECT_PARTITION_EXPR = f"""
    coalesce(concat(left(regexp_replace(project, '{_UNSAFE}', '_'), {_HINT_LENGTH}), '-',
                    left(sha2(project, 256), {_DIGEST_LENGTH})),
             'unknown')"""


def _get_partition_name(project: str | None) -> str:
    if project is None:
        return "folder=unknown"
    digest = hashlib.sha256(project.encode()).hexdigest()
    return f"folder={re.sub(_UNSAFE, '_', project)[:_HINT_LENGTH]}-{digest[:_DIGEST_LENGTH]}"


class ProjectCountStore:
    """A store of counts partitioned by project code. Counts with no known project are stored under ``None``."""

    def __init__(self, store: Store):
        self._store = store

    def replace_all(self, cell_counts: DataFrame, sample_projects: DataFrame) -> None:
        """Overwrite all counts, partitioned by each sample's ``project``. Large projects are written in parallel."""
        sample_partitions = sample_projects.selectExpr(
            "sample_id", "project", f"{_PROJECT_PARTITION_EXPR} AS folder"
        )
        counts = cell_counts.join(sample_partitions, "sample_id", "left").fillna(
            "unknown", ["folder"]
        )
        with self._store.change(keep_tables=False) as txn:
            txn.write_split(counts.select(*_COLUMNS, "folder"), "folder")

    def replace(self, project: str | None, cell_counts: DataFrame) -> None:
        """Overwrite one project's partition with ``cell_counts``, leaving other partitions untouched."""
        project_counts = cell_counts.withColumn("project", lit(project).cast("string"))
        with self._store.change() as txn:
            txn.write(_get_partition_name(project), project_counts.select(*_COLUMNS))

    def read(self, project: str | None) -> DataFrame:
        """Read one project's counts, listing and scanning only its partition."""
        snapshot = self._store.snapshot()
        table = _get_partition_name(project)
        return snapshot.read(table) if table in snapshot.tables else self._nothing()

    def read_all(self) -> DataFrame:
        """Read the counts of all projects."""
        snapshot = self._store.snapshot()
        return snapshot.read(*snapshot.tables) if snapshot.tables else self._nothing()

    def _nothing(self) -> DataFrame:
        return self._store.spark.createDataFrame(
            [], f"project string, {STORED_TABLE_SCHEMAS['cell_counts']}"
        )
