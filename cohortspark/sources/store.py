"""A versioned table store with atomic multi-table commits.

Spark commits one table at a time, but a load must replace eight atomically. A :class:`Store` therefore writes
each transaction to a new folder and then commits one small manifest that lists each table's location::

    <root>/_manifests/0000000002.json
    <root>/v0000000002-<random>/samples/part-...

Readers use the latest manifest, so they never see a partial transaction, and an interrupted job can simply be
rerun. Committed files are never modified or deleted, so in-progress reads of older versions are safe.
:meth:`Store.superseded_folders` lists the folders that a retention policy may delete.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from pathlib import PurePosixPath
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cohortspark.errors import ConcurrentModificationError, MissingInputError
from cohortspark.files import Location, ManagedFolder
from cohortspark.functions.sql_text import identifier, literal
from cohortspark.operators.joins import union_all
from cohortspark.scratch import COMPACT_PARQUET, new_scratch_path
from cohortspark.session import run_concurrently

Format = Literal["parquet", "csv"]

# CSV options follow RFC 4180: a header, doubled quotes, line breaks inside quotes, and no whitespace trimming.
FORMAT_OPTIONS = {
    "parquet": COMPACT_PARQUET,
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


class Buckets(NamedTuple):
    """Spec for bucketing and sorting files by ``key``, so that joins and windows on that key avoid a shuffle."""

    key: str
    number: int


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a name for an external table that is dropped on exit. Spark supports bucketing only for catalog tables."""
    name = f"cohortspark_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass(frozen=True)
class TableFiles:
    """The manifest entry for one table. ``folders`` are relative to the store's root."""

    format: Format
    schema: str
    folders: list[str]
    buckets: Buckets | None = None


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of one store version, unaffected by later commits."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: Mapping[str, TableFiles] = field(default_factory=dict)
    marks: Mapping[str, int] = field(default_factory=dict)

    def require(self, *names: str) -> None:
        """Check that the given tables exist, raising a ``MissingInputError`` that lists all missing ones."""
        missing = [name for name in names if name not in self.tables]
        if missing:
            raise MissingInputError(
                f"{self.root} has no table {', '.join(missing)}. Load the data first."
            )

    def paths(self, name: str) -> list[str]:
        """Return the paths of a table's data folders."""
        self.require(name)
        return [f"{self.root}/{folder}" for folder in self.tables[name].folders]

    def read(self, name: str, *other_names: str) -> DataFrame:
        """Read a table, or the union of several tables with the same schema."""
        paths = [path for table in (name, *other_names) for path in self.paths(table)]
        files = self.tables[name]
        schema = StructType.fromJson(json.loads(files.schema))
        if not files.buckets or len(paths) > 1:
            return self.spark.read.load(
                paths, files.format, schema, **FORMAT_OPTIONS[files.format]
            )
        key, n_buckets = files.buckets
        with _temporary_table(self.spark) as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING {files.format} "
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n_buckets} BUCKETS LOCATION {literal(paths[0])}"
            )
            return self.spark.table(table)

    def row_counts(self, *names: str) -> DataFrame:
        """Return ``table_name`` and ``n_rows`` for each given table, counted from its data files."""
        return union_all(
            self.read(name).selectExpr(
                f"{literal(name)} AS table_name", "count(*) AS n_rows"
            )
            for name in names
        )


class Transaction:
    """The uncommitted next version of a store, not yet visible to readers.

    ``buckets`` maps table names to the bucket specs used for writing, initialized from the base snapshot.
    """

    def __init__(self, before: Snapshot, keep_tables: bool):
        self.before = before
        self.tables = dict(before.tables) if keep_tables else {}
        self.marks = dict(before.marks) if keep_tables else {}
        self.buckets = {
            name: Buckets(*files.buckets)
            for name, files in before.tables.items()
            if files.buckets
        }
        self.folder = f"v{before.version + 1:010d}-{uuid.uuid4().hex[:12]}"

    def write(
        self, name: str, rows: DataFrame, file_format: Format = "parquet"
    ) -> None:
        """Create or replace a table."""
        folder = f"{self.folder}/{name}"
        buckets = self.buckets.get(name)
        options = {
            "path": f"{self.before.root}/{folder}",
            "format": file_format,
            **FORMAT_OPTIONS[file_format],
        }
        if buckets:
            key, n_buckets = buckets
            with _temporary_table(rows.sparkSession) as table:
                rows.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(
                    key
                ).saveAsTable(table, **options)
        else:
            rows.write.save(**options)
        self.tables[name] = TableFiles(
            file_format, rows.schema.json(), [folder], buckets
        )

    def write_all(
        self, tables: Mapping[str, DataFrame], file_format: Format = "parquet"
    ) -> None:
        """Create or replace several tables concurrently."""
        writes = [
            partial(self.write, name, rows, file_format)
            for name, rows in tables.items()
        ]
        run_concurrently(self.before.spark, writes)

    def narrow(self, name: str, columns: Sequence[str], whole: str) -> None:
        """Project a Parquet table to ``columns``. The table ``whole`` exposes the full schema over the same files."""
        schema = self.preview().read(name).select(*columns).schema
        self.tables[whole] = self.tables[name]
        self.tables[name] = replace(self.tables[name], schema=schema.json())

    def with_earlier(self, name: str, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the existing table and deduplicate. If there is no such table, return ``rows`` as is.

        Columns missing from either side are filled with nulls, and columns with mismatched types are cast to string.
        """
        if name not in self.tables:
            return rows
        existing_df = self.preview().read(name)
        new_dtypes = dict(rows.dtypes)
        mismatched_columns = [
            column
            for column, dtype in existing_df.dtypes
            if new_dtypes.get(column, dtype) != dtype
        ]
        casts = {
            column: col(identifier(column)).cast("string")
            for column in mismatched_columns
        }
        return (
            existing_df.withColumns(casts)
            .unionByName(rows.withColumns(casts), allowMissingColumns=True)
            .distinct()
        )

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a Parquet table without rewriting its existing files."""
        existing_folders = self.tables[name].folders if name in self.tables else []
        self.write(name, rows)
        self.tables[name].folders[:0] = existing_folders

    def take_back(self, name: str, n_folders: int) -> DataFrame:
        """Remove the last ``n_folders`` folders from a table's manifest entry and return their rows for compaction."""
        files = self.tables[name]
        self.tables[name] = replace(files, folders=files.folders[:-n_folders])
        return replace(
            self.before,
            tables={name: replace(files, folders=files.folders[-n_folders:])},
        ).read(name)

    def write_split(self, rows: DataFrame, partition_column: str) -> None:
        """Write one ``<partition_column>=<value>`` table per partition in a single pass. Values must be path-safe."""
        output = Location(
            self.before.spark, f"{self.before.root}/{self.folder}/by_{partition_column}"
        )
        rows.hint("rebalance", partition_column).write.partitionBy(
            partition_column
        ).parquet(output.uri)
        schema = rows.drop(partition_column).schema.json()
        for name in output.children():
            if name.startswith(f"{partition_column}="):
                self.tables[name] = TableFiles(
                    "parquet", schema, [f"{self.folder}/by_{partition_column}/{name}"]
                )

    def preview(self) -> Snapshot:
        """Return a snapshot that includes this transaction's uncommitted writes."""
        base = self.before
        return Snapshot(
            base.spark, base.root, base.version + 1, dict(self.tables), dict(self.marks)
        )


class Store:
    """A single-writer, multi-reader table store on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Location(spark, root)
        self.root = self._root.uri

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Store":
        """Create an empty store in the shared checkpoint folder that is deleted when the application exits."""
        return cls(spark, new_scratch_path(spark, purpose))

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty version 0 if there is none."""
        version = self._newest_version()
        if version == 0:
            return Snapshot(self.spark, self.root)
        manifest = json.loads(self._manifest(version).read_text())
        tables = {
            name: TableFiles(**entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(self.spark, self.root, version, tables, manifest["marks"])

    @contextmanager
    def change(self, *, keep_tables: bool = True) -> Iterator[Transaction]:
        """Open a transaction that commits if the ``with`` block succeeds and rolls back if it fails.

        Tables that the block does not write are retained unless ``keep_tables`` is false.
        """
        txn = Transaction(self.snapshot(), keep_tables)
        folder = ManagedFolder(self.spark, f"{self.root}/{txn.folder}")
        try:
            yield txn
        except Exception:
            folder.remove()
            raise
        tables = {name: asdict(files) for name, files in sorted(txn.tables.items())}
        manifest = json.dumps({"tables": tables, "marks": txn.marks}, indent=1)
        try:
            self._manifest(txn.before.version + 1).publish_text(manifest)
        except FileExistsError as error:
            raise ConcurrentModificationError(
                f"{self.root} was changed by another job. Run again."
            ) from error

    def superseded_folders(self) -> list[str]:
        """List folders from older versions and killed jobs that the latest snapshot does not reference."""
        latest = self.snapshot()
        referenced = {
            folder for files in latest.tables.values() for folder in files.folders
        }
        ancestors = {
            str(parent)
            for folder in referenced
            for parent in PurePosixPath(folder).parents
        }

        def find_unused(folder: str) -> list[str]:
            if folder not in ancestors:
                return [] if folder in referenced else [f"{self.root}/{folder}"]
            children = (
                name
                for name in (self._root / folder).children()
                if not name.startswith("_")
            )
            return [
                path for name in children for path in find_unused(f"{folder}/{name}")
            ]

        next_version = f"v{latest.version + 1:010d}"
        return [
            path
            for name in self._root.children()
            if "v0" <= name < next_version
            for path in find_unused(name)
        ]

    def _manifest(self, version: int) -> Location:
        return self._root / f"_manifests/{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = 0, 1
        while step:
            if self._manifest(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return version
