"""Access to a trial's eight warehouse tables and the raw inputs they are loaded from."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cohortspark.errors import MissingInputError
from cohortspark.files import Location
from cohortspark.schema import DELIVERY_SCHEMAS, LOOKUPS, STORED_TABLE_SCHEMAS
from cohortspark.sources.store import Snapshot, Store

TOTALS_VIEW = "view_sample_total"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a warehouse table or raw input from ``<folder>/<name>.parquet`` with its declared schema."""
    path = f"{folder}/{name}.parquet"
    if not Location(spark, path).exists():
        raise MissingInputError(f"{folder} has no table {name}. Load the data first.")
    return spark.read.schema(
        {**STORED_TABLE_SCHEMAS, **DELIVERY_SCHEMAS}[name]
    ).parquet(path)


def total_per_sample(cell_counts: DataFrame) -> DataFrame:
    """Sum each sample's counts across all populations. Samples without counts are omitted."""
    return cell_counts.groupBy("sample_id").agg(F.sum("count").alias("total_count"))


class TrialTables:
    """A trial's five lookup tables, subjects, samples and cell counts. Each is opened lazily on first access."""

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = cache(open_table)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TrialTables":
        """Open the latest snapshot of the store in ``folder``, falling back to plain ``<name>.parquet`` tables."""
        snapshot = Store(spark, folder).snapshot()
        return (
            cls.from_snapshot(snapshot)
            if snapshot.version
            else cls(spark, partial(read_table, spark, folder))
        )

    @classmethod
    def from_snapshot(cls, snapshot: Snapshot) -> "TrialTables":
        """Open the tables from a store snapshot, which must contain all eight."""
        snapshot.require(*STORED_TABLE_SCHEMAS)
        return cls(snapshot.spark, snapshot.read)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def all(self) -> dict[str, DataFrame]:
        """Return all eight tables, keyed by name."""
        return {name: self[name] for name in STORED_TABLE_SCHEMAS}

    def replacing(self, **tables: DataFrame) -> "TrialTables":
        """Return a copy with the given tables replaced."""
        return TrialTables(
            self.spark, lambda name: tables[name] if name in tables else self[name]
        )

    def names(self, category: str) -> DataFrame:
        """Select a lookup table's id and name columns, aliasing the name column to ``category``."""
        table, id_column, name_column = LOOKUPS[category]
        return self[table].selectExpr(id_column, f"{name_column} AS {category}")

    def with_names(
        self, rows: DataFrame, *categories: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to the lookup tables to add names. Unmatched rows are dropped unless ``how`` is "left".

        No broadcast hint is used: Spark decides whether to broadcast a lookup table based on its file size.
        """
        for category in categories:
            rows = rows.join(self.names(category), LOOKUPS[category].id_column, how)
        return rows

    def where_named(self, rows: DataFrame, **wanted: str) -> DataFrame:
        """Filter ``rows`` by exact match on lookup names, as in ``where_named(rows, sample_type="wb")``."""
        for category, name in wanted.items():
            lookup_df = self.names(category).filter(col(category) == name)
            rows = rows.join(lookup_df, LOOKUPS[category].id_column, "left_semi")
        return rows

    def create_views(self) -> None:
        """Register the eight tables and ``view_sample_total`` as temporary views in this session."""
        views = {**self.all(), TOTALS_VIEW: total_per_sample(self["cell_counts"])}
        for name, rows in views.items():
            rows.createOrReplaceTempView(name)

    def sql(
        self, query: str, parameters: Mapping[str, Any] | Sequence[Any] = ()
    ) -> DataFrame:
        """Run Spark SQL over the tables, binding ``:name`` or ``?`` markers. Values are never parsed as SQL."""
        self.create_views()
        values = (
            dict(parameters) if isinstance(parameters, Mapping) else list(parameters)
        )
        return self.spark.sql(query, args=values)
