"""Read incoming files as a stream and apply each micro-batch to a store exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from cohortspark.operators.deduplicate import last_per_key
from cohortspark.schema import DELIVERY_SCHEMAS
from cohortspark.scratch import short_lived_scratch
from cohortspark.session import temporary_settings
from cohortspark.sources.store import Transaction, Snapshot, Store

FOLDERS_PER_MERGE = 16

_LAST_BATCH = "last_batch"
_PARTITIONS = "state_partitions"
# State is never evicted, so keep it on disk in RocksDB rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_delivery_stream(
    spark: SparkSession,
    folder: str,
    delivery: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from a folder, using the schema of the given delivery type."""
    # Raise maxFileAge: by default Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(DELIVERY_SCHEMAS[delivery]).options(
        recursiveFileLookup=True, maxFileAge="10000d"
    )
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(folder)


def state_partitions(store: Store, wanted: int | None = None) -> int:
    """Return the number of state partitions for a store's job. The first call fixes the value permanently.

    Each state partition writes files in every batch, so the default is one per core. If the cluster is expected to
    scale out, call this with a higher number before first creating the job.
    """
    if _PARTITIONS not in store.snapshot().marks:
        with store.change() as txn:
            txn.marks[_PARTITIONS] = (
                wanted or store.spark.sparkContext.defaultParallelism
            )
    return store.snapshot().marks[_PARTITIONS]


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that applies its micro-batches to a store. Use one store per job."""

    rows: DataFrame
    store: Store
    apply_batch: Callable[[DataFrame, Transaction], None]
    output_mode: str = "append"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without an ``interval``, it stops after processing all available data."""
        spark = self.rows.sparkSession
        settings = {
            name: spark.conf.get(name, None) or value
            for name, value in _STATE_DEFAULTS.items()
        }
        settings["spark.sql.shuffle.partitions"] = str(state_partitions(self.store))
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply_once)
            .option("checkpointLocation", f"{self.store.root}/_checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        # A query copies the session configuration at startup.
        with temporary_settings(spark, settings):
            return writer.start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start().awaitTermination()

    def apply_once(self, batch: DataFrame, batch_id: int) -> None:
        """Commit a batch's writes atomically with its id, so that retries are idempotent."""
        if batch_id <= self.store.snapshot().marks.get(_LAST_BATCH, -1):
            # Spark commits a stateful query's state only when the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with short_lived_scratch(self.store.spark), self.store.change() as txn:
            txn.marks[_LAST_BATCH] = batch_id
            self.apply_batch(batch, txn)


@dataclass(frozen=True)
class IncrementalTable:
    """A merge-on-read table whose append and upsert cost scales with batch size rather than table size.

    Each batch adds a folder. For upserts, ``settle`` merges the rows into one per key at read time; it must be
    idempotent and independent of merge order.
    """

    name: str
    settle: Callable[[DataFrame], DataFrame] = lambda df: df

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read the table, merging rows across batches with ``settle``."""
        df = snapshot.read(self.name)
        return self.settle(df) if len(snapshot.paths(self.name)) > 1 else df

    def add(self, change: Transaction, rows: DataFrame) -> None:
        """Append a batch's rows, which must already be merged within the batch.

        Folders are compacted in tiers: sixteen batches into one folder, sixteen of those into one, and so on.
        Both the number of folders to read and the rewrites per row grow logarithmically with the batch count.
        """
        n_batches = change.marks[self.name] = change.marks.get(self.name, 0) + 1
        n_folders = 0
        while n_batches % FOLDERS_PER_MERGE == 0:
            n_batches = n_batches // FOLDERS_PER_MERGE
            n_folders = n_folders + FOLDERS_PER_MERGE - 1
        if n_folders:
            rows = self.settle(change.take_back(self.name, n_folders).unionByName(rows))
        change.append(self.name, rows)


class UpdateModeTable:
    """A table for update output mode, where each batch's rows replace earlier rows with the same key."""

    def __init__(self, name: str, keys: list[str]):
        self._table = IncrementalTable(
            name, lambda df: last_per_key(df, keys, "batch_id")
        )

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the latest row for each key."""
        return self._table.read(snapshot).drop("batch_id")

    def apply(self, batch: DataFrame, change: Transaction) -> None:
        """Upsert the rows that a batch has changed."""
        self._table.add(
            change,
            batch.withColumn("batch_id", lit(change.marks[_LAST_BATCH]).cast("bigint")),
        )
