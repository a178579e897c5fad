"""Replay recorded deliveries through a streaming job for backfills or testing."""

from pyspark.sql import DataFrame

from cohortspark.files import Location
from cohortspark.scratch import new_scratch_path
from cohortspark.sources.store import Snapshot
from cohortspark.streaming.sink import StreamJob, read_delivery_stream

DEFAULT_BATCHES = 3


class ReplaySource:
    """Splits recorded deliveries into batches by equal ``arrival`` time intervals and feeds them to ``stream``."""

    def __init__(
        self,
        rows: DataFrame,
        delivery_type: str,
        arrival: str = "received_at",
        n_batches: int = DEFAULT_BATCHES,
    ):
        spark = rows.sparkSession
        replay_dir = Location(spark, new_scratch_path(spark, "replay"))
        self._waiting = replay_dir / "waiting"
        self._landed = replay_dir / "landed"
        self.n_batches = n_batches

        arrival_expr = f"unix_seconds({arrival})"
        min_ts, max_ts = rows.selectExpr(
            f"coalesce(min({arrival_expr}), 0)", f"coalesce(max({arrival_expr}), 0)"
        ).first()
        batch_expr = f"coalesce(width_bucket({arrival_expr}, {min_ts}, {max_ts + 1}, {n_batches:d}), 1) AS span"
        rows.selectExpr("*", batch_expr).write.partitionBy("span").parquet(
            self._waiting.uri
        )
        if not (self._waiting / "span=1").exists():
            rows.write.parquet((self._waiting / "span=1").uri)

        self._landed.make_folder()
        self.stream = read_delivery_stream(spark, self._landed.uri, delivery_type)

    def deliver(self, batch_number: int) -> None:
        """Move a batch (numbered from 1) into the landing directory. An empty source delivers one empty file."""
        batch_dir = self._waiting / f"span={batch_number}"
        if batch_dir.exists():
            batch_dir.move_to(self._landed / f"span-{batch_number}")


def replay(job: StreamJob, *sources: ReplaySource) -> Snapshot:
    """Replay the sources batch by batch, resuming from the job's checkpoint each time; return the final snapshot."""
    for batch_number in range(1, max(source.n_batches for source in sources) + 1):
        for source in sources:
            source.deliver(batch_number)
        job.catch_up()
    return job.store.snapshot()
