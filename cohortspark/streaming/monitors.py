"""Streaming jobs that monitor incoming readings. They rely on Spark's streaming state rather than stored tables."""

import math

from pyspark.sql import DataFrame

from cohortspark.functions.arithmetic import MICROSECONDS_PER_DAY, to_utc_date
from cohortspark.functions.sql_text import array, columns, quote_literals
from cohortspark.schema import CORE_POPULATIONS
from cohortspark.sources.store import Store
from cohortspark.streaming.sink import (
    IncrementalTable,
    UpdateModeTable,
    StreamJob,
    state_partitions,
)

DAILY_VOLUME = UpdateModeTable("daily_volume", ["measured_day", "population_name"])
PANEL_STATUS = UpdateModeTable("panel_status", ["sample_code"])
WITHDRAWN_READINGS = IncrementalTable("withdrawn_readings")


def track_daily_volume(readings: DataFrame, store: Store) -> StreamJob:
    """Maintain ``DAILY_VOLUME``: the number of readings per UTC measurement date and raw population name.

    Also counts readings without a valid count and readings that arrived more than 24 hours after measurement.
    """
    daily_volume = (
        readings.selectExpr(
            "feed_id",
            f"{to_utc_date('measured_at')} AS measured_day",
            "population_name",
            "IF(count >= 0, count, NULL) AS valid_count",
            f"unix_micros(received_at) - unix_micros(measured_at) > {MICROSECONDS_PER_DAY} AS is_late",
        )
        .dropDuplicates(["feed_id"])
        .groupBy("measured_day", "population_name")
        .agg(
            *columns(
                n_readings="count(*)",
                n_invalid="count_if(valid_count IS NULL)",
                total_count="coalesce(sum(valid_count), 0)",
                n_late="count_if(is_late)",
            )
        )
    )
    return StreamJob(daily_volume, store, DAILY_VOLUME.apply, "update")


def track_panels(readings: DataFrame, store: Store) -> StreamJob:
    """Maintain ``PANEL_STATUS``: the number of core populations received per sample and the panel's completion time."""
    first_arrivals = (
        f"min(IF(population_name = '{name}', received_at, NULL))"
        for name in CORE_POPULATIONS
    )
    latest_counts = (
        f"max_by(count, IF(population_name = '{name}', feed_id, NULL))"
        for name in CORE_POPULATIONS
    )
    arrivals_expr = f"array_compact({array(first_arrivals)})"
    total_expr = " + ".join(latest_counts)
    panels = (
        readings.filter(
            f"sample_code IS NOT NULL AND population_name IN ({quote_literals(CORE_POPULATIONS)}) AND count >= 0"
        )
        .groupBy("sample_code")
        .agg(*columns(arrivals=arrivals_expr, core_total=total_expr))
        .selectExpr(
            "sample_code",
            "bigint(size(arrivals)) AS n_populations",
            "array_min(arrivals) AS first_received_at",
            "IF(core_total IS NULL, NULL, array_max(arrivals)) AS completed_at",
            "core_total",
        )
    )
    return StreamJob(panels, store, PANEL_STATUS.apply, "update")


def catch_withdrawn_readings(
    readings: DataFrame, requests: DataFrame, store: Store
) -> StreamJob:
    """Append to ``withdrawn_readings`` each reading received at or after a request to withdraw its sample.

    Either side may arrive first. A stream-stream join cannot be rebalanced at runtime, so skew is handled by salting
    the readings and replicating each sample's few requests across all salts. More salts spread a hot key further but
    replicate more requests; partition load is lowest when the salt count scales with the square root of the
    partition count.
    """
    n_salts = math.ceil(4 * math.sqrt(state_partitions(store)))
    salted_readings = readings.selectExpr(
        "feed_id",
        "sample_code",
        "received_at",
        f"pmod(xxhash64(feed_id), {n_salts:d}) AS salt",
    )
    replicated_requests = requests.selectExpr(
        "request_id",
        "sample_code",
        "requested_at",
        f"explode(sequence(0L, {n_salts - 1:d}L)) AS salt",
    )
    matches = (
        salted_readings.join(replicated_requests, ["sample_code", "salt"])
        .filter("unix_micros(received_at) >= unix_micros(requested_at)")
        .select("feed_id", "request_id", "sample_code", "requested_at", "received_at")
        .dropDuplicates(["feed_id", "request_id"])
    )
    return StreamJob(
        matches, store, lambda batch, txn: WITHDRAWN_READINGS.add(txn, batch)
    )
