"""Repartitioning for small but compute-heavy data, which Spark underparallelizes because it sizes tasks by bytes."""

from pyspark.sql import DataFrame, SparkSession

from cohortspark.session import get_rows_per_task

_MIN_REPARTITION_BYTES = 2**20
_BYTES_PER_CORE = 4 * 2**20
_MIN_SKEW_THRESHOLD = 256


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a scan, and typically an overestimate after joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to split across all cores. Larger inputs are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if _MIN_REPARTITION_BYTES < estimated_bytes(df) < cores * _BYTES_PER_CORE
        else df
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, targeting at least one partition per core. The explicit count prevents coalescing."""
    spark = df.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism, estimated_bytes(df) // _BYTES_PER_CORE
    )
    return df.repartition(
        min(target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))),
        *keys
    )


def skew_threshold(spark: SparkSession, n_rows: int) -> int:
    """Return the row count above which one key would skew its shuffle partition, given ``n_rows`` in total."""
    rows_per_partition = n_rows // int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(max(rows_per_partition, _MIN_SKEW_THRESHOLD), get_rows_per_task(spark))
