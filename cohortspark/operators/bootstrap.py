"""Cluster bootstrap for the difference of two medians.

Resamples are never materialized. Each cluster gets a Poisson(1) weight per resample, the distributed equivalent
of sampling with replacement. The weight is derived from a hash of the cluster and resample, so any task can
recompute it. Values are sorted into blocks once. The first pass sums each block's weights in every resample to
locate the block containing each median; the second pass scans only those blocks.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline_outer, pandas_udf, posexplode

from cohortspark.functions.sql_text import columns, identifier, quote_identifiers
from cohortspark.operators.joins import join_null_safe
from cohortspark.operators.ordered import SortedGroups
from cohortspark.operators.partitions import spread
from cohortspark.operators.quantiles import quantile_aggregate
from cohortspark.operators.rank_tests import Arms, select_arm_values
from cohortspark.scratch import materialize
from cohortspark.session import get_rows_per_task

DEFAULT_RESAMPLES = 1000
MIN_CLUSTERS_PER_ARM = 20

_BLOCK_ROWS = 1024
_WEIGHTS_PER_BATCH = 2**16
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
# Inverse CDF lookup table that maps 16 random bits to a Poisson(1) sample.
_POISSON_LOOKUP = _POISSON_CDF.searchsorted(
    (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


def median_difference_interval(
    df: DataFrame,
    group_cols: Sequence[str],
    cluster_col: str,
    arms: Arms,
    value_col: str,
    *,
    resamples: int = DEFAULT_RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Compute n_clusters, the exact ``median_diff`` and its 95% percentile interval for each group with both arms.

    ``ci_low`` and ``ci_high`` are null if either arm has too few clusters for a reliable bootstrap.
    """
    arm_values = select_arm_values(df, [*group_cols, cluster_col], arms, value_col)
    value_counts = arm_values.groupBy(*group_cols, "is_yes", "value", cluster_col).agg(
        *columns(copies="count(*)")
    )
    value_counts = value_counts.selectExpr(
        "*", f"xxhash64({seed:d}, {identifier(cluster_col)}) AS lot"
    )
    sorted_groups = SortedGroups.of(
        value_counts, [*group_cols, "is_yes"], ["value", cluster_col]
    )

    median_counts = sorted_groups.counted_around([0.5], weight="copies")
    arm_medians = median_counts.groupBy(*group_cols, "is_yes").agg(
        *columns(median=quantile_aggregate("value", "n", 0.5))
    )
    cluster_counts = (
        sorted_groups.source.rows.groupBy(*group_cols, cluster_col)
        .agg(*columns(in_yes="some(is_yes)", in_no="some(NOT is_yes)"))
        .groupBy(*group_cols)
        .agg(
            *columns(
                n_clusters="count(*)",
                smaller_arm="least(count_if(in_yes), count_if(in_no))",
            )
        )
    )
    intervals = (
        _median_difference(
            _resampled_medians(sorted_groups, resamples), [*group_cols, "resample"]
        )
        .groupBy(*group_cols)
        .agg(*columns(limits="percentile(median_diff, array(0.025, 0.975))"))
    )
    estimates = join_null_safe(
        _median_difference(arm_medians, group_cols), cluster_counts, group_cols
    )
    ci_expr = f"IF(smaller_arm >= {MIN_CLUSTERS_PER_ARM}, limits, NULL)"
    return join_null_safe(estimates, intervals, group_cols, "left").select(
        *group_cols,
        "n_clusters",
        "median_diff",
        *columns(ci_low=f"{ci_expr}[0]", ci_high=f"{ci_expr}[1]"),
    )


def _median_difference(medians: DataFrame, keys: Sequence[str]) -> DataFrame:
    diff_expr = "max(IF(is_yes, median, NULL)) - max(IF(is_yes, NULL, median))"
    return (
        medians.groupBy(*keys)
        .agg(*columns(median_diff=diff_expr))
        .where("median_diff IS NOT NULL")
    )


def _resampled_medians(sorted_groups: SortedGroups, resamples: int) -> DataFrame:
    """Compute the ``median`` per arm and resample, skipping resamples in which the arm is empty."""

    @pandas_udf("array<bigint>")
    def sum_weights(hashes: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series(
            [_sum_block_weights(*block, resamples) for block in zip(hashes, counts)]
        )

    @pandas_udf("array<double>")
    def get_values(
        hashes: pd.Series,
        counts: pd.Series,
        values: pd.Series,
        resample_ids: pd.Series,
        ranks: pd.Series,
    ) -> pd.Series:
        return pd.Series(
            [
                _values_at_ranks(*block)
                for block in zip(hashes, counts, values, resample_ids, ranks)
            ]
        )

    arm_keys = list(sorted_groups.groups)
    block_keys = [*sorted_groups.groups, "block"]
    block_rows = min(_BLOCK_ROWS, get_rows_per_task(sorted_groups.rows.sparkSession))
    blocks = spread(
        sorted_groups.blocks(block_rows, "value", "lot", "copies"), *block_keys
    )
    blocks = materialize(blocks.withColumn("weights", sum_weights("lot", "copies")))

    resample_window = f"PARTITION BY {quote_identifiers(arm_keys)}, resample"
    median_ranks = (
        blocks.select(*block_keys, posexplode("weights").alias("resample", "weight"))
        .selectExpr(
            "*",
            f"sum(weight) OVER ({resample_window} ORDER BY block) - weight AS before",
            f"sum(weight) OVER ({resample_window}) AS total",
        )
        .selectExpr(
            "*",
            "explode(array((total - 1) div 2 - before, total div 2 - before)) AS rank",
        )
        .where("rank >= 0 AND rank < weight")
        .groupBy(*block_keys)
        .agg(*columns(wanted="collect_list(struct(resample, rank))"))
    )
    return (
        blocks.join(median_ranks, block_keys)
        .withColumn(
            "found",
            get_values("lot", "copies", "value", "wanted.resample", "wanted.rank"),
        )
        .select(*arm_keys, inline_outer(arrays_zip("wanted.resample", "found")))
        .groupBy(*arm_keys, "resample")
        .agg(*columns(median="avg(found)"))
    )


def _iter_resample_weights(
    hashes: np.ndarray, counts: np.ndarray, resample_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of bootstrap weights, with one row per resample and one column per block entry."""
    batch_size = max(1, _WEIGHTS_PER_BATCH // len(hashes))
    for start in range(0, len(resample_ids), batch_size):
        # SplitMix64: the cluster hash seeds the generator, and the resample ID is the position in its sequence.
        bits = (
            hashes.astype(np.uint64)
            + resample_ids[start : start + batch_size, None].astype(np.uint64)
            * 0x9E3779B97F4A7C15
        )
        bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
        bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
        yield _POISSON_LOOKUP[(bits >> 48).view(np.int64)] * counts


def _sum_block_weights(
    hashes: np.ndarray, counts: np.ndarray, resamples: int
) -> np.ndarray:
    return np.concatenate(
        [
            weights.sum(axis=1)
            for weights in _iter_resample_weights(hashes, counts, np.arange(resamples))
        ]
    )


def _values_at_ranks(
    hashes: np.ndarray,
    counts: np.ndarray,
    values: np.ndarray,
    resample_ids: np.ndarray,
    ranks: np.ndarray,
) -> np.ndarray:
    """Return the block's value at each 0-based rank, using the weights of the corresponding resample."""
    indices, offset = [], 0
    for weights in _iter_resample_weights(hashes, counts, resample_ids):
        indices.append(
            (weights.cumsum(axis=1) <= ranks[offset : offset + len(weights), None]).sum(
                axis=1
            )
        )
        offset += len(weights)
    return values[np.concatenate(indices)]
