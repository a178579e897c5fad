"""A stratified permutation test for the difference of two means.

Each stratum is split into blocks of consecutive units. A uniform permutation of its labels is equivalent to
allocating its yes labels to blocks by hypergeometric sampling and then permuting within each block. Each block
derives its own allocation from shared seeds, so the permutations are exact without any task having to load
a whole stratum.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cohortspark.functions.sql_text import columns, quote_identifiers
from cohortspark.operators.joins import join_null_safe
from cohortspark.operators.ordered import SortedGroups
from cohortspark.operators.partitions import spread
from cohortspark.operators.rank_tests import Arms, select_arm_values
from cohortspark.scratch import materialize
from cohortspark.session import get_rows_per_task

DEFAULT_PERMUTATIONS = 2000

_BLOCK_ROWS = 1024
_TIE_TOLERANCE = 1e-9
_PERMUTATIONS_PER_BATCH = 64


def permutation_test(
    df: DataFrame,
    groups: Sequence[str],
    stratum_col: str,
    unit_col: str,
    arms: Arms,
    value_col: str,
    *,
    shuffles: int = DEFAULT_PERMUTATIONS,
    seed: int = 0,
) -> DataFrame:
    """Return n, ``mean_diff`` (yes minus no) and its two-sided permutation ``p_value`` per group with both arms.

    Arm labels are permuted within each stratum. ``unit_col`` uniquely identifies a row within its group and
    fixes the sampling order, so the result depends on ``seed`` and not on how the input is partitioned.
    """
    block_rows = min(_BLOCK_ROWS, get_rows_per_task(df.sparkSession))
    stratum_keys = [*groups, stratum_col]
    sorted_strata = SortedGroups.of(
        select_arm_values(df, [*stratum_keys, unit_col], arms, value_col),
        stratum_keys,
        [unit_col],
    )
    running_totals = sorted_strata.running(
        "sum", units="1", yes="int(is_yes)", level="value"
    ).frame()
    blocks = materialize(
        running_totals.selectExpr(
            "*", "value - level_overall / units_overall AS centred"
        )
        .groupBy(*stratum_keys, *columns(block=f"(units_so_far - 1) div {block_rows}"))
        .agg(
            *columns(
                centred="sort_array(collect_list(struct(units_so_far, centred))).centred",
                stratum_size="max(units_overall)",
                stratum_yes="max(yes_overall)",
                n_yes="count_if(is_yes)",
                n_no="count_if(NOT is_yes)",
                sum_yes="sum(IF(is_yes, value, 0))",
                sum_no="sum(IF(is_yes, 0, value))",
                excess="sum(IF(is_yes, centred, 0))",
            )
        )
    )
    observed = blocks.groupBy(*groups).agg(
        *columns(
            n="sum(n_yes + n_no)",
            mean_diff="try_divide(sum(sum_yes), sum(n_yes)) - try_divide(sum(sum_no), sum(n_no))",
            excess="sum(excess)",
            scale="try_divide(1, sum(n_yes)) + try_divide(1, sum(n_no))",
        )
    )

    seeded_blocks = spread(
        blocks.selectExpr(
            "*", f"xxhash64({seed:d}, {quote_identifiers(stratum_keys)}) AS seed"
        ),
        "seed",
        "block",
    )
    schema = blocks.selectExpr("*", "centred AS sums").select(*groups, "sums").schema
    null_distribution = (
        seeded_blocks.mapInPandas(
            partial(_permute_blocks, list(groups), block_rows, shuffles), schema
        )
        .selectExpr("*", "posexplode(sums) AS (shuffle, part)")
        .groupBy(*groups, "shuffle")
        .agg(*columns(shuffled_excess="sum(part)"))
    )
    is_as_extreme = f"(abs(shuffled_excess) - abs(excess)) * scale >= -{_TIE_TOLERANCE}"
    return (
        join_null_safe(
            null_distribution, observed.where("mean_diff IS NOT NULL"), groups
        )
        .groupBy(*groups, "n", "mean_diff")
        .agg(*columns(p_value=f"(1 + count_if({is_as_extreme})) / (1 + count(*))"))
    )


def _permute_blocks(
    groups: list[str], block_rows: int, shuffles: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield the sum of the centred values labelled yes in each permutation, aggregated per group and batch."""
    for batch in batches:
        group_ids = batch.groupby(groups, dropna=False, sort=False).ngroup()
        sums = np.zeros((group_ids.max() + 1, shuffles))
        for group_id, block in zip(group_ids, batch.itertuples()):
            seed = block.seed % 2**64
            yes_counts = _sample_block_yes_counts(
                seed,
                block.block,
                block.stratum_size,
                block.stratum_yes,
                block_rows,
                shuffles,
            )
            sums[group_id] += _sample_subset_sums(
                np.random.default_rng([seed, block.block]), block.centred, yes_counts
            )
        yield batch.loc[~group_ids.duplicated(), groups].assign(sums=list(sums))


def _sample_block_yes_counts(
    seed: int,
    block_index: int,
    stratum_size: int,
    n_yes: int,
    block_rows: int,
    shuffles: int,
) -> np.ndarray:
    """Sample a block's yes-label count for each permutation by bisecting the stratum down to that block."""
    yes_counts = np.full(shuffles, n_yes)
    start, end = 0, -(-stratum_size // block_rows)
    while end - start > 1:
        mid = (start + end) // 2
        left_size = (mid - start) * block_rows
        right_size = min(end * block_rows, stratum_size) - mid * block_rows
        left_counts = sample_hypergeometric(
            np.random.default_rng([seed, start, end]), left_size, right_size, yes_counts
        )
        yes_counts, start, end = (
            (left_counts, start, mid)
            if block_index < mid
            else (yes_counts - left_counts, mid, end)
        )
    return yes_counts


def sample_hypergeometric(
    rng: np.random.Generator, n_good: int, n_bad: int, sample_sizes: np.ndarray
) -> np.ndarray:
    """Draw an exact hypergeometric count of good items for each of ``sample_sizes``, for any population size.

    Sampling without replacement is equivalent to giving each item a uniform random key and taking the smallest keys.
    Two binomial draws count the good and bad items below the expected threshold. If there are too many, the search
    continues among them, and otherwise among the rest. Each step shrinks the problem to about its square root.
    """
    good_counts = np.zeros(len(sample_sizes), np.int64)
    active_indices = np.arange(len(sample_sizes))
    populations = np.tile(np.int64([[n_good], [n_bad]]), len(sample_sizes))
    remaining = np.int64(sample_sizes)
    while len(active_indices):
        n_below = rng.binomial(
            populations, remaining / np.maximum(populations.sum(axis=0), 1)
        )
        accepted = n_below.sum(axis=0) <= remaining
        good_counts[active_indices] += n_below[0] * accepted
        populations = np.where(accepted, populations - n_below, n_below)
        remaining = remaining - n_below.sum(axis=0) * accepted
        active_indices = active_indices[remaining > 0]
        populations = populations[:, remaining > 0]
        remaining = remaining[remaining > 0]
    return good_counts


def _sample_subset_sums(
    rng: np.random.Generator, values: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Sum a uniform random subset of each given size, taking each subset as a prefix of a permutation of ``values``."""
    sums = []
    for size_batch in np.array_split(sizes, 1 + len(sizes) // _PERMUTATIONS_PER_BATCH):
        permuted = rng.permuted(np.tile(values, (len(size_batch), 1)), axis=1)
        sums.append(
            permuted.sum(axis=1, where=np.arange(len(values)) < size_batch[:, None])
        )
    return np.concatenate(sums)
