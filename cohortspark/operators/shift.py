"""Hodges-Lehmann shift between two arms, computed without materializing all pairwise differences.

Each arm is sorted into blocks. Only a narrow band of (yes, no) block pairs can contain a difference near the
median; the other pairs are counted from block statistics alone. Each pass over the band uses binary search to
count the differences at or below a few probe values, and narrows each target order statistic to the interval
between two probes. The search converges in a few passes. Block statistics and block pairs stay in Spark; only
counts are collected to the driver.
"""

import math
from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, pandas_udf

from cohortspark.functions.distributions import Z_95
from cohortspark.functions.sql_text import columns, double_array_by_key, identifier
from cohortspark.operators.joins import join_many_to_one
from cohortspark.operators.ordered import SortedGroups
from cohortspark.operators.partitions import spread
from cohortspark.operators.rank_tests import Arms, select_arm_values
from cohortspark.scratch import materialize
from cohortspark.session import create_small_dataframe, get_rows_per_task

TOLERANCE = 1e-7

_BLOCK_ROWS = 2048
_UNIFORM_PROBE_FRACTIONS = np.arange(1, 8) / 8
_ESTIMATE_PROBE_OFFSETS = np.outer([-1, 1], 4.0 ** -np.arange(3, 8)).ravel()

_Probes = list[tuple[Hashable, np.ndarray]]
"""One entry per search: the key of the data to search and the probe values to count at."""


@dataclass
class _OrderStatisticSearch:
    """Bracketing search for the ``rank``-th smallest difference, which lies in ``[low, high]``.

    Once computed, ``n_below`` is the number of differences below ``low`` and ``n_up_to`` the number at or below
    ``high``. The search stops early when the interval contains at most ``slack`` differences.
    """

    rank: float
    low: float
    high: float
    n_below: float = math.nan
    n_up_to: float = math.nan
    slack: float = 0

    @property
    def is_open(self) -> bool:
        has_converged = self.high - self.low <= max(TOLERANCE, 1e-13 * abs(self.high))
        return not (has_converged or self.n_up_to - self.n_below <= self.slack)

    @property
    def probes(self) -> np.ndarray:
        """Return the probe values for the next pass.

        Uniform probes guarantee progress; probes around the interpolated estimate usually converge much faster.
        """
        estimate = (self.rank - self.n_below) / (self.n_up_to - self.n_below)
        fractions = np.append(
            _UNIFORM_PROBE_FRACTIONS,
            np.nan_to_num(estimate, nan=0.5) + _ESTIMATE_PROBE_OFFSETS,
        )
        return self.low + (self.high - self.low) * np.unique(fractions.clip(0, 1))

    def narrow(self, counts: pd.DataFrame) -> None:
        """Tighten both bounds to the actual differences adjacent to the probes that bracket the target rank."""
        below_rank = counts[counts.n_up_to < self.rank]
        at_or_above_rank = counts[counts.n_up_to >= self.rank]
        high = min(
            [
                self.high,
                *self.probes[at_or_above_rank.probe],
                *at_or_above_rank.last_below,
            ]
        )
        low = max([self.low, *self.probes[below_rank.probe], *below_rank.first_above])
        self.low, self.high = min(low, self.high), max(high, self.low)
        self.n_below, self.n_up_to = max(below_rank.n_up_to, default=self.n_below), min(
            at_or_above_rank.n_up_to, default=self.n_up_to
        )


class _GroupOrderStatistics:
    """Target order statistics of one group and their search state."""

    def __init__(self, group_stats: Row, block_rows: int):
        self.name = group_stats.name
        self.n_yes = group_stats.n_yes
        self.n_no = group_stats.n_no
        n_pairs = self.n_yes * self.n_no
        ci_low_rank = math.floor(
            n_pairs / 2 - Z_95 * math.sqrt(n_pairs * (self.n_yes + self.n_no + 1) / 12)
        )
        self._middle = [(n_pairs + 1) // 2, n_pairs // 2 + 1]
        self._limits = (
            [ci_low_rank, n_pairs + 1 - ci_low_rank] if ci_low_rank >= 1 else []
        )
        self._ranks = sorted({*self._middle, *self._limits})
        slack = float(block_rows * (self.n_yes + self.n_no))
        self.edges = [
            _OrderStatisticSearch(
                float(rank),
                group_stats.lowest,
                group_stats.highest,
                0,
                float(n_pairs),
                slack,
            )
            for rank in (self._ranks[0], self._ranks[-1])
        ]
        self.searches: dict[int, _OrderStatisticSearch] = {}

    @property
    def span(self) -> tuple[float, float]:
        """Return lower and upper bounds that enclose all target order statistics."""
        return self.edges[0].low, self.edges[1].high

    def search_band(self, n_below_band: int) -> None:
        self.searches = {
            rank: _OrderStatisticSearch(float(rank - n_below_band), *self.span)
            for rank in self._ranks
        }

    def estimates(self) -> tuple[float, float | None, float | None]:
        values_by_rank = {
            rank: float(search.low + search.high) / 2
            for rank, search in self.searches.items()
        }
        ci_bounds = [values_by_rank[rank] for rank in self._limits] or [None, None]
        return (sum(values_by_rank[rank] for rank in self._middle) / 2, *ci_bounds)


def _suffix_sums(counts: np.ndarray) -> np.ndarray:
    """Return the reverse cumulative sum of ``counts``, with a trailing zero."""
    return np.append(counts[::-1].cumsum()[::-1], 0)


def hodges_lehmann(
    df: DataFrame, group_col: str, arms: Arms, value_col: str
) -> DataFrame:
    """Return n_yes, n_no, ``shift`` and its 95% confidence interval for each group that has both arms.

    The shift is the median of all pairwise differences (yes minus no). Estimates are accurate to ``TOLERANCE``,
    and the interval is null for very small arms. Intended for a small number of groups of any size.
    """
    block_rows = min(_BLOCK_ROWS, get_rows_per_task(df.sparkSession))
    values = select_arm_values(df, [group_col], arms, value_col).toDF(
        "name", "is_yes", "value"
    )
    blocks = materialize(_build_sorted_blocks(values, block_rows))
    agg_exprs = columns(
        n_yes="sum(IF(is_yes, n, 0))",
        n_no="sum(IF(is_yes, 0, n))",
        lowest="min(IF(is_yes, low, NULL)) - max(IF(is_yes, NULL, high))",
        highest="max(IF(is_yes, high, NULL)) - min(IF(is_yes, NULL, low))",
    )
    group_stats = (
        blocks.groupBy("number", "name").agg(*agg_exprs).where("lowest IS NOT NULL")
    )
    groups = {
        row.number: _GroupOrderStatistics(row, block_rows)
        for row in group_stats.collect()
    }

    if groups:
        block_stats = blocks.drop("name", "packed")
        bound_searches = [
            ((group_id, side == 1), group.edges[side])
            for group_id, group in groups.items()
            for side in (0, 1)
        ]
        _run_searches(bound_searches, partial(_count_from_block_stats, block_stats))
        block_ranges = materialize(
            _find_candidate_block_ranges(
                block_stats,
                {group_id: group.span for group_id, group in groups.items()},
            )
        )
        below_band_expr = expr("sum(CAST(n AS decimal(19, 0)) * n_beyond)")
        for group_id, n_below in (
            block_ranges.where("is_yes")
            .groupBy("number")
            .agg(below_band_expr)
            .collect()
        ):
            groups[group_id].search_band(int(n_below))
        searches = [
            (group_id, search)
            for group_id, group in groups.items()
            for search in group.searches.values()
        ]
        _run_searches(
            searches,
            partial(_count_differences, _join_block_pairs(blocks, block_ranges)),
        )

    group_type = values.schema["name"].dataType.simpleString()
    return create_small_dataframe(
        df.sparkSession,
        [
            (group.name, group.n_yes, group.n_no, *group.estimates())
            for group in groups.values()
        ],
        f"{identifier(group_col)} {group_type}, n_yes bigint, n_no bigint, shift double, ci_low double, ci_high double",
    )


def _run_searches(
    searches: list[tuple[Hashable, _OrderStatisticSearch]],
    count_fn: Callable[[_Probes], pd.DataFrame],
) -> None:
    """Iterate until all searches converge. Active searches share one counting pass per iteration."""
    while searches := [(key, search) for key, search in searches if search.is_open]:
        for search_idx, counts in count_fn(
            [(key, search.probes) for key, search in searches]
        ).groupby("search"):
            searches[search_idx][1].narrow(counts)


def _build_sorted_blocks(values: DataFrame, block_rows: int) -> DataFrame:
    """Split each arm's distinct values into sorted blocks with the statistics ``low``, ``high`` and ``n``."""
    value_counts = values.groupBy(
        "name", "is_yes", *columns(value="double(value)")
    ).agg(*columns(copies="count(*)"))
    blocks = SortedGroups.of(value_counts, ["name", "is_yes"], ["value"]).blocks(
        block_rows, "value", "copies"
    )
    stats_cols = columns(
        number="xxhash64(name)",
        low="array_min(value)",
        high="array_max(value)",
        n="aggregate(copies, 0L, (total, more) -> total + more)",
    )
    serialized_col = pandas_udf(_serialize_block, "binary")("value", "copies").alias(
        "packed"
    )
    return blocks.select("name", "is_yes", "block", *stats_cols, serialized_col)


def _serialize_block(values: pd.Series, copies: pd.Series) -> pd.Series:
    """Serialize each block to raw bytes so that later passes avoid per-element conversion."""
    return pd.Series(
        [np.array(block, dtype=float).tobytes() for block in zip(values, copies)]
    )


def _count_from_block_stats(outlines: DataFrame, probes: _Probes) -> pd.DataFrame:
    """Bound the counts of :func:`_count_differences` using only the block statistics in ``outlines``.

    Using each block pair's minimum difference overestimates the count, which gives the band's lower bound. Using
    its maximum difference underestimates the count, which gives the upper bound.
    """
    probe_rows = [
        (*bound_key, search_idx, *probe)
        for search_idx, (bound_key, probe_values) in enumerate(probes)
        for probe in enumerate(probe_values)
    ]
    probes_df = create_small_dataframe(
        outlines.sparkSession,
        probe_rows,
        "number long, upper boolean, search int, probe int, gap double",
    )
    yes_bounds = (
        outlines.where("is_yes")
        .join(probes_df, "number")
        .selectExpr("*", "IF(upper, high, low) - gap AS at")
    )
    no_bounds = outlines.where("NOT is_yes").selectExpr(
        "*", "stack(2, true, low, false, high) AS (upper, at)"
    )
    sorted_bounds = SortedGroups.of(
        yes_bounds.unionByName(no_bounds, allowMissingColumns=True),
        ["number", "upper"],
        ["at"],
    )
    running_counts = (
        sorted_bounds.running("sum", no="IF(is_yes, 0, n)").frame().where("is_yes")
    )
    n_up_to = "sum(double(n) * (no_overall - no_so_far + no_tied))"
    agg_exprs = columns(n_up_to=n_up_to, last_below="max(gap)", first_above="max(gap)")
    return (
        running_counts.groupBy("search", "probe").agg(*agg_exprs).toArrow().to_pandas()
    )


def _find_candidate_block_ranges(
    outlines: DataFrame, bounds_by_group: dict[int, tuple[float, float]]
) -> DataFrame:
    """For each yes-arm block, find the no-arm blocks that can produce a difference within the group's bounds.

    The range runs from ``first`` to ``last`` inclusive, and ``n_beyond`` counts the no-arm values after it. For a
    no-arm block, ``first`` is its own zero-based index.
    """
    endpoint_expr = f"IF(is_start, IF(is_yes, low - span[1] - {TOLERANCE}, low), IF(is_yes, high - span[0] + {TOLERANCE}, high))"
    endpoints = outlines.select(
        "*", *columns(span=double_array_by_key("number", bounds_by_group))
    ).where("span IS NOT NULL")
    endpoints = endpoints.selectExpr(
        "*", "explode(array(true, false)) AS is_start"
    ).select("*", *columns(at=endpoint_expr))
    is_no_block_start = "NOT is_yes AND is_start"
    is_no_block_end = "NOT is_yes AND NOT is_start"
    running_counts = SortedGroups.of(endpoints, ["number"], ["at"]).running(
        "sum",
        opened=f"int({is_no_block_start})",
        closed=f"int({is_no_block_end})",
        no=f"IF({is_no_block_start}, n, 0)",
    )
    range_exprs = columns(
        first="min(closed_so_far - closed_tied)",
        last="max(opened_so_far) - 1",
        n_beyond="min(no_overall - no_so_far)",
    )
    return (
        running_counts.frame()
        .groupBy("number", "is_yes", "block", "n")
        .agg(*range_exprs)
    )


def _join_block_pairs(blocks: DataFrame, block_ranges: DataFrame) -> DataFrame:
    candidate_pairs = block_ranges.where("is_yes AND first <= last").selectExpr(
        "number", "block AS yes_block", "explode(sequence(first, last)) AS place"
    )
    no_block_indices = block_ranges.where("NOT is_yes").selectExpr(
        "number", "block AS no_block", "first AS place"
    )
    block_pairs = join_many_to_one(
        candidate_pairs, no_block_indices, ["number", "place"], spread_by="yes_block"
    )
    block_pairs = spread(block_pairs, "number", "yes_block", "no_block")
    for arm, other_arm in (("yes", "no"), ("no", "yes")):
        arm_blocks = blocks.where(col("is_yes") == (arm == "yes"))
        block_data = arm_blocks.selectExpr(
            "number", f"block AS {arm}_block", f"packed AS {arm}"
        )
        block_pairs = join_many_to_one(
            block_pairs,
            block_data,
            ["number", f"{arm}_block"],
            spread_by=f"{other_arm}_block",
        )
    return materialize(block_pairs)


def _count_differences(band: DataFrame, probes: _Probes) -> pd.DataFrame:
    """For each search and probe, count the differences at or below the probe and find the nearest on each side."""
    schema = "search bigint, probe bigint, n_up_to double, last_below double, first_above double"
    agg_exprs = columns(
        n_up_to="sum(n_up_to)",
        last_below="max(last_below)",
        first_above="min(first_above)",
    )
    counts = (
        band.mapInPandas(partial(_probe_batches, probes), schema)
        .groupBy("search", "probe")
        .agg(*agg_exprs)
    )
    return counts.toArrow().to_pandas()


def _probe_batches(
    probes: _Probes, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        pairs_by_group = {
            group_id: list(group_pdf.itertuples())
            for group_id, group_pdf in batch.groupby("number")
        }
        results = []
        for search_idx, (group_id, probe_values) in enumerate(probes):
            if group_id in pairs_by_group:
                partial_results = [
                    result
                    for pair in pairs_by_group[group_id]
                    for result in _probe_block_pair(pair.yes, pair.no, probe_values)
                ]
                n_up_to, last_below, first_above = zip(*partial_results)
                merged = (
                    np.sum(n_up_to, axis=0),
                    np.max(last_below, axis=0),
                    np.min(first_above, axis=0),
                )
                results += [
                    (search_idx, probe_idx, *probe_stats)
                    for probe_idx, probe_stats in enumerate(zip(*merged))
                ]
        if results:
            yield pd.DataFrame(
                results,
                columns=["search", "probe", "n_up_to", "last_below", "first_above"],
            )


def _probe_block_pair(
    yes_block: bytes, no_block: bytes, probes: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield partial counts and nearest differences at each probe for one block pair.

    A yes-arm value with no difference between the first and last probes is evaluated at a single probe.
    """
    no_values, no_counts = np.frombuffer(no_block).reshape(2, -1)
    no_suffix_sums = _suffix_sums(no_counts)
    padded_no_values = np.concatenate([[-np.inf], no_values, [np.inf]])

    def evaluate_probes(
        yes_values: np.ndarray, copies: np.ndarray, probe_values: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        first_no_idx = no_values.searchsorted(yes_values - probe_values[:, None])
        n_up_to = (no_suffix_sums[first_no_idx] * copies).sum(axis=1)
        last_below = (yes_values - padded_no_values[first_no_idx + 1]).max(
            axis=1, initial=-np.inf
        )
        first_above = (yes_values - padded_no_values[first_no_idx]).min(
            axis=1, initial=np.inf
        )
        return tuple(
            np.broadcast_to(stat, probes.shape)
            for stat in (n_up_to, last_below, first_above)
        )

    yes_value_counts = np.frombuffer(yes_block).reshape(2, -1)
    for chunk in np.array_split(
        yes_value_counts, 1 + yes_value_counts.shape[1] // (2 * _BLOCK_ROWS), axis=1
    ):
        varies_by_probe = no_values.searchsorted(
            chunk[0] - probes[0]
        ) != no_values.searchsorted(chunk[0] - probes[-1])
        yield evaluate_probes(*chunk[:, varies_by_probe], probes)
        yield evaluate_probes(*chunk[:, ~varies_by_probe], probes[:1])
