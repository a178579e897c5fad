"""Window functions that scale to groups of any size.

``Window.partitionBy("population")`` sorts a whole population in one task, and there are only a handful of
populations. :class:`SortedGroups` range-partitions each oversized group into slices, evaluates the window
within each slice, and combines the result with the totals of the preceding slices. Ranks, quantiles, dense ids
and the false-discovery correction are all built on it. Slice boundaries (cut points) are sampled, but they only
affect load balancing: results are exact.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Literal

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from cohortspark.functions.sql_text import array, columns, identifier, quote_identifiers
from cohortspark.operators.joins import join_null_safe
from cohortspark.scratch import MaterializedResult, materialize, materialize_with_count
from cohortspark.session import get_rows_per_task

MAX_CUTS = 2**18
MAX_CUT_BYTES = 2**24
"""Approximate limits on the number of cut points and on the total size of their sort and group keys.

These bound every broadcast below. Past the limits, slices get larger. This worsens load balancing but does not
need more memory, because the sorts spill to disk.
"""

_DRAWS_PER_SLICE = 16
_MOST_TIES_IN_MEMORY = 500_000
_COMBINE = {"sum": "coalesce({}, 0) + coalesce({}, 0)", "min": "least({}, {})"}
_HELPER_COLUMNS = ("_whole", "_is_cut", "_is_frequent", "_slice")


@dataclass(frozen=True)
class SortedGroups:
    """Grouped rows, range-partitioned by sort key within each group, with the slice index in ``_slice``.

    A hot key with too many rows for one task gets its own slice. All of its rows are tied, so their results
    come from the slice totals without a shuffle or sort.
    """

    source: MaterializedResult | None
    rows: DataFrame
    groups: tuple[str, ...]
    order: tuple[str, ...]
    slice_rows: int
    has_cuts: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame | MaterializedResult,
        groups: Sequence[str],
        order: Sequence[str],
        slice_rows: int | None = None,
    ) -> "SortedGroups":
        """Split oversized groups into slices. The ``order`` columns sort ascending and must not be null.

        The input is read several times, so it is materialized first unless it is already a ``MaterializedResult``.
        """
        if not groups:
            rows = (
                rows.rows if isinstance(rows, MaterializedResult) else rows
            ).selectExpr("*", "0 AS _whole")
            groups = ["_whole"]
        source = (
            rows
            if isinstance(rows, MaterializedResult)
            else materialize_with_count(rows)
        )
        target_rows = min(
            slice_rows or math.inf, get_rows_per_task(source.rows.sparkSession)
        )
        slice_rows = max(target_rows, math.ceil(source.n_rows / MAX_CUTS))
        sliced = (
            _slice_large_groups(source, groups, order, slice_rows)
            if source.n_rows > slice_rows
            else None
        )
        rows = source.rows.selectExpr("*", "0 AS _slice") if sliced is None else sliced
        return cls(
            source,
            rows,
            tuple(groups),
            tuple(order),
            slice_rows,
            has_cuts=sliced is not None,
        )

    @classmethod
    def of_small(
        cls, rows: DataFrame, groups: Sequence[str], order: Sequence[str]
    ) -> "SortedGroups":
        """Wrap groups known to fit in one task, without materializing or sampling. ``source`` is None."""
        if not groups:
            rows = rows.selectExpr("*", "0 AS _whole")
            groups = ["_whole"]
        return cls(
            None,
            rows.selectExpr("*", "0 AS _slice"),
            tuple(groups),
            tuple(order),
            0,
            has_cuts=False,
        )

    def running(self, function: Literal["sum", "min"], **exprs: str) -> "SortedGroups":
        """Compute a running aggregate of each SQL expression in ``exprs``, adding three columns per name.

        ``<name>_so_far`` covers the group up to and including the current row and its ties, ``<name>_tied`` only
        the ties, and ``<name>_overall`` the whole group. Spark prunes any that are unused.
        """
        if self.has_cuts:
            return replace(
                self, rows=self._running_across_slices(self.rows, function, exprs)
            )
        return replace(
            self,
            rows=self.rows.selectExpr(
                "*", *self._windows(function, exprs, self.groups)
            ),
        )

    def frame(self) -> DataFrame:
        """Return the DataFrame without the helper columns added by slicing."""
        return self.rows.drop(*_HELPER_COLUMNS)

    def counted_around(
        self, fractions: Iterable[float], weight: str = "1"
    ) -> DataFrame:
        """Like ``running("sum", n=weight).frame()``, but only for slices that contain the given quantiles.

        Other slices are pruned using the slice totals, so most of a large group is never shuffled or sorted.
        """
        if not self.has_cuts:
            return self.running("sum", n=weight).frame()
        contains_quantile = " OR ".join(
            f"(_n_group - 1) * {float(fraction)}D - coalesce(_n_earlier, 0) BETWEEN -1 AND _n_slice"
            for fraction in fractions
        )
        slice_keys = [*self.groups, "_slice"]
        exprs = {"n": weight}
        slice_flags = self._slice_totals("sum", exprs).select(
            *slice_keys, *columns(_is_needed=contains_quantile)
        )
        pruned = join_null_safe(
            self.rows, broadcast(slice_flags), slice_keys, "left"
        ).filter("_is_needed IS NOT FALSE")
        return self._running_across_slices(pruned, "sum", exprs).drop(
            "_is_needed", *_HELPER_COLUMNS
        )

    def blocks(self, block_rows: int, *cols: str) -> DataFrame:
        """Return one row per group and ``block``, with an array of at most ``block_rows`` values for each of ``cols``.

        Both array elements and block numbers follow the sort order, but block numbers are not contiguous.
        ``order`` must be unique within a group.
        """
        slice_window = f"PARTITION BY {quote_identifiers(self.groups)}, _slice ORDER BY {quote_identifiers(self.order)}"
        block_expr = f"shiftleft(bigint(_slice), 32) + (row_number() OVER ({slice_window}) - 1) div {block_rows:d} AS block"
        collect_expr = f"sort_array(collect_list(struct({quote_identifiers(dict.fromkeys([*self.order, *cols]))})))"
        packed = (
            self.rows.selectExpr("*", block_expr)
            .groupBy(*self.groups, "_slice", "block")
            .agg(*columns(_all=collect_expr))
        )
        return packed.select(*self.groups, "block", *(f"_all.{name}" for name in cols))

    def _windows(
        self, function: str, exprs: dict[str, str], partition_cols: Sequence[str]
    ) -> list[str]:
        keys = quote_identifiers(partition_cols)
        order = quote_identifiers(self.order)
        running_window = f"{keys} ORDER BY {order}"
        # A RANGE frame buffers tied rows in memory. A separate window partition can spill, but needs a second sort.
        ties_fit_in_memory = self.slice_rows <= _MOST_TIES_IN_MEMORY
        window_specs = {
            "so_far": running_window,
            "tied": (
                f"{running_window} RANGE BETWEEN CURRENT ROW AND CURRENT ROW"
                if ties_fit_in_memory
                else f"{keys}, {order}"
            ),
            "overall": f"{running_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
        }
        return [
            f"{function}({expr}) OVER (PARTITION BY {window}) AS {name}_{suffix}"
            for name, expr in exprs.items()
            for suffix, window in window_specs.items()
        ]

    def _slice_totals(self, function: str, exprs: dict[str, str]) -> DataFrame:
        """For sliced groups, aggregate each expression over the ``_slice``, ``_earlier`` slices and the ``_group``."""
        group_window = f"PARTITION BY {quote_identifiers(self.groups)}"
        preceding_window = f"{group_window} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        slice_aggs, window_aggs = {}, {}
        for name, expr in exprs.items():
            slice_aggs[f"_{name}_slice"] = f"{function}({expr})"
            window_aggs[f"_{name}_earlier"] = (
                f"{function}(_{name}_slice) OVER ({preceding_window})"
            )
            window_aggs[f"_{name}_group"] = (
                f"{function}(_{name}_slice) OVER ({group_window})"
            )
        totals = (
            self.rows.filter("_is_cut")
            .groupBy(*self.groups, "_slice")
            .agg(*columns(**slice_aggs))
        )
        return totals.select("*", *columns(**window_aggs))

    def _running_across_slices(
        self, rows: DataFrame, function: str, exprs: dict[str, str]
    ) -> DataFrame:
        windowed_exprs, hot_key_exprs = {}, {}
        for name in exprs:
            windowed_exprs[f"{name}_so_far"] = _COMBINE[function].format(
                f"_{name}_earlier", f"{name}_so_far"
            )
            windowed_exprs[f"{name}_tied"] = f"{name}_tied"
            windowed_exprs[f"{name}_overall"] = (
                f"coalesce(_{name}_group, {name}_overall)"
            )
            hot_key_exprs[f"{name}_so_far"] = _COMBINE[function].format(
                f"_{name}_earlier", f"_{name}_slice"
            )
            hot_key_exprs[f"{name}_tied"] = f"_{name}_slice"
            hot_key_exprs[f"{name}_overall"] = f"_{name}_group"

        slice_keys = [*self.groups, "_slice"]
        totals = broadcast(self._slice_totals(function, exprs))

        def apply_slice_totals(
            df: DataFrame, output_exprs: dict[str, str]
        ) -> DataFrame:
            return join_null_safe(df, totals, slice_keys, "left").select(
                *rows.columns, *columns(**output_exprs)
            )

        windowed = rows.filter("NOT _is_frequent").selectExpr(
            "*", *self._windows(function, exprs, slice_keys)
        )
        return apply_slice_totals(windowed, windowed_exprs).unionByName(
            apply_slice_totals(rows.filter("_is_frequent"), hot_key_exprs)
        )


def _slice_large_groups(
    source: MaterializedResult,
    groups: Sequence[str],
    order: Sequence[str],
    slice_rows: int,
) -> DataFrame | None:
    """Add the slice columns, or return None if no group needs to be split."""
    sort_key = (
        quote_identifiers(order)
        if len(order) == 1
        else f"struct({quote_identifiers(order)})"
    )
    rows = source.rows.selectExpr("*", f"{sort_key} AS _key")
    stride = min(_DRAWS_PER_SLICE, slice_rows)
    # Downsample keys that exceed their share of the byte budget, in proportion to their size.
    key_bytes = f"octet_length(string(struct({quote_identifiers(groups)}, _key)))"
    budget_filter = (
        f"rand(2) * {key_bytes} < {MAX_CUT_BYTES * slice_rows / source.n_rows}D"
    )
    duplicate_cuts = "filter(_cuts, (_cut, _i) -> _cut = get(_cuts, _i + 1) AND NOT _cut <=> get(_cuts, _i - 1))"
    cuts_table = (
        rows.select(*groups, "_key")
        .sample(stride / slice_rows, seed=1)
        .filter(budget_filter)
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {quote_identifiers(groups)} ORDER BY _key) AS _draw",
        )
        .filter(f"_draw % {stride} = 0")
        .groupBy(*groups)
        .agg(*columns(_cuts="sort_array(collect_list(_key))"))
        .selectExpr("*", f"{duplicate_cuts} AS _frequent")
        .toArrow()
    )
    if cuts_table.num_rows == 0:
        return None
    cuts_df = rows.sparkSession.createDataFrame(cuts_table)
    max_cuts, max_hot_keys = (
        pc.max(pc.list_value_length(cuts_table[name])).as_py()
        for name in ("_cuts", "_frequent")
    )

    if max_hot_keys:
        hot_keys = cuts_df.select(
            *groups, *columns(_key="explode(_frequent)", _is_frequent="true")
        )
        rows = join_null_safe(
            rows, broadcast(hot_keys), [*groups, "_key"], "left"
        ).fillna(False, ["_is_frequent"])
    else:
        rows = rows.selectExpr("*", "false AS _is_frequent")

    # Unroll the binary search over the cut points so that it stays in whole-stage codegen.
    indexed = join_null_safe(
        rows, broadcast(cuts_df.drop("_frequent")), groups, "left"
    ).selectExpr("*", "0 AS _passed")
    for bit in reversed(range(max_cuts.bit_length())):
        step = f"IF(get(_cuts, _passed | {2**bit - 1}) < _key, {2**bit}, 0)"
        indexed = indexed.withColumn("_passed", F.expr(f"_passed | {step}"))
    # explode() is an optimizer barrier. Without it, Catalyst would inline the steps, each doubling the plan size.
    slice_expr = "explode(array(2 * _passed + int(_is_frequent))) AS _slice"
    indexed = indexed.selectExpr(
        "* EXCEPT (_key, _cuts)", "_cuts IS NOT NULL AS _is_cut"
    )
    return indexed.selectExpr("* EXCEPT (_passed)", slice_expr)


def number_rows(
    rows: DataFrame, groups: Sequence[str], order: Sequence[str], into: str
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group. ``order`` must be unique within a group."""
    running_counts = (
        SortedGroups.of(rows, groups, order).running("sum", _rows="1").frame()
    )
    return running_counts.withColumnRenamed("_rows_so_far", into).drop(
        "_rows_tied", "_rows_overall"
    )


def materialize_row_numbers(
    rows: DataFrame, order: Sequence[str], into: str
) -> DataFrame:
    """Add global 1-based row numbers by a unique ``order``, for a result that is read more than once.

    The rows are sorted and materialized once, with their index within each partition. Each read only adds the
    partition offset, whereas :func:`number_rows` sorts again on every use.
    """
    ordered = rows.orderBy(*map(identifier, order))
    indexed = materialize(
        ordered.selectExpr("*", "monotonically_increasing_id() AS _place"), compact=True
    )
    partition_id = "int(shiftright(_place, 33))"
    row_index = f"(_place & {2**33 - 1}L)"
    partition_sizes = dict(indexed.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    row_number = (
        f"{array(f'{offset}L' for offset in offsets)}[{partition_id}] + {row_index}"
    )
    return indexed.select("*", *columns(**{into: row_number})).drop("_place")


def with_trailing_aggregates(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    length: int,
    **aggregates: str,
) -> DataFrame:
    """Add SQL ``aggregates`` over the preceding ``length`` rows, dropping rows with an incomplete window.

    A long series is split into overlapping blocks: the end of each block is copied to the start of the next.
    """
    block_rows = max(length, get_rows_per_task(rows.sparkSession) // 8)
    primary_block = f"_position div {block_rows}"
    blocks_expr = f"explode(sequence({primary_block}, (_position + {length}) div {block_rows})) AS _block"
    window = (
        f"PARTITION BY {quote_identifiers([*groups, '_block'])} ORDER BY _position "
        f"ROWS BETWEEN {length} PRECEDING AND 1 PRECEDING"
    )
    return (
        number_rows(rows, groups, order, "_position")
        .selectExpr("*", blocks_expr)
        .select(
            "*",
            *columns(
                **{name: f"{sql} OVER ({window})" for name, sql in aggregates.items()}
            ),
        )
        .filter(f"_block = {primary_block} AND _position > {length}")
        .drop("_position", "_block")
    )
