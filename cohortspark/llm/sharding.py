"""Assign groups of rows to size-bounded shards using best-fit-decreasing bin packing (Johnson, 1973).

Groups of equal size are interchangeable, so packing runs on a size histogram and only decides how many groups of
each size go to each shard. Spark computes the group sizes, ranks groups within each size and joins them to the plan.
Sizes are rounded up to ``PRECISION_BITS`` significant bits, adding less than 0.1%. This keeps the histogram under
60,000 rows for any corpus, and the plan under that limit plus 63 rows per shard.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortspark.functions.sql_text import columns, identifier, quote_identifiers
from cohortspark.llm.balanced_tree import BalancedTree
from cohortspark.llm.corpus import PassthroughColumns
from cohortspark.operators.joins import join_many_to_one
from cohortspark.operators.ordered import number_rows
from cohortspark.scratch import MaterializedResult, materialize, materialize_with_count
from cohortspark.session import create_small_dataframe, get_rows_per_task

PRECISION_BITS = 11

Histogram = Sequence[tuple[int, int]]
"""``(size, group count)`` pairs, sorted by size in descending order."""


class ShardAssignment(NamedTuple):
    """Assignment of ``n_groups`` equal-sized groups, starting at rank ``first``, to one shard."""

    size: int
    first: int
    n_groups: int
    shard: int


def assign_shards(
    df: DataFrame,
    size: str,
    group: str,
    order: str,
    *,
    capacity: int | None = None,
    n_shards: int | None = None,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns. Slots are consecutive per shard, by the integer column ``order``.

    Rows with the same ``group`` share a shard, and ``size`` names the row size column. Pass either ``capacity``, to
    pack into few shards of that size, or ``n_shards``, to use the smallest capacity that fits that shard count, which
    roughly balances the shards. A group that exceeds the capacity gets its own shard. The input is materialized to
    scratch storage, so pass only the required columns.

    A null or negative size counts as 0, and rows with a null group form one group. Duplicate rows each get a slot;
    rows with a null ``order`` sort first. Empty input returns no rows, and other columns pass through.
    """
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards."
        )
    passthrough = PassthroughColumns(df, size, group, order)
    df, n_rows = materialize_with_count(
        passthrough.rows.selectExpr(
            "*", f"struct({identifier(group)} AS value) AS _group"
        )
    )

    total_expr = f"greatest(sum(greatest(bigint({identifier(size)}), 0)), 1)"
    rounding_unit = f"shiftleft(1L, greatest(length(bin(total)) - {PRECISION_BITS}, 0))"
    groups = df.groupBy("_group").agg(*columns(total=total_expr))
    groups = groups.selectExpr(
        "_group",
        f"(total + {rounding_unit} - 1) div {rounding_unit} * {rounding_unit} AS size",
    )
    groups = number_rows(groups, ["size"], ["_group"], "rank")
    histogram = sorted(
        map(tuple, groups.groupBy("size").count().collect()), reverse=True
    )
    plan = (
        best_fit_decreasing(histogram, lambda _: capacity)
        if capacity
        else fit_into(histogram, n_shards)
    )

    group_shards = groups.join(
        _expand_shard_plan(df.sparkSession, plan), ["size", "rank"]
    )
    group_shards = materialize(group_shards.selectExpr("_group", "shard AS _shard"))
    sharded_df = join_many_to_one(
        MaterializedResult(df, n_rows), group_shards, ["_group"], spread_by=order
    ).selectExpr(
        "*",
        f"coalesce(bigint({identifier(order)}), {-(2**63)}L) AS _order",
        f"xxhash64(string(struct({quote_identifiers(passthrough.rows.columns)}))) AS _content",
        "monotonically_increasing_id() AS _copy",
    )
    numbered_df = number_rows(
        sharded_df.drop("_group"), ["_shard"], ["_order", "_content", "_copy"], "_slot"
    )
    return passthrough.restore(numbered_df, shard="_shard", slot="_slot - 1")


def shard_documents(
    docs: DataFrame, *, capacity: int | None = None, n_shards: int | None = None
) -> DataFrame:
    """Run :func:`assign_shards` on documents, using the sizes and text hashes from :func:`measure_documents`."""
    return assign_shards(
        measure_documents(docs),
        "size",
        "text_sha256",
        "doc_id",
        capacity=capacity,
        n_shards=n_shards,
    )


def measure_documents(docs: DataFrame, row_overhead_bytes: int = 16) -> DataFrame:
    """Add ``size`` (UTF-8 byte length plus ``row_overhead_bytes``) and ``text_sha256``. Null text counts as empty."""
    passthrough = PassthroughColumns(docs, "text")
    text_expr = "coalesce(text, '')"
    size_expr = f"bigint(octet_length({text_expr})) + {row_overhead_bytes:d}"
    return passthrough.restore(
        passthrough.rows, size=size_expr, text_sha256=f"unhex(sha2({text_expr}, 256))"
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write Parquet to a new path, partitioned as ``shard=<n>/part=<m>``. Parts and their rows are ordered by slot."""
    parts_df = sharded_df.withColumn(
        "part", columns(part=f"slot div {rows_per_file:d}")[0]
    )
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)


def best_fit_decreasing(
    histogram: Histogram, get_capacity: Callable[[int], int]
) -> list[ShardAssignment]:
    """Assign each group, largest first, to the shard with the least free space that fits it, or else to a new shard.

    The best-fit shard for one group is also the best fit for the next of that size, so groups are assigned in batches.
    """
    open_shards = BalancedTree()
    n_shards = 0
    plan = []
    for size, n_groups in histogram:
        n_assigned = 0
        while n_assigned < n_groups:
            free_space, shard = open_shards.pop_ceiling((size, 0)) or (
                max(get_capacity(n_shards), size),
                n_shards,
            )
            n_shards = max(n_shards, shard + 1)
            n_to_assign = min(n_groups - n_assigned, free_space // size)
            plan.append(ShardAssignment(size, n_assigned + 1, n_to_assign, shard))
            n_assigned = n_assigned + n_to_assign
            free_space = free_space - n_to_assign * size
            if free_space >= histogram[-1][0]:
                open_shards.add((free_space, shard))
    return plan


def fit_into(histogram: Histogram, n_shards: int) -> list[ShardAssignment]:
    """Binary search for the smallest evenly split total capacity that packs into ``n_shards``, and return its plan."""

    def try_pack(total_capacity: int) -> list[ShardAssignment] | None:
        plan = best_fit_decreasing(
            histogram,
            lambda shard: (total_capacity + n_shards - 1 - shard % n_shards)
            // n_shards,
        )
        return plan if all(assignment.shard < n_shards for assignment in plan) else None

    # Start from the mean shard load, excluding oversized groups and their dedicated shards.
    load = sum(size * n_groups for size, n_groups in histogram)
    remaining_shards = n_shards
    for size, n_groups in histogram:
        if size * remaining_shards <= load:
            break
        load = load - size * n_groups
        remaining_shards = remaining_shards - n_groups
    low = load // remaining_shards * n_shards - 1
    step = n_shards
    while (plan := try_pack(low + step)) is None:
        low, step = low + step, 4 * step
    high = low + step
    while high - low > 1:
        mid = (high + low) // 2
        if (candidate_plan := try_pack(mid)) is None:
            low = mid
        else:
            high, plan = mid, candidate_plan
    return plan


def _expand_shard_plan(spark: SparkSession, plan: list[ShardAssignment]) -> DataFrame:
    """Explode the plan to one row per group, first splitting long rank ranges into chunks and repartitioning them."""
    chunk_size = get_rows_per_task(spark)
    plan_df = create_small_dataframe(
        spark, plan, "size long, first long, n_groups long, shard int"
    )
    plan_df = plan_df.selectExpr(
        "size", "shard", "first", "first + n_groups - 1 AS last"
    )
    chunks = plan_df.selectExpr(
        "*", f"explode(sequence(first, last, {chunk_size})) AS begin"
    ).repartition("size", "begin")
    ranks = chunks.selectExpr(
        "size",
        "shard",
        f"explode(sequence(begin, least(begin + {chunk_size - 1}, last))) AS rank",
    )
    # Force a sort-merge join: Spark estimates the size from the unexploded plan and would otherwise broadcast this.
    return ranks.hint("merge")
