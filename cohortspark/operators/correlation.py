"""Pairwise rank correlation within groups of any size.

Only pairwise-complete observations are used, so a variable's ranks depend on the variable it is paired with (its
partner). Each variable is still sorted only once. The sorted values are split into blocks, a task ranks each block
for every partner, and the block counts convert local ranks to global ranks. Pairs are generated last, per unit,
and aggregated immediately.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortspark.functions.sql_text import columns, quote_identifiers
from cohortspark.operators.ordered import SortedGroups
from cohortspark.operators.quantiles import is_number
from cohortspark.scratch import materialize
from cohortspark.session import get_rows_per_task

_BLOCK_ROWS = 2**16


def spearman(
    df: DataFrame,
    group_cols: Sequence[str],
    unit_col: str,
    variable_col: str,
    value_col: str,
) -> DataFrame:
    """Compute Spearman's ``rho`` for each group and variable pair ``a`` < ``b``, over the ``n`` units that have both.

    Each unit must belong to one group and have values for a small number of variables, identified by integers.
    ``rho`` is null if either variable is constant.
    """
    values = (
        df.filter(is_number(value_col))
        .select(*group_cols, unit_col, variable_col, value_col)
        .toDF(*group_cols, "unit", "own", "value")
    )
    values = values.selectExpr(
        "*", "sort_array(collect_list(own) OVER (PARTITION BY unit)) AS partners"
    )
    pairs = (
        _ranks_by_partner(values, [*group_cols, "own"])
        .repartition("unit")
        .groupBy(*group_cols, "unit")
        .agg(*columns(panel="sort_array(collect_list(struct(own, ranks)))"))
        .selectExpr("*", "posexplode(panel) AS (i, first)")
        .selectExpr("*", "posexplode(panel) AS (j, second)")
        .filter("i < j")
        .select(
            *group_cols,
            *columns(
                a="first.own", b="second.own", x="first.ranks[j]", y="second.ranks[i]"
            ),
        )
    )
    rho = "try_divide(sum(x * y), sqrt(sum(x * x) * sum(y * y)))"
    return pairs.groupBy(*group_cols, "a", "b").agg(
        *columns(n="count(*)", rho=f"IF(abs({rho}) > 1, sign({rho}), {rho})")
    )


def _ranks_by_partner(values: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Compute each value's centred ``ranks``, one per partner variable.

    Tied values share a block. Ties that exceed the block size get their own block, which is salted into chunks.
    """
    block_rows = min(_BLOCK_ROWS, get_rows_per_task(values.sparkSession))
    running_counts = (
        SortedGroups.of(values, series_keys, ["value"]).running("sum", n="1").frame()
    )
    block_expr = (
        f"2 * ((n_so_far - n_tied) div {block_rows}) + int(n_tied > {block_rows})"
    )
    with_blocks = materialize(
        running_counts.select(
            *values.columns,
            *columns(block=block_expr, pieces=f"ceil(n_tied / {block_rows})"),
        )
    )

    window = f"PARTITION BY {quote_identifiers(series_keys)}, partner"
    centre_expr = f"sum(count) OVER ({window} ORDER BY block) - (count + sum(count) OVER ({window})) / 2 AS centre"
    grouped = with_blocks.selectExpr("*", "explode(partners) AS partner").groupBy(
        *series_keys, "block", "pieces", "partner"
    )
    key_expr = f"struct({quote_identifiers(series_keys)}, block) AS key"
    centres = grouped.count().selectExpr(key_expr, "pieces", "partner", centre_expr)
    centres = centres.selectExpr("*", "explode(sequence(0, pieces - 1)) AS piece")
    salted = with_blocks.selectExpr(
        "*", key_expr, "pmod(xxhash64(unit), pieces) AS piece"
    )

    def add_ranks(chunk: pa.Table, chunk_centres: pa.Table) -> pa.Table:
        return chunk.select([*series_keys, "unit"]).append_column(
            "ranks", _rank_chunk(chunk, chunk_centres)
        )

    schema = (
        with_blocks.select(*series_keys, "unit")
        .selectExpr("*", "array(double(NULL)) AS ranks")
        .schema.toNullable()
    )
    return (
        salted.groupBy("key", "piece")
        .cogroup(centres.groupBy("key", "piece"))
        .applyInArrow(add_ranks, schema)
    )


def _rank_chunk(chunk: pa.Table, centres: pa.Table) -> pa.Array:
    partner_lists = chunk["partners"].combine_chunks()
    dense_ranks = np.unique(chunk["value"].to_numpy(), return_inverse=True)[1][
        partner_lists.value_parent_indices()
    ]
    partners = partner_lists.flatten().to_numpy()
    ranks = np.zeros(len(dense_ranks))
    for partner, centre in zip(
        centres["partner"].to_pylist(), centres["centre"].to_pylist(), strict=True
    ):
        indices = np.flatnonzero(partners == partner)
        tie_counts = np.bincount(dense_ranks[indices])
        ranks[indices] = (
            centre
            + (np.cumsum(tie_counts) - (tie_counts + len(indices)) / 2)[
                dense_ranks[indices]
            ]
        )
    return pa.ListArray.from_arrays(partner_lists.offsets, ranks)
