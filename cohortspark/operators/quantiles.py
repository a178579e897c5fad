"""Exact quantiles and box-plot statistics.

Spark's ``percentile`` collects a group's distinct values in one task's memory. This module instead derives each
value's position from a running count, which reduces a quantile to an ordinary aggregate.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cohortspark.functions.sql_text import columns, identifier
from cohortspark.operators.joins import join_many_to_one
from cohortspark.operators.ordered import SortedGroups
from cohortspark.scratch import MaterializedResult, materialize, materialize_with_count

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
LOW_FENCE = "(q1 - 1.5D * (q3 - q1))"
HIGH_FENCE = "(q3 + 1.5D * (q3 - q1))"


def is_number(value: str) -> str:
    """Return a SQL predicate that checks that the column ``value`` is neither null nor NaN."""
    return f"{identifier(value)} IS NOT NULL AND NOT isnan({identifier(value)})"


def quantile_aggregate(value: str, count_prefix: str, fraction: float) -> str:
    """Build the SQL aggregate for a quantile from the running count columns named by ``count_prefix``.

    It interpolates linearly at the 0-based position ``(n - 1) * fraction``, and is null if n is 0.
    """
    position = f"(nullif({count_prefix}_overall, 0) - 1) * {float(fraction)}D"
    lower, upper = (
        f"min(IF({count_prefix}_so_far > {round_func}({position}), double({identifier(value)}), NULL))"
        for round_func in ("floor", "ceil")
    )
    weight = f"(max({position}) % 1)"
    return (
        f"IF({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"
    )


def exact_quantiles(
    rows: DataFrame | MaterializedResult,
    groups: Sequence[str],
    value: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with the value count ``n`` and a quantile column for each entry in ``fractions``.

    Null and NaN values are ignored. A ``MaterializedResult`` is not filtered, so it must not contain any.
    """
    values = (
        rows
        if isinstance(rows, MaterializedResult)
        else rows.select(*groups, value).filter(is_number(value))
    )
    running_counts = SortedGroups.of(values, groups, [value]).counted_around(
        fractions.values()
    )
    quantile_aggs = {
        name: quantile_aggregate(value, "n", fraction)
        for name, fraction in fractions.items()
    }
    return running_counts.groupBy(*groups).agg(
        *columns(n="max(n_overall)", **quantile_aggs)
    )


class BoxPlot:
    """Tukey's box-plot statistics of ``value`` per group, with the same input rules as :func:`exact_quantiles`.

    Pass ``quartiles_df`` to reuse each group's precomputed ``n`` and quartiles.
    """

    def __init__(
        self,
        rows: DataFrame | MaterializedResult,
        groups: Sequence[str],
        value: str,
        quartiles_df: DataFrame | None = None,
    ):
        values = (
            rows
            if isinstance(rows, MaterializedResult)
            else materialize_with_count(rows.filter(is_number(value)))
        )
        self._groups = list(groups)
        self._value = identifier(value)
        self._row_columns = values.rows.columns
        quartiles_df = (
            materialize(exact_quantiles(values, groups, value, QUARTILES))
            if quartiles_df is None
            else quartiles_df
        )
        indexed = values.rows.selectExpr("*", "monotonically_increasing_id() AS _row")
        self._boxed_rows = join_many_to_one(
            indexed, quartiles_df, groups, spread_by="_row", null_safe=True
        )

    def summary(self) -> DataFrame:
        """Return each group's count, quartiles and whiskers. Whiskers extend to the farthest value within 1.5 IQR."""
        value = self._value
        whiskers = columns(
            whisker_low=f"least(q1, min(IF({value} >= {LOW_FENCE}, {value}, NULL)))",
            whisker_high=f"greatest(q3, max(IF({value} <= {HIGH_FENCE}, {value}, NULL)))",
        )
        summary_df = self._boxed_rows.groupBy(*self._groups, "n", *QUARTILES).agg(
            *whiskers
        )
        return summary_df.select(
            *self._groups, "n", "whisker_low", *QUARTILES, "whisker_high"
        )

    def outliers(self) -> DataFrame:
        """Return the rows outside the whiskers, with ``side`` set to 'low' or 'high'."""
        flagged = self._boxed_rows.select(
            *self._row_columns, *columns(side=outlier_side(self._value))
        )
        return flagged.filter("side IS NOT NULL")


def outlier_side(value: str) -> str:
    """Return SQL that labels a value 'low' or 'high' if it is strictly outside the fences from columns q1 and q3."""
    return f"CASE WHEN {value} < {LOW_FENCE} THEN 'low' WHEN {value} > {HIGH_FENCE} THEN 'high' END"
