"""Deduplicate rows by key using an ordering column.

These use aggregations instead of ranking windows, so each task partially aggregates its rows before the
shuffle and hot keys cause no skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortspark.functions.sql_text import columns, identifier, quote_identifiers


def first_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the lowest ``order`` for each key. Nulls are not filled from other rows."""
    return _pick_row_per_key(rows, keys, order, "min_by")


def last_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the highest ``order`` for each key. Nulls are not filled from other rows."""
    return _pick_row_per_key(rows, keys, order, "max_by")


def last_value(column: str, order: str) -> str:
    """Build a SQL aggregate for the non-null value of ``column`` with the highest ``order``."""
    quoted_col = identifier(column)
    return f"max_by({quoted_col}, IF({quoted_col} IS NULL, NULL, {identifier(order)}))"


def _pick_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, agg_func: str
) -> DataFrame:
    """Aggregate each non-key column with ``agg_func``.

    ``order`` must be unique within a key so that all values come from the same row.
    """
    agg_exprs = {
        name: f"{agg_func}({quote_identifiers([name, order])})"
        for name in rows.columns
        if name not in keys
    }
    return rows.groupBy(*keys).agg(*columns(**agg_exprs))
