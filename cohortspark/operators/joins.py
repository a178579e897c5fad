"""Join and union helpers that are robust to key skew."""

import functools
import math
import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr

from cohortspark.functions.sql_text import identifier, quote_identifiers
from cohortspark.operators.partitions import estimated_bytes, skew_threshold
from cohortspark.scratch import MaterializedResult
from cohortspark.session import get_rows_per_task

MAX_SALTED_KEYS = 10_000
_SAMPLES_PER_TASK = 50


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return functools.reduce(DataFrame.unionByName, frames)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join in which null keys match each other."""
    right_aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    conditions = [
        expr(f"{identifier(key)} <=> {alias}") for key, alias in right_aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_aliases),
        functools.reduce(operator.and_, conditions),
        how,
    )
    return joined.drop(*right_aliases.values())


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if nothing may be broadcast."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold."""
    return estimated_bytes(df) <= broadcast_limit(df.sparkSession)


def join_many_to_one(
    left: DataFrame | MaterializedResult,
    right: DataFrame | MaterializedResult,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``left`` to ``right``, which has one row per key, salting hot keys to avoid skew.

    ``right`` is broadcast if it passes the size check. Otherwise, one pass over ``left`` finds the keys with more
    rows than one task should handle. Their rows are salted by the ``spread_by`` column, and the matching ``right``
    row is replicated for every salt. That pass evaluates ``left``, so it should be cheap or materialized.

    If ``left`` is a ``MaterializedResult``, its row count is known, and a key is salted as soon as it exceeds a
    partition's fair share. If ``right`` is a ``MaterializedResult``, the size check also uses its row count, because
    small compressed files can hold millions of rows. Null keys match each other if ``null_safe`` is set.
    """
    right, n_right_rows = right if isinstance(right, MaterializedResult) else (right, 0)
    spark = right.sparkSession
    left, threshold = (
        (left.rows, skew_threshold(spark, left.n_rows))
        if isinstance(left, MaterializedResult)
        else (left, get_rows_per_task(spark))
    )
    join = join_null_safe if null_safe else DataFrame.join
    if (
        n_right_rows
        and n_right_rows * right._jdf.schema().defaultSize() > broadcast_limit(spark)
    ):
        right = right.hint("merge")
    elif fits_broadcast(right):
        return join(left, broadcast(right), list(keys), how)
    key_hash = f"xxhash64({quote_identifiers(keys)})"
    hashes_by_salt_count = _find_hot_keys(left, key_hash, threshold)
    if not hashes_by_salt_count:
        return join(left, right, list(keys), how)

    when_clauses = " ".join(
        f"WHEN {key_hash} IN ({', '.join(f'{key}L' for key in hashes)}) THEN {n_salts}L"
        for n_salts, hashes in hashes_by_salt_count.items()
    )
    n_salts_expr = f"CASE {when_clauses} ELSE 1L END"
    salted = left.selectExpr(
        "*", f"pmod(xxhash64({identifier(spread_by)}), {n_salts_expr}) AS _salt"
    )
    replicated = right.selectExpr(
        "*", f"explode(sequence(0L, {n_salts_expr} - 1)) AS _salt"
    )
    return join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def hot_key_predicate(df: DataFrame, keys: Sequence[str], threshold: int) -> str | None:
    """Build a SQL predicate matching keys with about ``threshold`` rows or more, or None if there are none."""
    key_hash = f"xxhash64({quote_identifiers(keys)})"
    hashes = [
        f"{key}L"
        for hot_keys in _find_hot_keys(df, key_hash, threshold).values()
        for key in hot_keys
    ]
    return f"{key_hash} IN ({', '.join(hashes)})" if hashes else None


def _find_hot_keys(
    df: DataFrame, key_hash: str, threshold: int
) -> dict[int, list[int]]:
    """Return the hashes of keys estimated to have more than ``threshold`` rows, grouped by salt count.

    Sampling affects only partition balance, never the join result. If there are more than ``MAX_SALTED_KEYS`` hot
    keys, the smaller ones are joined unsalted and left to Spark's adaptive skew handling.
    """
    fraction = min(1.0, _SAMPLES_PER_TASK / threshold)
    sample_counts = (
        df.selectExpr(f"{key_hash} AS key")
        .sample(fraction, seed=1)
        .groupBy("key")
        .count()
    )
    hot_keys = (
        sample_counts.filter(f"count > {threshold * fraction}")
        .orderBy(desc("count"))
        .limit(MAX_SALTED_KEYS)
    )
    hashes_by_salt_count: dict[int, list[int]] = {}
    for key, n_sampled in hot_keys.collect():
        n_salts = 4 * 2 ** math.ceil(math.log2(n_sampled / fraction / threshold))
        hashes_by_salt_count.setdefault(n_salts, []).append(key)
    return hashes_by_salt_count
