"""Bitmap prefilter that reduces shuffle size when a join involves only some of a large table's keys.

Keys are hashed into a bitmap of at most 8 MB, which is broadcast regardless of the number of keys. Collisions
cause false positives, which cost time but never change the result because an exact join follows.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import LongType

from cohortspark.functions.sql_text import columns, identifier
from cohortspark.operators.joins import fits_broadcast

# Use a prime size so that evenly spaced ids do not collide on a few bits.
SIEVE_BITS = 2**26 - 5


class Sieved(NamedTuple):
    """A table split by the prefilter. Rows with the same key are always in the same split."""

    candidates: DataFrame
    """All rows with a matching key, plus any false positives."""

    others: DataFrame
    """Rows guaranteed not to have a matching key."""


def split_by_candidate_keys(rows: DataFrame, wanted: DataFrame, key: str) -> Sieved:
    """Split ``rows`` by whether their ``key`` may occur in ``wanted``, without shuffling ``rows``.

    Each split reads both inputs, so they should be cheap to compute or materialized. Small tables are not worth
    splitting and are returned entirely as candidates.
    """
    key_type = rows.schema[key].dataType
    if key_type != wanted.schema[key].dataType or fits_broadcast(rows):
        return Sieved(rows, rows.limit(0))
    key_hash = (
        identifier(key) if key_type == LongType() else f"xxhash64({identifier(key)})"
    )
    bit_idx = f"pmod({key_hash}, {SIEVE_BITS})"
    bitmap_pages = (
        wanted.filter(f"{identifier(key)} IS NOT NULL")
        .groupBy(
            *columns(_page=f"{bit_idx} div 4096", word=f"int({bit_idx} div 64 % 64)")
        )
        .agg(*columns(bits=f"bit_or(shiftleft(1L, int({bit_idx} % 64)))"))
        .groupBy("_page")
        .agg(*columns(words="map_from_entries(collect_list(struct(word, bits)))"))
        .selectExpr(
            "_page",
            "transform(sequence(0, 63), _n -> coalesce(try_element_at(words, _n), 0L)) AS _words",
        )
    )
    rows_with_bitmap = rows.withColumn("_page", expr(f"{bit_idx} div 4096")).join(
        broadcast(bitmap_pages), "_page", "left"
    )
    is_candidate = expr(
        f"coalesce(bit_get(_words[int({bit_idx} div 64 % 64)], int({bit_idx} % 64)), 0) = 1"
    )
    return Sieved(
        *(
            rows_with_bitmap.filter(predicate).drop("_page", "_words")
            for predicate in (is_candidate, ~is_candidate)
        )
    )


def prefiltered_anti_join(
    rows: DataFrame, exclusions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join ``rows`` with ``exclusions``, shuffling only the rows that may match.

    Candidates are selected by :func:`split_by_candidate_keys` on the first join key.
    """
    if fits_broadcast(exclusions):
        return rows.join(exclusions, list(keys), "left_anti")
    candidates, non_candidates = split_by_candidate_keys(rows, exclusions, keys[0])
    return candidates.join(exclusions, list(keys), "left_anti").unionByName(
        non_candidates
    )
