"""Narrow rows bundled by key before a shuffle, which otherwise spends more on a row than on its values."""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from cohortspark.functions.sql_text import identifier, quote_identifiers
from cohortspark.operators.joins import fits_broadcast


def bundle(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Gather nearby rows with equal ``keys`` into one, whose other columns are arrays of equal length.

    A key can have several bundles. Unlike an aggregate, this neither sorts nor holds more than a batch of rows.
    """
    kinds = dict(rows.dtypes)
    values = [name for name in kinds if name not in keys]
    schema = [f"{identifier(name)} {kinds[name]}" for name in keys]
    schema += [f"{identifier(name)} array<{kinds[name]}>" for name in values]
    return rows.mapInArrow(
        partial(_bundle_batches, list(keys), values), ", ".join(schema)
    )


def join_bundled(
    rows: DataFrame, other: DataFrame, key: str, values: Sequence[str]
) -> DataFrame:
    """An inner join on ``key``, in which rows that differ only in their ``values`` are shuffled as one."""
    if fits_broadcast(other):
        return rows.join(other, key)
    joined = bundle(rows, [name for name in rows.columns if name not in values]).join(
        other, key
    )
    return joined.selectExpr(
        f"* EXCEPT ({quote_identifiers(values)})",
        f"inline(arrays_zip({quote_identifiers(values)}))",
    )


def _bundle_batches(
    keys: list[str], values: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = (
            pa.table(batch)
            .group_by(keys, use_threads=False)
            .aggregate([(name, "list") for name in values])
        )
        ordered = grouped.select([*keys, *(f"{name}_list" for name in values)])
        yield from ordered.rename_columns([*keys, *values]).to_batches()
