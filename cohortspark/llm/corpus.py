"""Shared Spark utilities for corpus operators: word splitting, document keys and passthrough columns."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from cohortspark.functions.sql_text import columns, identifier
from cohortspark.session import temporary_settings

WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"
"""SQL regex literal matching a word: a run of characters other than ASCII whitespace."""

DOCUMENT_KEY = ["_id", "_variant"]
NULL_ID = f"{2**63 - 1}L"
"""SQL literal for the sentinel ``_id`` of documents with a null ``doc_id``."""


def split_words(text: str) -> str:
    """Return SQL that splits ``text`` into an array of words. Null text yields an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), {WORD_PATTERN}, 0)"


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add the ``DOCUMENT_KEY`` columns, which identify and order documents even when ids are null or duplicated.

    Null ids sort last. Different texts with the same id are ordered by hash. Rows with the same id and text are
    treated as the same document.
    """
    key_cols = columns(
        _id=f"coalesce(bigint(doc_id), {NULL_ID})",
        _variant="xxhash64(coalesce(text, ''))",
    )
    return docs.select("*", *key_cols)


def releasing_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each job's shuffle files are deleted when it ends, so disk usage does not build up."""
    return temporary_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def broadcast_fields[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a bounded-size dataclass's fields, not its class, and return a function that rebuilds it in tasks."""
    cls, fields = type(value), spark.sparkContext.broadcast(vars(value))
    return lambda: cls(**fields.value)


class PassthroughColumns:
    """Gives every input column except ``used_cols`` a temporary alias to avoid name collisions."""

    def __init__(self, rows: DataFrame, *used_cols: str):
        self._names = rows.columns
        if missing := [name for name in used_cols if name not in self._names]:
            raise ValueError(f"The input lacks the columns {', '.join(missing)}.")
        used_indices = {self._names.index(name) for name in used_cols}
        self._aliases = [
            name if i in used_indices else f"_carried_{i}"
            for i, name in enumerate(self._names)
        ]
        self.others = [alias for alias in self._aliases if alias not in used_cols]
        self.rows = rows.toDF(*self._aliases)

    def restore(self, rows: DataFrame, /, **exprs: str) -> DataFrame:
        """Restore the original column names. Each SQL expression replaces the same-named column or is appended."""
        selected = [
            f"{exprs.get(name, identifier(alias))} AS {identifier(name)}"
            for name, alias in zip(self._names, self._aliases, strict=True)
            if name in exprs or name.lower() not in exprs
        ]
        appended = [
            f"{sql} AS {name}" for name, sql in exprs.items() if name not in self._names
        ]
        return rows.selectExpr(*selected, *appended)
