"""Helpers for building Spark SQL expressions with safely quoted identifiers and literals."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def identifier(name: str) -> str:
    """Quote a column name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(identifier, names))


def literal(text: str) -> str:
    """Quote a string literal. Also escape ``${`` to prevent Spark variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def quote_literals(values: Iterable[str]) -> str:
    """Return a comma-separated list of string literals."""
    return ", ".join(map(literal, values))


def array(expressions: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return "array(" + ", ".join(expressions) + ")"


def stack(rows: Iterable[Sequence[str]], *names: str) -> str:
    """Build a ``stack`` generator that expands each input row into ``rows`` of expressions, with columns ``names``."""
    row_exprs = [", ".join(row) for row in rows]
    return f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({quote_identifiers(names)})"


def double_array(values: Iterable[float]) -> str:
    """Build an array literal of doubles at full precision."""
    return array(f"{float(value)!r}D" for value in values)


def double_array_by_key(key: str, arrays: Mapping[int, Iterable[float]]) -> str:
    """Look up an array literal, such as model coefficients, by a row's integer ``key``; null if there is no match."""
    entries = ", ".join(
        f"{map_key:d}L, {double_array(values)}" for map_key, values in arrays.items()
    )
    return f"try_element_at(CAST(map({entries}) AS map<bigint, array<double>>), bigint({key}))"


def dot_product(coefficients: str, terms: Iterable[str]) -> str:
    """Build the dot product of the SQL array ``coefficients`` and the SQL expressions ``terms``."""
    return (
        "("
        + " + ".join(
            f"{coefficients}[{index}] * ({term})" for index, term in enumerate(terms)
        )
        + ")"
    )


def columns(**expressions: str) -> list[Column]:
    """Build aliased columns from SQL expressions, as in ``agg(*columns(n="count(*)"))``."""
    return [expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]
