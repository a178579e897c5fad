"""Entry points that run each job and analysis with default settings on a folder of Parquet tables.

Each query takes a Spark session and a read-only folder containing ``<table>.parquet`` for the stored tables and
deliveries it needs. Jobs publish to a scratch store and return the data they wrote. Queries that can be
expressed in plain SQL have a DuckDB reference implementation alongside them. The reference SQL favours
simplicity over scalability, and the tests check that both produce the same result.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return this package's public functions with the signature ``(spark, folder)``, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "folder"]
    }
