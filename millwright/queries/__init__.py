"""Predefined queries: functions that take a SparkSession and a directory of input tables and return a DataFrame.

Queries that write data accept an optional `output` root, which defaults to a new directory under the session's
`spark.checkpoint.dir`. Where a query can be expressed in SQL, the constant next to it holds the equivalent DuckDB
statement, and the tests check that both return the same result.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from millwright.queries import (
    aliases,
    archives,
    concentration,
    ingestion,
    kpis,
    labels,
    lake,
    maintenance,
    models,
    profiles,
    quality,
    runs,
    sheets,
    streams,
    versions,
    warehouse,
)

AREAS = (
    ingestion,
    sheets,
    quality,
    versions,
    warehouse,
    lake,
    runs,
    archives,
    kpis,
    maintenance,
    labels,
    concentration,
    profiles,
    aliases,
    models,
    streams,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in AREAS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_statements() -> dict[str, str]:
    """Return the reference SQL for each query that defines it, keyed by query name."""
    statements = {
        name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
        for name, query in catalog().items()
    }
    return {name: statement for name, statement in statements.items() if statement}
