"""Helpers for comparing a DataFrame with expected rows or the result of a DuckDB query."""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp with time zone": "timestamp",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return round(value, 7)
    return value.timestamp() if isinstance(value, datetime) else value


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of normalized tuples."""
    return Counter(
        tuple(map(_normalize_value, row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"{unexpected.total()} unexpected rows, such as {sorted(unexpected, key=repr)[:3]}; "
        f"{missing.total()} missing rows, such as {sorted(missing, key=repr)[:3]}"
    )


def assert_matches_sql(
    actual_df: DataFrame, query: str, data_dir: str, may_be_empty: bool = False
) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query over the same tables."""
    with connect(data_dir) as connection:
        relation = connection.sql(query)
        duckdb_types = [
            str(dtype).lower().replace(", ", ",") for dtype in relation.types
        ]
        assert actual_df.columns == relation.columns
        assert [dtype for _, dtype in actual_df.dtypes] == [
            _SPARK_TYPES.get(dtype, dtype) for dtype in duckdb_types
        ]
        expected = relation.fetchall()
    assert expected or may_be_empty, "two empty results prove nothing"
    assert_rows(actual_df, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
