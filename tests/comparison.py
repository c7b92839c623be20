"""Helpers for comparing Spark results with DuckDB results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from flowcast import statements
from flowcast.sources.tables import ALL_TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = Path(table.path(data_dir))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def plain(value):
    """Normalise timezone-aware timestamps to naive UTC, recursing into lists."""
    if isinstance(value, list):
        return [plain(item) for item in value]
    return (
        value.replace(tzinfo=None) - value.utcoffset()
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def records(data: DataFrame | pa.Table) -> list[dict]:
    """Collect all rows as dictionaries."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return [
        {name: plain(value) for name, value in row.items()} for row in table.to_pylist()
    ]


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    rows = [tuple(row.values()) for row in records(data)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate_expression(
    spark: SparkSession, expression: Column, values: list, data_type: str = "string"
) -> list:
    """Evaluate an expression over the column ``value`` for each input value, preserving order."""
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    results = {
        row["place"]: row["result"]
        for row in records(df.select("place", expression.alias("result")))
    }
    return [results[index] for index in range(len(values))]


def list_data_files(directory: str) -> set[Path]:
    """Return the non-empty Parquet files under a directory."""
    return {
        path
        for path in Path(directory).rglob("part-*.parquet")
        if pq.read_metadata(path).num_rows
    }


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the rows match in any order, tolerating floating-point error from summation order."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, job: str, data_dir: str) -> None:
    """Assert that a job's result has the same columns and rows as its reference SQL query."""
    expected = run_sql(statements.get_job_sql(job), data_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
