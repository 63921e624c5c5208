"""Helpers for comparing Spark results with DuckDB results."""

import contextlib
import io
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from chattide import schemas
from tests.made_up import BASE_TIME


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(statement).to_arrow_table()


def _normalize_type_name(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    return str(data_type).removeprefix("large_")


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _normalize_type_name(field.type)) for field in table.schema]


def count_normalized_rows(table: pa.Table) -> Counter:
    """Count each distinct row, with timestamps as microseconds and floats rounded to 9 decimals."""
    columns = []
    for column in table.columns:
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.int64())
        values = column.to_pylist()
        if pa.types.is_floating(column.type):
            values = [value and round(value, 9) for value in values]
        if pa.types.is_list(column.type):
            values = [tuple(value) for value in values]
        columns.append(values)
    return Counter(zip(*columns))


def assert_same_table(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    result, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (result, expected)
    )
    assert _get_column_types(result) == _get_column_types(expected)
    actual_rows = count_normalized_rows(result)
    expected_rows = count_normalized_rows(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {extra[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement and return its rows as tuples."""
    return [tuple(row.values()) for row in run_sql(data_dir, statement).to_pylist()]


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (default: all) as sorted tuples, with times in seconds since `BASE_TIME`."""
    table = df.select(*(columns or df.columns)).toArrow()
    rows = [tuple(map(_normalize_value, row.values())) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _normalize_value(value: object) -> object:
    return (value - BASE_TIME).total_seconds() if isinstance(value, datetime) else value


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("simple")
    return output.getvalue()
