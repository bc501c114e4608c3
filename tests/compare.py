"""Helpers for comparing Spark results with each other and with their SQL specifications."""

import math
import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillsight.sql_specs import load_spec

SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str | Path):
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{pattern}')"
        )
    return connection


def sql_rows(sql: str, data_dir: str | Path) -> list[tuple]:
    return connect_duckdb(data_dir).execute(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"


def assert_matches_spec(
    df: DataFrame, spec_name: str, data_dir: str | Path
) -> list[tuple]:
    """Assert that the schema, rows and any sort order match the SQL spec, and return the rows."""
    sql = load_spec(spec_name)
    connection = connect_duckdb(data_dir)
    spec_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
    expected_dtypes = [
        (column, SPARK_TYPES.get(dtype, dtype.lower()))
        for column, dtype, *_ in spec_schema
    ]
    assert df.dtypes == expected_dtypes, set(df.dtypes) ^ set(expected_dtypes)

    actual = collect_rows(df)
    expected = connection.execute(sql).fetchall()
    assert_same_rows(actual, expected)

    order_by = re.search(r"^ORDER BY (.*)\n(LIMIT \d+\n)?\Z", sql, re.MULTILINE)
    for column in set(re.findall(r"\w+", order_by[1] if order_by else "")) & set(
        df.columns
    ):
        index = df.columns.index(column)
        assert [row[index] for row in actual] == [
            row[index] for row in expected
        ], "wrong order"
    return actual
