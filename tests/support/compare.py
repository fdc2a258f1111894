"""Helpers for comparing results with expected rows and reference SQL."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from dueboard.plans.statements import expand_includes, load_statement
from dueboard.sources.tables import SCHEMAS


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as sorted tuples, optionally selecting only ``columns``."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def query_sorted_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run DuckDB SQL on ``data_dir``, expanding includes, and sort like ``collect_sorted_rows``."""
    return _to_sorted_tuples(_run_sql(data_dir, sql))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert rows match in any order, allowing for float rounding due to summation order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = (
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_row)


def assert_matches_reference_sql(
    df: DataFrame, data_dir: str, statement_name: str
) -> None:
    actual = df.toArrow()
    expected = _run_sql(data_dir, load_statement(statement_name))
    assert len(expected), "The input does not exercise the query"
    assert actual.column_names == expected.column_names
    assert_same_rows(
        _to_sorted_tuples(_timestamps_to_numbers(actual)),
        _to_sorted_tuples(_timestamps_to_numbers(expected)),
    )


def _run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(expand_includes(sql)))


def _timestamps_to_numbers(table: pa.Table) -> pa.Table:
    """Cast timestamps to int64, since a window can end in year 10000, beyond ``datetime.max``."""
    fields = (
        f.with_type(pa.int64()) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    )
    return table.cast(pa.schema(fields))


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if value is None:
            return (1,)
        return (0, round(value, 6) if isinstance(value, float) else value)

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))
