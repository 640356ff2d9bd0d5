"""Comparing a job's rows with those of its SQL definition."""

import os
from collections import Counter
from datetime import datetime
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from doseledger.definitions import build_definition_sql
from doseledger.sources.schemas import TABLE_SCHEMAS


def query_tables(folder: str | os.PathLike, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables of a folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def get_reference_rows(folder: str | os.PathLike, name: str) -> list[dict]:
    return query_tables(folder, build_definition_sql(name)).to_pylist()


def assert_matches_reference(
    result: DataFrame, folder: str | os.PathLike, name: str
) -> None:
    assert_matches_sql(result, folder, build_definition_sql(name))


def assert_matches_sql(result: DataFrame, folder: str | os.PathLike, sql: str) -> None:
    """The same columns, types and rows, repeats included, in any row order."""
    actual = result.toArrow()
    expected = query_tables(folder, sql)
    assert _column_types(actual) == _column_types(expected)
    actual_rows = _split_exact_and_float_values(actual)
    expected_rows = _split_exact_and_float_values(expected)
    surplus = Counter(exact for exact, _ in actual_rows)
    surplus.subtract(exact for exact, _ in expected_rows)
    differences = sorted((row, count) for row, count in surplus.items() if count)
    assert (
        not differences
    ), f"{len(differences)} rows differ (+ surplus, - missing): {differences[:6]}"
    for (exact, numbers), (_, expected_numbers) in zip(actual_rows, expected_rows):
        assert all(
            isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            for a, b in zip(numbers, expected_numbers)
        ), exact


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    """The engines differ in time zones, and in how they name the elements of a list."""
    if pa.types.is_list(data_type):
        return from_arrow_type(data_type).simpleString()
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _split_exact_and_float_values(table: pa.Table) -> list[tuple[str, list[float]]]:
    """Sorted rows as the text of their exact values, and their floating-point values."""
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        (" | ".join(map(_exact_text, row)), [v for v in row if isinstance(v, float)])
        for row in rows
    )


def _exact_text(value: object) -> str:
    if isinstance(value, float):
        return "~"
    return repr(value.timestamp() if isinstance(value, datetime) else value)
