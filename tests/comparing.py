"""Helpers for comparing results as multisets of rows."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from grainhouse.sources.schemas import SCHEMAS

# Hashed surrogate keys. The reference SQL uses ranks instead, so values only need to map one-to-one.
SURROGATE_KEYS = frozenset(
    {
        "item_key",
        "warehouse_key",
        "cost_component_key",
        "labour_hours_key",
        "work_order_key",
        "labour_variance_key",
    }
)


def run_sql(data_dir: str, sql: str, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    """Run a DuckDB query over the given Parquet tables in ``data_dir`` (all extracts by default)."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql).arrow())


def _sort_key(values) -> list:
    return [
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in values
    ]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def collect_values(df: DataFrame, column: str) -> list:
    """Collect one column's values in sorted order, nulls first."""
    return [value for (value,) in collect_rows(df, column)]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles use a tolerance for summation order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    fields_doubles_last = sorted(
        actual.schema, key=lambda field: field.type == pa.float64()
    )
    value_columns = [
        field.name for field in fields_doubles_last if field.name not in SURROGATE_KEYS
    ]
    actual_rows, expected_rows = (
        sorted(
            table.to_pylist(),
            key=lambda row: _sort_key(row[name] for name in value_columns),
        )
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        mismatched_columns = [
            name
            for name in value_columns
            if not _is_close(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ between {actual_row} and {expected_row}"

    for key in SURROGATE_KEYS.intersection(actual.column_names):
        pairs = {
            (actual_row[key], expected_row[key])
            for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True)
        }
        assert (
            len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
        ), f"{key} isn't one-to-one"
        assert all(
            a == b or min(a, b) >= 0 for a, b in pairs
        ), f"{key} differs in what is unknown"


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-9)
    return actual == expected
