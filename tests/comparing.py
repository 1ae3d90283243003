"""Helpers for comparing a query's result with its DuckDB reference SQL."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.plans.inputs import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_keys = [
        field.name
        for field in table.schema
        if not (pa.types.is_floating(field.type) or field.type.num_fields)
    ]
    return table.sort_by([(name, "ascending") for name in sort_keys])


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(
        expected.is_null()
    ), f"{name} has nulls in other rows"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name} has lists of other lengths"
        _assert_same_values(name, actual.flatten(), expected.flatten())
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.drop_null(), expected.drop_null(), rtol=1e-9, atol=1e-9, err_msg=name
        )
    elif not actual.equals(expected):
        differences = [
            pair
            for pair in zip(actual.to_pylist(), expected.to_pylist())
            if pair[0] != pair[1]
        ]
        raise AssertionError(
            f"{name} differs in {len(differences)} rows, first as {differences[:3]}"
        )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(result.toArrow(), run_sql(sql, data_dir))
