"""Helpers for comparing Spark results with each other and with DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roamtrace import schemas
from roamtrace.queries.sql import duckdb_sql


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(schemas.TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def query_duckdb(relation_name: str, data_dir: str) -> pa.Table:
    """Evaluate the named relation in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in schemas.TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                file_glob = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_glob)).create_view(table_name)
        return connection.sql(duckdb_sql(relation_name)).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, comparing floats last so rounding errors do not reorder them."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_values = (table[name].to_pylist() for name in columns or table.column_names)

    def sort_key(row: tuple) -> list:
        floats_last = sorted(zip(is_float, row, strict=True), key=lambda pair: pair[0])
        return [(value is not None, value) for _, value in floats_last]

    is_float = [
        pa.types.is_floating(table[name].type) for name in columns or table.column_names
    ]
    return sorted(zip(*column_values, strict=True), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=False
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted
