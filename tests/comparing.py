"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

import math
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tillstream.plans.definitions import load_shared_views

TABLES = (
    "event_records",
    "event_history",
    "shop_users",
    "user_changes",
    "job_batches",
    "fraud_reviews",
    "order_values",
    "channel_costs",
)


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(pattern)).create_view(table)
        return conn.sql(sql).to_arrow_table()


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a query against the tables and shared views and return its sorted rows."""
    return to_sorted_rows(
        run_duckdb_query(data_dir, f"{load_shared_views()} FROM ({sql})")
    )


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps normalized to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        [_to_utc(value) for value in column.to_pylist()] for column in table.columns
    )
    return sorted(zip(*columns, strict=True), key=_sort_key)


def assert_tables_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, comparing floats to nine digits."""
    table = actual.toArrow()
    assert _columns(table) == _columns(
        expected
    ), f"{_columns(table)} != {_columns(expected)}"
    assert_rows_equal(to_sorted_rows(table), to_sorted_rows(expected))


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    for got, wanted in zip(actual, sorted(expected, key=_sort_key), strict=False):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition.

    All columns are collected; otherwise Spark would prune the steps that compute them.
    """
    table = df.withColumn("partition", spark_partition_id()).toArrow()
    return max(Counter(table["partition"].to_pylist()).values()) / table.num_rows


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _to_utc(value):
    if not isinstance(value, datetime):
        return value
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
