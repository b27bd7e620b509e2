"""Compare Spark results with DuckDB and with plain Python rows."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lendlake.jobs import Job, get_reference_sql
from lendlake.sources.schemas import FEEDS, TABLES


def query(export_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run SQL on DuckDB over an export and any extra tables."""
    with duckdb.connect() as connection:
        for name in (*TABLES, *FEEDS):
            connection.read_parquet(f"{export_dir}/{name}.parquet").create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(job: Job, export_dir: str) -> pa.Table:
    return query(export_dir, get_reference_sql(job))


def collect_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that rows match, with float tolerance. Ignore row order unless ``ordered``."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    mismatches = [pair for pair in zip(actual, expected) if not _rows_equal(*pair)]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> list:
    rounded = (round(value, 6) if isinstance(value, float) else value for value in row)
    return [(value is None, value) for value in rounded]


def _rows_equal(left: tuple, right: tuple) -> bool:
    return all(
        math.isclose(a, b) if isinstance(a, float) and isinstance(b, float) else a == b
        for a, b in zip(left, right, strict=True)
    )
