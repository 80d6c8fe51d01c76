"""Shared helpers for test setup and result comparison."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from sendledger.schema import STORED_TABLES
from sendledger.sources.store import Store
from sendledger.sources.table import Table


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def fail_on_write(table_name: str) -> Iterator[None]:
    """Inject an OSError on writes to the given table and assert that the block raises it."""
    original_write = Table._write

    def failing_write(table, *args):
        if table.folder.endswith(f"/{table_name}"):
            raise OSError("storage is down")
        return original_write(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="storage is down"
    ):
        patch.setattr(Table, "_write", failing_write)
        yield


def content(store: Store) -> list[list[tuple]]:
    """Collect all four tables, excluding IDs and run metadata that may differ between reruns."""
    ignored_columns = {"processing_time", "runs_touched", "outcome", "run_id"}
    return [
        collect_sorted_rows(
            store.stored(spec).read().drop(spec.id_column, *ignored_columns)
        )
        for spec in STORED_TABLES
    ]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in the data directory registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert _plain_types(actual) == _plain_types(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _plain_types(table: pa.Table) -> list[pa.DataType]:
    return [
        pa.list_(t.value_type) if pa.types.is_list(t) else t for t in table.schema.types
    ]


def _same_value(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
