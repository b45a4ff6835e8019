"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from rankfolio.sources.schemas import SOURCE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "DOUBLE[]": "array<double>",
}


def _to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids starting Python workers on every action."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_source_tables(
    data_dir: Path,
    schemas: Mapping[str, str] = SOURCE_SCHEMAS,
    **tables: Iterable[Sequence],
) -> str:
    """Append one Parquet file to each given source table under ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(_to_arrow_table(rows, schemas[name]), part_file)
    return str(data_dir)


def make_bar(
    ticker: str, bar_time: str, price: float | None, loaded_at: str = "2030-01-01"
) -> tuple:
    """Build a ``price_bars`` row with every price column set to ``price``."""
    return (
        ticker,
        datetime.fromisoformat(bar_time),
        price,
        price,
        price,
        price,
        1,
        price,
        datetime.fromisoformat(loaded_at),
    )


@contextmanager
def stopping_at(store_dir: Path | str, table: str) -> Iterator[None]:
    """Block the table's next version directory with a file and assert that the enclosed job fails writing to it."""
    table_dir = Path(store_dir, table)
    table_dir.mkdir(parents=True, exist_ok=True)
    blocking_file = table_dir / f"_version={len(list(table_dir.iterdir())) + 1}"
    blocking_file.touch()
    with pytest.raises(Exception, match=f"{table}/{blocking_file.name}"):
        yield
    blocking_file.unlink()


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable, param_name: str = "job"
) -> Iterator[dict[Any, Future]]:
    """Submit ``check`` to a thread pool for each selected test's ``param_name`` value and yield the futures by value.

    Intended as a fixture body. Jobs on small tables mostly use one core, so concurrency makes the suite much faster.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=7) as pool:
        yield {
            case: pool.submit(check, case)
            for case in (test.callspec.params[param_name] for test in tests)
        }
        pool.shutdown(cancel_futures=True)


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query against the source tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection.execute(sql)


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, (float, list))
    ]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of plain tuples."""
    return [tuple(row) for row in df.collect()]


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-12
) -> None:
    """Assert that a DataFrame contains exactly the expected rows, in any order, within floating-point tolerance."""
    actual_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{df.columns}\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query result."""
    cursor = run_sql(sql, data_dir)
    expected_dtypes = [
        (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in cursor.description
    ]
    assert (
        df.dtypes == expected_dtypes
    ), f"\n     got {df.dtypes}\nexpected {expected_dtypes}"
    assert_rows(df, cursor.fetchall())
