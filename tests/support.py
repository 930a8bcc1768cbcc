"""Test helpers for comparing results with expected rows and DuckDB queries."""

import io
import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession


def data_folder(name: str) -> str:
    """Return the directory of the named sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"set TEST_DATA_DIR to the folder that holds the tables of {name}"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with open_tables(data_dir) as connection:
        return connection.sql(sql).fetchall()


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples, converting arrays and structs to tuples and timestamps to naive UTC."""
    if isinstance(result, DataFrame):
        result = zip(*(column.to_pylist() for column in result.toArrow().columns))
    return [_normalize_value(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        math.inf if math.isnan(x) else x for x in row if isinstance(x, float)
    ]


def _values_equal(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-11)
    return type(found) is type(expected) and found == expected


def assert_rows_equal(
    found: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""
    found, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (found, expected)
    )
    for found_row, expected_row in zip(found, expected):
        assert len(found_row) == len(expected_row) and all(
            map(_values_equal, found_row, expected_row)
        ), f"found {found_row}, expected {expected_row} ({len(found)} and {len(expected)} rows)"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that ``df`` has the same columns and rows as the DuckDB query; return the row count."""
    with open_tables(data_dir) as connection:
        relation = connection.sql(sql)
        columns = relation.columns
        expected = relation.fetchall()
    assert df.columns == columns, f"found columns {df.columns}, expected {columns}"
    assert_rows_equal(df, expected)
    return len(expected)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def write_text(path: Path, lines: Iterable[str]) -> str:
    """Write lines to a text file, creating parent directories, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of a job's part files in path order."""
    part_files = sorted(output_dir.rglob("part-*"))
    return [
        line
        for path in part_files
        for line in path.read_text(encoding="utf-8").split("\n")[:-1]
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
