"""Shared test helpers."""

from __future__ import annotations

import itertools
import math
import os
from collections.abc import Iterable, Iterator
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsdesk.schemas import INPUT_SCHEMAS

_DUCKDB_LIMITS = {"threads": 2, "memory_limit": "4GB", "temp_directory": ""}

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def data_dir(scale_factor: str) -> str:
    """Return the directory containing the input tables for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow so that no Python worker is needed."""
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def _approx_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-10)
    return left == right


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order, within floating-point tolerance."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_approx_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(input_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the tables in ``input_dir`` and return its Spark-style dtypes and rows."""
    with duckdb.connect(config=_DUCKDB_LIMITS) as conn:
        for name in INPUT_SCHEMAS:
            conn.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        result = conn.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def assert_matches_sql(df: DataFrame, input_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the SQL query result."""
    columns, rows = run_sql(input_dir, sql)
    assert df.dtypes == columns, f"{df.dtypes} is not {columns}"
    assert_rows_equal(df, rows)


class InjectedFailure(Exception):
    """Raised by a test to simulate a crash."""


def inject_failure(
    target: object, name: str, call_number: int, once_done: bool = False
):
    """Return a patch that raises ``InjectedFailure`` on the given call (1-based) to a function."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def failing_wrapper(*args, **kwargs):
        if next(call_counter) != call_number:
            return original(*args, **kwargs)
        if once_done:
            original(*args, **kwargs)
        raise InjectedFailure(name)

    return mock.patch.object(target, name, failing_wrapper)


def collect_shuffle_metrics(
    df: DataFrame, metric: str = "shuffleRecordsWritten"
) -> list[tuple[int, int]]:
    """Execute ``df`` and return each shuffle's metric (rows written by default) and partition count."""

    def walk_plan(node) -> Iterator[tuple[int, int]]:
        if node.nodeName() == "Exchange":
            yield node.metrics().apply(metric).value(), node.numPartitions()
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan().executedPlan()))
