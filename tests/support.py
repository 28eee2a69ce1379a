"""Test helpers for building small log tables and comparing results."""

import itertools
import math
import re
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracewright.definitions import load_sql_definitions
from tracewright.sources import files
from tracewright.sources.logs import LogSpec

SQL = load_sql_definitions()

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
}


def make_arrow_log(
    log_spec: LogSpec, columns: str | Sequence[str], rows: Iterable[Sequence]
) -> pa.Table:
    """Build an Arrow table with the log's schema. Rows supply only `columns`; all other columns are null."""
    column_names = columns.split() if isinstance(columns, str) else columns
    return pa.Table.from_pylist(
        [dict(zip(column_names, row, strict=True)) for row in rows],
        to_arrow_schema(log_spec.schema),
    )


def make_log(
    spark: SparkSession, log_spec: LogSpec, columns: str, *rows: Sequence
) -> DataFrame:
    """Return the result of `make_arrow_log` as a DataFrame."""
    return spark.createDataFrame(make_arrow_log(log_spec, columns, rows))


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string such as 'key long, name string'."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def write_trace(trace_dir: Path, tables: Mapping[str, pa.Table]) -> str:
    """Write each table to the trace directory as Parquet and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, trace_dir / f"{name}.parquet")
    return str(trace_dir)


def connect_duckdb(trace_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the trace directory."""
    connection = duckdb.connect()
    for path in Path(trace_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: Iterable[tuple], ordered: bool = False
) -> None:
    """Assert that rows match, in any order by default. Compare doubles to nine digits and other values exactly."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    expected = list(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result_df: DataFrame, query_name: str, trace_dir: str | Path, ordered: bool = False
) -> None:
    """Assert that a query's columns, types and rows match its reference SQL, run in DuckDB on the same trace."""
    with connect_duckdb(trace_dir) as connection:
        expected = connection.sql(SQL[query_name])
        spark_types = [_SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
        assert result_df.dtypes == list(zip(expected.columns, spark_types))
        assert_rows_equal(result_df, expected.fetchall(), ordered)


def find_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, set[int]]:
    """Map each node in the edge list to the set of nodes in its connected component."""
    components = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return components


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the physical plan has no cross joins, Python UDFs or single-partition windows."""
    plan = get_physical_plan(df)
    for operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
        "InPandas",
    ):
        assert operator not in plan
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


@contextmanager
def failing_writes(path_part: str, after: int = 0):
    """Allow the first `after` writes to matching tables, then fail later ones just before they commit."""
    original_publish = files.publish_text
    attempts = itertools.count()

    def publish_or_fail(spark: SparkSession, path: str, text: str) -> None:
        if path_part in path and next(attempts) >= after:
            raise InterruptedError("stopped by the test")
        original_publish(spark, path, text)

    with mock.patch.object(files, "publish_text", publish_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]):
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> list:
    rounded_values = (
        float(f"{value:.9g}") if isinstance(value, float) else value for value in row
    )
    return [(0,) if value is None else (1, value) for value in rounded_values]
