"""Shared test helpers."""

import io
import os
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.expected_sql import prepend_dependencies
from forecourt.operators.frames import literal_frame


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder that holds the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def select(input_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query and return its rows. The query may depend on the library's SQL files."""
    return connect_duckdb(input_dir).sql(prepend_dependencies(sql)).fetchall()


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(tuple(row) for row in df.collect())


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    assert collect_row_counts(df) == Counter(expected)


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to the values and return the results in input order."""
    df = literal_frame(
        spark, enumerate(values), f"place int, value {data_type}"
    ).repartition(1)
    return [
        row[1] for row in sorted(df.select("place", function(F.col("value"))).collect())
    ]


def assert_maps(
    spark: SparkSession,
    function: Callable[[Column], Column],
    cases: dict,
    data_type: str = "string",
) -> None:
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, data_type)))
        == cases
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return plan.getvalue().split("== Initial Plan ==")[0]


def get_shuffle_keys(df: DataFrame) -> list[str]:
    """Return the partition keys of each hash shuffle in the executed plan. A reused exchange is listed once."""
    shuffle_keys = re.findall(
        r"- Exchange hashpartitioning\((.*), \d+\), ", get_executed_plan(df)
    )
    return [re.sub(r"#\d+L?", "", keys) for keys in shuffle_keys]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def compute_reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def describe_differences(actual: pa.Table, expected: pa.Table) -> str:
    """Describe schema or row differences between two tables, ignoring row order. Return "" if they match."""
    actual_columns = list(zip(actual.schema.names, actual.schema.types))
    expected_columns = list(zip(expected.schema.names, expected.schema.types))
    if actual_columns != expected_columns:
        return f"columns {actual_columns} instead of {expected_columns}"
    actual_rows = _normalize_rows(actual)
    expected_rows = _normalize_rows(expected)
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    if extra or missing:
        return f"{extra.total()} extra rows, {list(extra)[:3]}; {missing.total()} missing rows, {list(missing)[:3]}"
    return ""


def _normalize_rows(table: pa.Table) -> Counter:
    rows = zip(*(values.to_pylist() for values in table.columns))
    return Counter(
        tuple(f"{value:.11g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )
