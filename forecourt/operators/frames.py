"""Common DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [expr.alias(name) for name, expr in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left & right, conditions)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows that are non-null in all ``columns``. Unlike ``dropna``, this filter is pushed down to Parquet."""
    return df.where(all_of(F.isnotnull(name) for name in columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def latest(df: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Return the ``by`` values of the last row per key when ordered by those columns, with nulls first.

    This uses an aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*by)).alias("latest"))
        .select(*keys, "latest.*")
    )


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the same columns, without evaluating ``df``."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in df.schema
    )
    return df.sparkSession.range(0).select(*null_columns)


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few configuration rows. Arrow keeps it a local relation that needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)
