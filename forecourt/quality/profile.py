"""Data profiling: column statistics, heavy-hitter keys and data entry lag."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import year_month
from forecourt.functions.text import cleanse, strip
from forecourt.operators.frames import column, literal_frame, union_all
from forecourt.operators.frequent import find_heavy_hitter_candidates
from forecourt.operators.quantiles import quantile, with_cumulative_counts

COLUMN_METADATA_FIELDS = ("table_name", "column_name", "column_type")


def count_column_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the ``rows`` for each distinct ``value`` (cast to string) of every column, scanning each table once.

    Every column gets a row for the null value, so the columns of an empty table still appear.
    """
    columns = [
        (table, name, dtype)
        for table, df in tables.items()
        for name, dtype in df.dtypes
    ]
    spark = next(iter(tables.values())).sparkSession
    cell_dfs = [
        literal_frame(
            spark, ((i, 0) for i in range(len(columns))), "at int, rows bigint"
        )
    ]
    offset = 0
    for df in tables.values():
        values = F.posexplode(
            F.array(*(column(name).cast("string") for name in df.columns))
        ).alias("at", "value")
        cell_dfs.append(
            df.select(values).withColumns(
                {"at": F.col("at") + offset, "rows": F.lit(1)}
            )
        )
        offset += len(df.columns)
    metadata_cols = (
        F.get(F.lit(list(field_values)), "at").alias(field)
        for field, field_values in zip(COLUMN_METADATA_FIELDS, zip(*columns))
    )
    return (
        union_all(cell_dfs)
        .groupBy("at", "value")
        .agg(F.sum("rows").alias("rows"))
        .select(*metadata_cols, "value", "rows")
    )


def count_rows_where(condition: Column) -> Column:
    """Sum the row counts from :func:`count_column_values` for values that meet the condition."""
    return F.sum(F.when(condition, F.col("rows")).otherwise(0))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact counts per column, plus junk count, padded count and maximum length for string columns."""
    value = F.col("value")
    is_string = F.col("column_type") == "string"
    return (
        count_column_values(tables)
        .groupBy(*COLUMN_METADATA_FIELDS)
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.when(
                is_string,
                count_rows_where(
                    is_string & value.isNotNull() & cleanse(value).isNull()
                ),
            ).alias("junk_count"),
            F.when(
                is_string, count_rows_where(is_string & (strip(value) != value))
            ).alias("padded_count"),
            F.when(is_string, F.max(F.length(value))).alias("max_length"),
        )
        .drop("column_type")
    )


def find_heavy_hitters(
    df: DataFrame, keys: Mapping[str, Column], min_share: float = 0.001
) -> DataFrame:
    """Return the values of each key expression that account for at least ``min_share`` of rows, with their counts.

    A fixed-size frequent-items sketch yields at most ``2 / min_share`` candidates per key, with no false negatives.
    Only the candidates are then counted, so the long tail of rare values is never shuffled.
    """
    key_values = df.select(
        *(key.cast("string").alias(name) for name, key in keys.items())
    )
    candidates = find_heavy_hitter_candidates(key_values, min_share).withColumn(
        "proposed", F.lit(True)
    )
    counts = (
        key_values.unpivot([], list(keys), "key_column", "key_value")
        .join(F.broadcast(candidates), ["key_column", "key_value"], "left")
        .groupBy(
            "key_column",
            F.when(F.col("proposed"), F.col("key_value")).alias("key_value"),
        )
        .agg(F.count("*").alias("estimated_rows"))
    )
    share = F.col("estimated_rows") / F.sum("estimated_rows").over(
        Window.partitionBy("key_column")
    )
    is_heavy_hitter = F.isnotnull("key_value") & (share >= min_share)
    return (
        counts.withColumn("is_heavy", is_heavy_hitter)
        .filter("is_heavy")
        .drop("is_heavy")
    )


def compute_entry_lags(sales: DataFrame, services: DataFrame) -> DataFrame:
    """Summarize the lag in days from business date to entry date, per table and business month.

    Quantiles are exact. They are computed from a histogram of whole days, which stays small as the date range bounds it.
    """
    entry_dates = union_all(
        df.select(F.lit(name), date_col, F.col("CreatedAt").cast("date")).toDF(
            "table_name", "day", "entered"
        )
        for name, df, date_col in (
            ("Sales", sales, "InvoiceDate"),
            ("AfterSales", services, "ServiceDate"),
        )
    )
    lag_histogram = (
        entry_dates.groupBy(
            "table_name",
            year_month("day").alias("period"),
            F.datediff("entered", "day").alias("lag"),
        )
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.col("entered") > F.last_day("day")).alias("late"),
        )
        .filter(F.isnotnull("lag"))
    )
    return (
        with_cumulative_counts(lag_histogram, ["table_name", "period"], "lag")
        .groupBy("table_name", "period")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("lag") < 0, F.col("count")).otherwise(0)).alias(
                "early_rows"
            ),
            F.sum("late").alias("late_rows"),
            quantile("lag", Fraction(50, 100)).alias("median_lag"),
            quantile("lag", Fraction(95, 100)).alias("p95_lag"),
            F.max("lag").alias("max_lag"),
        )
    )
