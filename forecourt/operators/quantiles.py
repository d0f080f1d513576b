"""Exact quantiles computed without sorting all of a group's rows in a single task."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_cumulative_counts(
    counts_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the group total (``size``) and cumulative count (``last_place``) to a histogram of ``count`` per value."""
    window = Window.partitionBy(*keys)
    total = F.sum("count")
    return counts_df.withColumns(
        {
            "size": total.over(window),
            "last_place": total.over(window.orderBy(value_col)),
        }
    )


def quantile(value_col: str, probability: Fraction) -> Column:
    """Aggregate the output of :func:`with_cumulative_counts` to the value at rank ``ceil(probability * size)``."""
    reaches_rank = (
        F.col("last_place") * probability.denominator
        >= F.col("size") * probability.numerator
    )
    return F.min(F.when(reaches_rank, F.col(value_col)))


def median_amount(df: DataFrame, key: str, amount_col: str) -> DataFrame:
    """Return the row count (``size``) and exact lower ``median`` of a non-negative monetary amount for each key.

    Amounts are counted in coarse buckets first, then by value within the bucket containing the median. Bucketing by
    the square root of the amount in cents limits both windows' row counts to about the square root of the maximum.
    """
    bucketed_df = df.withColumn("range", F.floor(F.sqrt(F.col(amount_col) * 100)))
    counts_df = bucketed_df.groupBy("range", amount_col, key).count()
    median_rank = F.shiftright(F.col("size") + 1, 1)
    preceding_count = F.col("last_place") - F.col("count")
    median_buckets_df = (
        with_cumulative_counts(
            counts_df.groupBy("range", key).agg(F.sum("count").alias("count")),
            [key],
            "range",
        )
        .filter(median_rank.between(preceding_count + 1, F.col("last_place")))
        .select(key, "range", "size", preceding_count.alias("ahead"))
    )
    cumulative_count = F.col("ahead") + F.sum("count").over(
        Window.partitionBy(key).orderBy(amount_col)
    )
    return (
        counts_df.join(median_buckets_df, ["range", key])
        .withColumn("last_place", cumulative_count)
        .groupBy(key, "size")
        .agg(quantile(amount_col, Fraction(1, 2)).alias("median"))
    )
