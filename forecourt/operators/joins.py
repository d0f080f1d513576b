"""Joins that handle data skew, where one key, such as a fleet customer or a placeholder VIN, holds much of the data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.frames import all_of, filter_not_null, union_all
from forecourt.session import materialize

ROWS_PER_SLICE = 500_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table that has few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of a join come directly from a shuffle.
    In a plain equi-join, a lookup table that was just grouped by the join key would skip that shuffle, leaving one
    task to process the entire hot key. The null-safe comparison shuffles both sides, so skew handling always applies.
    """
    lookup_keys = {key: f"_lookup_{key}" for key in keys}
    join_condition = all_of(
        F.equal_null(key, lookup_key) for key, lookup_key in lookup_keys.items()
    )
    return df.join(lookup_df.withColumnsRenamed(lookup_keys), join_condition, how).drop(
        *lookup_keys.values()
    )


def fan_out_join(
    left_df: DataFrame,
    *right_dfs: DataFrame,
    key: str,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Run salted many-to-many left joins on DataFrames of distinct rows. Null keys never match.

    AQE detects skew only from a join's input, which may be small for a key whose output is huge. Rows are therefore
    counted per key first, and keys are salted by output size: the largest side is split into salt buckets and the
    others are replicated to every bucket. All inputs are read twice, so they should be materialized tables.
    """
    dfs = [left_df, *(filter_not_null(right_df, key) for right_df in right_dfs)]
    skewed_keys_df = materialize(_find_skewed_keys(dfs, key, rows_per_slice))
    joined_df, *salted_right_dfs = (
        _add_salt(df, side_index, skewed_keys_df, key)
        for side_index, df in enumerate(dfs)
    )
    for side_index, salted_df in enumerate(salted_right_dfs, start=1):
        joined_df = joined_df.join(
            salted_df.drop("_cut").withColumn("_found", F.lit(True)),
            [key, "_salt"],
            "left",
        )
        # A salt bucket on the split side may be empty, which must not produce a null-padded row.
        joined_df = joined_df.filter(
            F.isnotnull("_found") | ~F.equal_null("_cut", F.lit(side_index))
        ).drop("_found")
    return joined_df.drop("_salt", "_cut")


def _find_skewed_keys(
    dfs: Sequence[DataFrame], key: str, rows_per_slice: int
) -> DataFrame:
    """Return the keys that need salting, with the number of salt buckets and the index of the side to split."""
    keys_df = union_all(
        df.select(key, F.lit(i).alias("side")) for i, df in enumerate(dfs)
    )
    row_counts = [
        F.greatest(F.count_if(F.col("side") == i), F.lit(1)).cast("double")
        for i in range(len(dfs))
    ]
    num_buckets = F.ceil(
        F.least(math.prod(row_counts) / rows_per_slice, F.greatest(*row_counts))
    )
    largest_side = F.array_position(F.array(*row_counts), F.greatest(*row_counts)) - 1
    return (
        keys_df.groupBy(key)
        .agg(num_buckets.alias("_slices"), largest_side.alias("_cut"))
        .filter(F.col("_slices") > 1)
    )


def _add_salt(
    df: DataFrame, side_index: int, skewed_keys_df: DataFrame, key: str
) -> DataFrame:
    num_buckets = F.coalesce("_slices", F.lit(1))
    hashed_salt = F.array(F.pmod(F.xxhash64(*df.columns), num_buckets))
    salts = F.when(F.col("_cut") == side_index, hashed_salt).otherwise(
        F.sequence(F.lit(0), num_buckets - 1)
    )
    return (
        lookup_join(df, skewed_keys_df, [key])
        .withColumn("_salt", F.explode(salts))
        .drop("_slices")
    )
