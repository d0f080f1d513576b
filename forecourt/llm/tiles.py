"""Partition the pairwise comparisons within a group into tiles of bounded size, regardless of group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join

TILE_KEYS = ["group", "tile_row", "tile_column"]


def compute_grid_sizes(
    df: DataFrame, left_per_tile: int, right_per_tile: int
) -> DataFrame:
    """Compute the tile grid dimensions for each ``group``. Groups missing either side (``is_left``) are dropped."""
    sizes = df.groupBy("group").agg(
        F.ceil(F.count_if("is_left") / left_per_tile).alias("grid_rows"),
        F.ceil(F.count_if(~F.col("is_left")) / right_per_tile).alias("grid_columns"),
    )
    return sizes.filter((F.col("grid_rows") > 0) & (F.col("grid_columns") > 0))


def replicate_to_tiles(
    df: DataFrame, grid_sizes: DataFrame, hash_col: str
) -> DataFrame:
    """Replicate each left row across one row of its group's grid, and each right row across one column.

    Every left/right pair in a group is then co-located in exactly one tile, identified by :data:`TILE_KEYS`.
    """
    is_left = F.col("is_left")
    num_buckets = F.when(is_left, F.col("grid_rows")).otherwise(F.col("grid_columns"))
    num_replicas = F.when(is_left, F.col("grid_columns")).otherwise(F.col("grid_rows"))
    bucket_id = F.pmod(F.xxhash64(hash_col), num_buckets)
    replica_id = F.col("_other")
    replicated = lookup_join(df, grid_sizes, ["group"], "inner").withColumn(
        "_other", F.explode(F.sequence(F.lit(0), num_replicas - 1))
    )
    return replicated.select(
        *df.columns,
        F.when(is_left, bucket_id).otherwise(replica_id).alias("tile_row"),
        F.when(is_left, replica_id).otherwise(bucket_id).alias("tile_column"),
    )
