"""Data quality checks for spelling variants, which the reports merge, and typos, which they don't."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import deletions
from forecourt.operators.frames import filter_not_null, union_all
from forecourt.operators.joins import lookup_join
from forecourt.operators.spellings import aggregate_across_spellings


def group_spelling_variants(dfs_by_column: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct spelling in the given columns with its canonical spelling and variant group size."""
    values_df = union_all(
        filter_not_null(df, name).select(
            F.lit(name).alias("column_name"), F.col(name).alias("spelling")
        )
        for name, df in dfs_by_column.items()
    )
    counts_df = values_df.groupBy("column_name", "spelling").agg(
        F.count("*").alias("row_count")
    )
    agg_exprs = {
        "shown_as": F.min("spelling"),
        "spellings": F.count("*"),
        "group_rows": F.sum("row_count"),
    }
    return aggregate_across_spellings(counts_df, "spelling", "column_name", **agg_exprs)


def find_model_typos(
    sales: DataFrame, services: DataFrame, max_distance: int = 2, min_ratio: int = 20
) -> DataFrame:
    """Suggest the closest name with the same digits and at least ``min_ratio`` times the rows for each rare model.

    Two names within ``max_distance`` edits become equal once at most that many characters are deleted from each.
    Joining on these deletion variants finds every candidate without a cross join.
    """
    model_counts = (
        filter_not_null(
            union_all(
                df.select(F.lower("Model").alias("model")) for df in (sales, services)
            ),
            "model",
        )
        .groupBy("model")
        .agg(F.count("*").alias("row_count"))
        .withColumn("digits", F.regexp_replace("model", "[^0-9]", ""))
    )
    common_models = model_counts.filter(F.col("row_count") >= min_ratio)
    max_counts = common_models.groupBy("digits").agg(
        F.max("row_count").alias("most_rows")
    )
    required_count = F.col("row_count") * min_ratio
    rare_models = lookup_join(model_counts, max_counts, ["digits"], "inner").filter(
        F.col("most_rows") >= required_count
    )
    candidates = _hash_deletion_variants(
        common_models, max_distance
    ).withColumnsRenamed({"model": "suggestion", "row_count": "suggestion_rows"})
    sort_key = F.struct("distance", -F.col("suggestion_rows"), "suggestion")
    best_match = F.min_by(
        F.struct("suggestion", "distance", "suggestion_rows"), sort_key
    )
    return (
        _hash_deletion_variants(rare_models, max_distance)
        .join(candidates, ["digits", "form"])
        .filter(F.col("suggestion_rows") >= required_count)
        .withColumn("distance", F.levenshtein("model", "suggestion", max_distance))
        .filter(F.col("distance") > 0)
        .groupBy("model", "row_count")
        .agg(best_match.alias("nearest"))
        .select("model", "row_count", "nearest.*")
    )


def _hash_deletion_variants(df: DataFrame, max_deletions: int) -> DataFrame:
    """Hash every variant of each model name with up to ``max_deletions`` characters deleted.

    Each name explodes into hundreds of variants, so the input is first repartitioned across all cores.
    """
    variants = df.repartition(
        df.sparkSession.sparkContext.defaultParallelism
    ).withColumn("form", F.col("model"))
    for _ in range(max_deletions):
        variants = variants.withColumn("form", F.explode(deletions(F.col("form"))))
    return variants.withColumn("form", F.xxhash64("form"))
