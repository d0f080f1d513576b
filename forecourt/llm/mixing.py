"""Mix sources to target weights using deterministic hash-based sampling.

Each source is repeated for as many full epochs as its target allows. The remainder is filled with documents whose
sampling hash (``draw``) is below a threshold. A histogram of sizes by source and leading hash bits identifies the
bucket containing the threshold, and only that bucket is refined with further bits. Documents are never sorted.

A document's hash does not depend on the budget, so a smaller mix is a subset of every larger one.
Targets are computed in a single task, from one row per source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.corpus import WORD_PATTERN, Materializer, doc_id, scratch_tables
from forecourt.operators.frames import union_all
from forecourt.operators.joins import lookup_join
from forecourt.session import materialize

_SAMPLE_HASH_BITS = 60
_BITS_PER_LEVEL = 12


def compute_document_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Materialize each document's ``doc_id``, ``source``, hash (``draw``) and ``size`` in words (0 for null text)."""
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast(
        "bigint"
    )
    return materialize(
        docs.select(doc_id(), "source", _sample_hash(seed), word_count.alias("size"))
    )


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return (
        sizes.select("source")
        .distinct()
        .withColumn("weight", F.get(F.lit(list(weights)), index % len(weights)))
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
) -> DataFrame:
    """Materialize ``source_size``, ``target``, full ``epochs`` and ``threshold`` for each ``source`` and ``budget``.

    A budget is a multiple of the corpus size, allocated in proportion to each source's ``weight``. A target is capped
    at ``max_epochs`` times the source size, and the excess is redistributed to the other sources. Null is treated as a
    regular source. Sources with no words or no weight get a target of zero.

    The sampled word count is within half a document of the target. Rows with the same id and text have the same hash,
    so they count as one larger document for this bound.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = lookup_join(
        totals, weights.select("source", "weight"), ["source"]
    ).fillna(0, ["weight"])
    sources = sources.withColumn(
        "budget", F.explode(F.lit([float(budget) for budget in budgets]))
    )
    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    with scratch_tables(sizes.sparkSession) as store:
        targets = store(_with_targets(sources, max_epochs).withColumn("epochs", epochs))
        remainder = F.col("target") - F.col("epochs") * F.col("source_size")
        thresholds = _find_thresholds(
            sizes, targets.select("source", "budget", remainder.alias("wanted")), store
        )
        return materialize(
            lookup_join(targets, thresholds, ["source", "budget"]).fillna(
                0, ["threshold"]
            )
        )


def with_copy_counts(
    sizes: DataFrame, plan: DataFrame, budget: float = 1.0
) -> DataFrame:
    """Join each row to its source's plan and add ``copies``, the number of times it appears in the mix."""
    planned = lookup_join(
        sizes, plan.filter(F.col("budget") == budget), ["source"], "inner"
    )
    return planned.withColumn(
        "copies", F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("bigint")
    )


def sample_mix(
    docs: DataFrame, plan: DataFrame, budget: float = 1.0, seed: int = 0
) -> DataFrame:
    """Resample documents according to ``plan``, keeping all columns. ``seed`` must match the one used for the sizes."""
    counted = with_copy_counts(
        docs.select("source", _sample_hash(seed), F.struct("*").alias("row")),
        plan,
        budget,
    )
    return counted.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))


def _sample_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), doc_id(), "text"), 64 - _SAMPLE_HASH_BITS
    ).alias("draw")


def _with_targets(sources: DataFrame, max_epochs: int) -> DataFrame:
    """Allocate each budget by weight, subject to per-source caps (water-filling).

    The level is the remaining words per unit of remaining weight. With sources ordered by when they reach their cap,
    each capped source raises the level and each uncapped one would lower it, so the maximum is the final level.
    """
    cap = F.col("source_size") * max_epochs
    by_budget = Window.partitionBy("budget")
    cap_asc = by_budget.orderBy(F.try_divide(cap, "weight").asc_nulls_last(), "source")
    spent = F.zeroifnull(
        F.sum(cap).over(cap_asc.rowsBetween(Window.unboundedPreceding, -1))
    )
    cap_desc = by_budget.orderBy(
        F.try_divide(cap, "weight").desc_nulls_first(), F.desc("source")
    )
    level = F.try_divide(
        F.col("budget") * F.sum("source_size").over(by_budget) - spent,
        F.sum("weight").over(cap_desc),
    )
    target = F.least(
        cap, F.col("weight") * F.zeroifnull(F.max("level").over(by_budget))
    ).cast("double")
    return sources.withColumn("level", level).select(
        "source", "budget", "source_size", target.alias("target")
    )


def _find_thresholds(
    sizes: DataFrame, searches: DataFrame, store: Materializer
) -> DataFrame:
    """For each source and budget, find the hash threshold that brings the sampled size closest to ``wanted``."""
    non_empty = sizes.filter(F.col("size") > 0).select("source", "draw", "size")
    searches = searches.filter(F.col("wanted") > 0).withColumn(
        "bucket", F.lit(0).cast("bigint")
    )
    preceding = (
        Window.partitionBy("source", "budget")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_single_hash = F.col("lowest") == F.col("highest")
    resolved = []
    for shift in range(_SAMPLE_HASH_BITS, 0, -_BITS_PER_LEVEL):
        bucketed = non_empty.withColumn("bucket", F.shiftright("draw", shift))
        candidates = lookup_join(bucketed, searches, ["source", "bucket"], "inner")
        sub_bucket = F.shiftright("draw", shift - _BITS_PER_LEVEL).alias("bucket")
        histogram = candidates.groupBy("source", "budget", "wanted", sub_bucket).agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        remaining = histogram.withColumn(
            "wanted", F.col("wanted") - F.zeroifnull(F.sum("size").over(preceding))
        )
        boundaries = store(
            remaining.filter((F.col("wanted") > 0) & (F.col("wanted") <= F.col("size")))
        )
        threshold = F.col("lowest") + (2 * F.col("wanted") >= F.col("size")).cast(
            "bigint"
        )
        resolved.append(
            boundaries.filter(has_single_hash).select(
                "source", "budget", threshold.alias("threshold")
            )
        )
        searches = boundaries.filter(~has_single_hash).select(
            "source", "budget", "wanted", "bucket"
        )
        if searches.isEmpty():
            break
    return union_all(resolved)
