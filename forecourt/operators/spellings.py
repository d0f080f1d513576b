"""Efficient case- and accent-insensitive string matching.

Spark groups collated strings only by sorting, and hashing or comparing them is far more expensive than for plain
strings. Jobs therefore collate each distinct spelling once, take the minimum of its group as the canonical spelling,
and use that as a plain string downstream.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.text import match_key
from forecourt.operators.joins import lookup_join
from forecourt.session import materialize, materialize_all, staged


def aggregate_across_spellings(
    rows: DataFrame, name: str, *partition_cols: str, **aggregates: Column
) -> DataFrame:
    """Add ``aggregates`` over a window partitioned by the match key of column ``name`` and by ``partition_cols``.

    ``rows`` must already be aggregated to a bounded number of rows per spelling. Presorting by the lowercase value is
    cheap and speeds up the collated sort.
    """
    partitioned_df = rows.withColumn("_key", match_key(name)).repartition("_key")
    presorted_df = (
        partitioned_df.withColumn("_lower", F.lower(name))
        .sortWithinPartitions("_lower")
        .drop("_lower")
    )
    window = Window.partitionBy("_key", *partition_cols)
    return presorted_df.withColumns(
        {alias: expr.over(window) for alias, expr in aggregates.items()}
    ).drop("_key")


def hash_spellings(
    rows: DataFrame, name: str, hash_col: str, *group_cols: str
) -> DataFrame:
    """Return each distinct spelling with a hash, ``hash_col``, shared by matching spellings and stable across runs.

    Spark's hash functions ignore collation but its HLL sketches respect it, so this hashes a single-value sketch.
    The result has one row per distinct combination of spelling and ``group_cols``.
    """
    spelling_hash = F.xxhash64(F.hll_sketch_agg(match_key(name), 4))
    return (
        rows.select(name, *group_cols)
        .distinct()
        .groupBy(name, *group_cols)
        .agg(spelling_hash.alias(hash_col))
    )


def variants_of(rows: DataFrame, name: str) -> DataFrame:
    """Map non-canonical spellings to their canonical form, ``_smallest``. Variants are rare, so the result is small."""
    spellings_df = aggregate_across_spellings(
        rows.select(name).distinct(), name, _smallest=F.min(name)
    )
    return spellings_df.filter(F.col("_smallest") != F.col(name))


def materialize_variants(rows: DataFrame, *columns: str) -> dict[str, DataFrame]:
    """Materialize :func:`variants_of` for each of ``columns`` in a single pass.

    Each result is a separate table, so Spark knows its size when planning a join. It can then broadcast a small one
    instead of shuffling the rows by a skewed column such as model or city.
    """
    if len(columns) == 1:
        return {columns[0]: materialize(variants_of(rows, columns[0]))}
    with staged(
        rows.select(F.posexplode(F.array(*columns))).distinct()
    ) as spellings_df:
        column_dfs = (
            spellings_df.filter(F.col("pos") == i).select("col").toDF(name)
            for i, name in enumerate(columns)
        )
        return dict(
            zip(columns, materialize_all(*map(variants_of, column_dfs, columns)))
        )


def canonicalize_spellings(
    rows: DataFrame,
    *columns: str,
    variants: Mapping[str, DataFrame] | None = None,
    **output_cols: str
) -> DataFrame:
    """Replace each value in ``columns`` with its canonical spelling, the minimum matching value in that column.

    ``output_cols`` write the canonical spelling to a new column instead, e.g. ``vehicle="Vin"``. If ``variants`` is
    not provided, it is computed in a pass over ``rows``.
    """
    output_cols = {name: name for name in columns} | output_cols
    variants = variants or materialize_variants(rows, *output_cols.values())
    for output_col, input_col in output_cols.items():
        rows = lookup_join(rows, variants[input_col], [input_col])
        rows = rows.withColumn(output_col, F.coalesce("_smallest", input_col)).drop(
            "_smallest"
        )
    return rows
