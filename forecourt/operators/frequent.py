"""Find the heavy hitters of columns without shuffling the rare values (Misra and Gries, 1982)."""

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.frames import filter_not_null
from forecourt.session import materialize

_COUNTER_SCHEMA = pa.schema({"key_value": pa.string(), "rows": pa.int64()})


def find_heavy_hitter_candidates(df: DataFrame, min_support: float) -> DataFrame:
    """Return at most ``2 / min_support`` non-null candidates (``key_value``) per string column (``key_column``).

    They include every value found in at least a ``min_support`` fraction of the rows. Each task keeps a fixed number
    of counters, which undercount by less than half that fraction of its rows. The counters are summed by value, so no
    single task collects them all.
    """
    summarize = partial(_summarize_partition, counters=math.ceil(2 / min_support))
    summaries = materialize(
        df.mapInArrow(summarize, "key_value string, rows bigint, key_column string")
    )
    total_rows = summaries.agg(F.zeroifnull(F.sum("rows"))).first()[0] // len(
        df.columns
    )
    merged = (
        filter_not_null(summaries, "key_value")
        .groupBy("key_column", "key_value")
        .agg(F.sum("rows").alias("rows"))
    )
    return merged.filter(F.col("rows") >= total_rows * min_support / 2).drop("rows")


def _summarize_partition(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's Misra-Gries summary per column. Rows not covered by a counter are counted under null."""
    summaries, num_rows = {}, 0
    for batch in batches:
        num_rows += len(batch)
        for name in batch.column_names:
            batch_counts = pa.table(
                pc.value_counts(batch[name].drop_null()).flatten(),
                schema=_COUNTER_SCHEMA,
            )
            summaries[name] = _merged(
                summaries.get(name, _COUNTER_SCHEMA.empty_table()),
                batch_counts,
                counters,
            )
    for name, summary in summaries.items():
        remainder = pa.table(
            [[None], [num_rows - pc.sum(summary["rows"], min_count=0).as_py()]],
            schema=_COUNTER_SCHEMA,
        )
        full_summary = pa.concat_tables([summary, remainder])
        yield from full_summary.append_column(
            "key_column", pa.repeat(name, len(full_summary))
        ).to_batches()


def _merged(summary: pa.Table, batch_counts: pa.Table, counters: int) -> pa.Table:
    """Merge batch counts into the summary, then decrement all counts by the largest outside the top ``counters``."""
    sums = (
        pa.concat_tables([summary, batch_counts])
        .group_by("key_value", use_threads=False)
        .aggregate([("rows", "sum")])
    )
    counts = sums["rows_sum"]
    if len(counts) > counters:
        counts = pc.subtract(counts, counts.sort("descending")[counters])
    return pa.table([sums["key_value"], counts], schema=_COUNTER_SCHEMA).filter(
        pc.greater(counts, 0)
    )
