"""Streaming running counts, with their values before and after each micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.frames import union_all


def compute_running_counts(df: DataFrame) -> DataFrame:
    """Return a stream of the running ``total`` of each distinct row in a batch, unioned with the batch's input rows.

    Totals are kept in Spark's state store, and duplicates are partially aggregated before the shuffle.
    """
    return union_all([df.groupBy(*df.columns).agg(F.count("*").alias("total")), df])


def get_before_after_counts(batch_df: DataFrame) -> DataFrame:
    """Return each distinct row's count ``before`` and ``after`` a batch from :func:`compute_running_counts`."""
    after = F.max("total")
    before = after - F.count_if(F.isnull("total"))
    return batch_df.groupBy(*batch_df.drop("total").columns).agg(
        before.alias("before"), after.alias("after")
    )
