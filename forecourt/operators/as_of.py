"""As-of (point-in-time) joins: look up the latest record for a key on a given date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.frames import filter_not_null, union_all


def as_of_join(
    df: DataFrame, history: DataFrame, key_col: str, date_col: str
) -> DataFrame:
    """Join each row of ``df`` to its key's latest ``history`` row on or before its date; unmatched rows get nulls.

    Both sides must use the same key and date column names; a null in either never matches. Ties between history rows
    on the same date go to the row with the greatest values.

    ``df`` must be pre-aggregated to a few rows per key and date. The number of dates then bounds the size of each
    window partition, however many source rows a key has.
    """
    values = F.struct(
        *(name for name in history.columns if name not in (key_col, date_col))
    )
    valid_history = filter_not_null(history, key_col, date_col).select(
        key_col, date_col, values.alias("_values")
    )
    timeline = union_all(
        [
            df,
            valid_history.groupBy(key_col, date_col).agg(
                F.max("_values").alias("_values")
            ),
        ]
    )
    window = Window.partitionBy(key_col).orderBy(date_col)
    last_known = F.max(
        F.when(F.isnotnull("_values"), F.struct(date_col, "_values"))
    ).over(window)
    return (
        timeline.withColumn("_last", last_known)
        .filter(F.isnull("_values"))
        .select(*df.columns, "_last._values.*")
    )
