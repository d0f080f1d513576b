"""In-place mart updates: merging new sales, backfilling months, and publishing change sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import year_month
from forecourt.functions.text import match_key
from forecourt.operators.frames import union_all
from forecourt.operators.joins import lookup_join
from forecourt.plans.marts import (
    MART_TOTAL,
    classed_totals,
    sales_report,
    totals_by_spelling,
)
from forecourt.schemas import AFTER_SALES_KEY, AFTER_SALES_MART
from forecourt.session import materialize, staged
from forecourt.sources.warehouse import Table, Warehouse


def merge_sales_batch(warehouse: Warehouse, batch_id: str, sales_df: DataFrame) -> None:
    """Merge a batch of Sales rows into the sales mart, overwriting only the affected monthly partitions.

    Adding to totals is not idempotent, so the restated months are staged under the batch ID before being published.
    An interrupted batch is published from its staged data, and a completed batch is never reapplied.
    """
    progress_dir = warehouse.progress("sales_mart")
    applied_dir = progress_dir / "applied"

    def publish_batch(staged_batch_id: str) -> None:
        warehouse.sales_mart.replace_partitions(
            _restated_months_table(warehouse, staged_batch_id).read()
        )
        applied_dir.write_note(staged_batch_id, {})

    for pending_batch_id in set((progress_dir / "restated").names()) - set(
        applied_dir.names()
    ):
        if _restated_months_table(warehouse, pending_batch_id).exists():
            publish_batch(pending_batch_id)
    if not applied_dir.has(batch_id):
        _restated_months_table(warehouse, batch_id).replace(
            _restate_totals(warehouse.sales_mart, totals_by_spelling(sales_df))
        )
        publish_batch(batch_id)


def read_merge_outcomes(warehouse: Warehouse, batch_id: str) -> DataFrame:
    """Return the sales mart with each row's outcome and previous total for the most recently merged batch."""
    restated_df = (
        _restated_months_table(warehouse, batch_id)
        .read()
        .select("Period", "Model", "outcome", "previous_total")
    )
    return lookup_join(
        warehouse.sales_mart.read(), restated_df, ["Period", "Model"]
    ).withColumns(
        {
            "outcome": F.coalesce("outcome", F.lit("untouched")),
            "previous_total": F.nvl2("outcome", "previous_total", "Total"),
        }
    )


def _restated_months_table(warehouse: Warehouse, batch_id: str) -> Table:
    return Table(warehouse.progress("sales_mart") / "restated" / batch_id)


def _restate_totals(mart: Table, batch_totals_df: DataFrame) -> DataFrame:
    totals_dfs = [batch_totals_df.withColumn("is_stored", F.lit(False))]
    if mart.exists():
        affected_df = lookup_join(
            mart.read(),
            batch_totals_df.select("Period").distinct(),
            ["Period"],
            "left_semi",
        )
        totals_dfs.append(affected_df.withColumn("is_stored", F.lit(True)))
    outcome = (
        F.when(F.bool_and("is_stored"), "untouched")
        .when(F.bool_or("is_stored"), "restated")
        .otherwise("new")
    )
    previous_total = F.sum(F.when(F.col("is_stored"), F.col("Total"))).cast(MART_TOTAL)
    return classed_totals(
        union_all(totals_dfs), outcome=outcome, previous_total=previous_total
    )


def backfill_sales_mart(
    warehouse: Warehouse, sales_df: DataFrame, start_month: str, end_month: str
) -> DataFrame:
    """Rebuild only the partitions from ``start_month`` to ``end_month`` (``YYYY-MM``, inclusive).

    Returns the whole mart, with each row's total before the backfill.
    """
    mart = warehouse.sales_mart
    in_range = F.col("Period").between(start_month, end_month)
    previous_df = materialize(
        mart.read()
        .filter(in_range)
        .select("Period", "Model", F.col("Total").alias("previous_total"))
    )
    rebuilt_df = sales_report(
        sales_df.filter(year_month("InvoiceDate").between(start_month, end_month))
    )
    mart.replace_partitions(
        rebuilt_df, covers=lambda period: start_month <= period <= end_month
    )
    previous_total = F.when(in_range, F.col("previous_total")).otherwise(F.col("Total"))
    return lookup_join(mart.read(), previous_df, ["Period", "Model"]).withColumn(
        "previous_total", previous_total
    )


def get_differing_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the symmetric difference of two after-sales marts by exact spelling, as ``old`` or ``new`` structs.

    All months for a vehicle, name and address go to one partition. There are few, and they compress well together.
    """
    combined_df = union_all(
        df.withColumn("is_new", F.lit(is_new))
        for df, is_new in ((old_df, False), (new_df, True))
    )
    row = F.struct(*new_df.columns)
    is_new = F.col("is_new")
    return (
        combined_df.repartition(*(name for name in AFTER_SALES_KEY if name != "Period"))
        .groupBy(*new_df.columns)
        .agg(F.bool_and(is_new).alias("is_new"), (~F.bool_or(is_new)).alias("is_old"))
        .filter(is_new | F.col("is_old"))
        .select(F.when(~is_new, row).alias("old"), F.when(is_new, row).alias("new"))
    )


def compute_after_sales_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two after-sales marts, ignoring case and accent differences."""

    def coalesce_field(name: str) -> Column:
        return F.coalesce("new", "old")[name].alias(name)

    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return (
        get_differing_rows(old_df, new_df)
        .groupBy(
            coalesce_field("Period"),
            *(
                match_key(coalesce_field(name))
                for name in ("Vin", "CustomerName", "Address")
            ),
        )
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter(~F.equal_null("old.CountService", "new.CountService"))
        .select(
            *map(coalesce_field, ("Period", "Vin", "CustomerName", "Address")),
            change_type.alias("change_type"),
            F.col("old.CountService").alias("old_count"),
            F.col("old.Priority").alias("old_priority"),
            F.col("new.CountService").alias("new_count"),
            F.col("new.Priority").alias("new_priority"),
        )
    )


def update_after_sales_mart(
    warehouse: Warehouse, update_id: str, report_df: DataFrame
) -> DataFrame:
    """Overwrite the after-sales mart with ``report_df`` and return the change set, which is persisted for consumers.

    The change set is written first and reused on retry, so an interrupted update loses no changes.
    """
    mart = warehouse.after_sales_mart
    changes_table = Table(
        warehouse.mart(f"{AFTER_SALES_MART}_changes").folder.part("update", update_id)
    )
    with staged(report_df) as new_df:
        if not changes_table.exists():
            changes_table.replace(compute_after_sales_changes(mart.read(), new_df))
        mart.replace(new_df)
    return changes_table.read()
