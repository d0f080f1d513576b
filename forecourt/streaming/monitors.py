"""Streaming monitors for priority alerts, first services and intake data quality.

Each keeps a small aggregate per key in Spark's state store, so a batch's cost scales with its size, not the history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import parse_date
from forecourt.functions.grades import SERVICE_PRIORITIES
from forecourt.functions.prices import price_digits
from forecourt.operators.frames import filter_not_null, union_all
from forecourt.operators.transform import clean, standard_transform
from forecourt.sources.keyed import KeyedTable
from forecourt.sources.warehouse import Table, Warehouse
from forecourt.streaming.counts import get_before_after_counts, compute_running_counts
from forecourt.streaming.runner import Stream

_BLOCK_DAYS = 1000


def alerts_table(warehouse: Warehouse) -> Table:
    return warehouse.mart("PriorityAlerts")


def raise_priority_alerts(warehouse: Warehouse, raw_services: DataFrame) -> Stream:
    """Append one alert when a vehicle reaches medium priority and one when it reaches high.

    VINs are upper-cased instead of using their minimum spelling variant, since an alert can't be updated later.
    """
    levels = [
        F.struct(
            F.lit(band.grade).alias("priority"), F.lit(band.low).alias("threshold")
        )
        for band in SERVICE_PRIORITIES[1:]
    ]
    crosses_threshold = F.col("threshold").between(F.col("before") + 1, F.col("after"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts = (
            get_before_after_counts(batch_df)
            .select("*", F.inline(F.array(*levels)))
            .filter(crosses_threshold)
        )
        alerts_table(warehouse).append_batch(alerts.drop("before", "after"), batch_id)

    vins = filter_not_null(
        clean(raw_services, "AfterSales"), "Vin", "ServiceType"
    ).select(F.upper("Vin").alias("vin"))
    return Stream(
        compute_running_counts(vins),
        write_batch,
        warehouse.progress("streams") / "PriorityAlerts",
    )


def first_services_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse.mart("FirstServices").folder, ["vin", "invoice_date"])


def track_first_services(
    warehouse: Warehouse,
    raw_sales: DataFrame,
    raw_services: DataFrame,
    within_days: int = 90,
) -> Stream:
    """Track the first service ``within_days`` of each sale, regardless of which record arrives first.

    Dates are bucketed into fixed-length blocks. The state per VIN and block is the set of sale dates and the set of
    candidate service dates, so it stays small even for a placeholder VIN.
    """

    def get_date_block(date_col: Column | str) -> Column:
        return F.floor(F.unix_date(date_col) / _BLOCK_DAYS)

    sales = clean(raw_sales, "Sales").select(
        "Vin", "InvoiceDate", get_date_block("InvoiceDate").alias("block")
    )
    blocks = F.explode(
        F.sequence(
            get_date_block(F.date_sub("ServiceDate", within_days)),
            get_date_block("ServiceDate"),
        )
    )
    services = clean(raw_services, "AfterSales").select(
        "Vin", "ServiceDate", blocks.alias("block")
    )
    dates_in_window = F.filter(
        "serviced", lambda day: F.datediff(day, "invoice_date").between(0, within_days)
    )
    first_services = (
        filter_not_null(union_all([sales, services]), "Vin", "block")
        .groupBy(F.upper("Vin").alias("vin"), "block")
        .agg(
            F.collect_set("InvoiceDate").alias("sold"),
            F.collect_set("ServiceDate").alias("serviced"),
        )
        .withColumn("invoice_date", F.explode("sold"))
        .select(
            "vin", "invoice_date", F.array_min(dates_in_window).alias("first_service")
        )
        .withColumn("days_to_service", F.datediff("first_service", "invoice_date"))
    )
    table = first_services_table(warehouse)
    return Stream(
        first_services, table.upsert, warehouse.progress("streams") / "FirstServices"
    )


def intake_quality_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse.mart("IntakeQuality").folder, ["entry_day"])


def monitor_intake(warehouse: Warehouse, raw_sales: DataFrame) -> Stream:
    """Track counts of invoices, unparseable dates, unparseable prices and rejected rows per entry date."""
    daily_metrics = raw_sales.groupBy(
        F.col("created_at").cast("date").alias("entry_day")
    ).agg(
        F.count("*").alias("row_count"),
        (F.count("invoice_date") - F.count(parse_date(F.col("invoice_date")))).alias(
            "bad_dates"
        ),
        (F.count("price") - F.count(price_digits(F.col("price")))).alias("bad_prices"),
        F.count_if(~standard_transform(raw_sales, "Sales").fits).alias("rejected_rows"),
    )
    table = intake_quality_table(warehouse)
    return Stream(
        daily_metrics, table.upsert, warehouse.progress("streams") / "IntakeQuality"
    )
