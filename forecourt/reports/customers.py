"""Customer-level reports."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forecourt.functions.prices import TOTAL_TYPE, sum_amount
from forecourt.functions.text import match_key
from forecourt.operators.frames import all_of, filter_not_null, latest, union_all

_ADDRESS_COLUMNS = ("Address", "City", "Province")


def build_address_history(addresses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 address history per customer, collapsing consecutive duplicate addresses.

    The table may be heavily skewed towards one customer, so no window spans all of a customer's records. Records
    are compared within each month (at most one per second), then a second window links the monthly summary rows.
    """
    valid_df = filter_not_null(addresses, "CustomerID", "Address", "CreatedAt")
    deduplicated_df = latest(
        valid_df, ["CustomerID", "CreatedAt"], by=["ID", *_ADDRESS_COLUMNS]
    )
    month_window = Window.partitionBy("CustomerID", "month").orderBy("CreatedAt")
    address_changes = (
        deduplicated_df.select(
            "CustomerID", "CreatedAt", F.struct(*_ADDRESS_COLUMNS).alias("place")
        )
        .withColumn("month", F.trunc(F.col("CreatedAt").cast("date"), "month"))
        .withColumn(
            "stays", _is_same_address(F.col("place"), F.lag("place").over(month_window))
        )
        .filter(~F.col("stays"))
        .withColumns(
            {
                "move_no": F.row_number().over(month_window),
                "next_move": F.lead("CreatedAt").over(month_window),
            }
        )
    )
    return (
        address_changes.join(
            _compute_month_boundaries(address_changes), ["CustomerID", "month"]
        )
        .filter(F.col("move_no") > F.col("continued"))
        .select(
            F.col("CustomerID").alias("customer_id"),
            (F.col("versions_before") + F.col("move_no") - F.col("continued"))
            .cast("int")
            .alias("version_no"),
            *(F.col("place")[name].alias(name.lower()) for name in _ADDRESS_COLUMNS),
            F.col("CreatedAt").alias("valid_from"),
            F.coalesce("next_move", "next_version").alias("valid_to"),
        )
    )


def _compute_month_boundaries(address_changes: DataFrame) -> DataFrame:
    """Return one row per customer and month, for linking address versions across months.

    ``continued`` is 1 if the month's first record repeats the preceding address, ``versions_before`` counts the
    versions in earlier months, and ``next_version`` is the start time of the first version in a later month.
    """
    monthly_df = address_changes.groupBy("CustomerID", "month").agg(
        F.min_by(F.struct("place", "CreatedAt", "next_move"), "move_no").alias("first"),
        F.max_by("place", "move_no").alias("last_place"),
        F.count("*").alias("moves"),
    )
    asc_window = Window.partitionBy("CustomerID").orderBy("month")
    desc_window = Window.partitionBy("CustomerID").orderBy(F.desc("month"))
    continued = _is_same_address(
        F.col("first.place"), F.lag("last_place").over(asc_window)
    ).cast("int")
    first_valid_from = F.when(
        F.col("continued") == 1, F.col("first.next_move")
    ).otherwise(F.col("first.CreatedAt"))
    versions_before = F.sum(F.col("moves") - F.col("continued")).over(
        _preceding_rows_window(asc_window)
    )
    return monthly_df.withColumn("continued", continued).select(
        "CustomerID",
        "month",
        "continued",
        F.coalesce(versions_before, F.lit(0)).alias("versions_before"),
        F.min(first_valid_from)
        .over(_preceding_rows_window(desc_window))
        .alias("next_version"),
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _is_same_address(left: Column, right: Column) -> Column:
    return all_of(
        match_key(left[name]).eqNullSafe(match_key(right[name]))
        for name in _ADDRESS_COLUMNS
    )


def summarize_customer_activity(
    customers: DataFrame, sales: DataFrame, services: DataFrame
) -> DataFrame:
    """Return one row per customer with their latest name and their purchase and service totals."""
    events = union_all(
        [
            sales.select(
                "CustomerID",
                "Vin",
                "Price",
                F.col("InvoiceDate").alias("day"),
                F.lit(1).alias("purchase"),
            ),
            services.select(
                "CustomerID", "Vin", "ServiceType", F.col("ServiceDate").alias("day")
            ),
        ]
    )
    activity = (
        events.groupBy(F.col("CustomerID").alias("customer_id"), "Vin")
        .agg(
            F.count("purchase").alias("purchases"),
            F.sum("Price").alias("spent"),
            F.count("ServiceType").alias("services"),
            F.max("day").alias("day"),
        )
        .groupBy("customer_id")
        .agg(
            F.sum("purchases").alias("purchases"),
            sum_amount("spent").alias("spent"),
            F.sum("services").alias("services"),
            F.count_distinct(match_key("Vin")).alias("vehicles"),
            F.max("day").alias("last_activity"),
        )
    )
    latest_customers = latest(
        filter_not_null(customers, "ID"), ["ID"], by=["CreatedAt", "Name"]
    )
    return (
        latest_customers.select(
            F.col("ID").alias("customer_id"), F.col("Name").alias("name")
        )
        .join(activity, "customer_id", "left")
        .fillna(0, ["purchases", "services", "vehicles"])
        .withColumn("spent", F.coalesce("spent", F.lit(0).cast(TOTAL_TYPE)))
    )


def build_customer_overview(
    customers: DataFrame, addresses: DataFrame, sales: DataFrame, services: DataFrame
) -> DataFrame:
    """Add a distinct address count to :func:`summarize_customer_activity`.

    Both sides are aggregated to one row per customer before the join.
    """
    address_counts = addresses.groupBy(F.col("CustomerID").alias("customer_id")).agg(
        F.count_distinct(match_key("Address")).alias("addresses")
    )
    return (
        summarize_customer_activity(customers, sales, services)
        .join(address_counts, "customer_id", "left")
        .fillna(0, "addresses")
        .select(
            "customer_id",
            "name",
            "addresses",
            "purchases",
            "spent",
            "services",
            "vehicles",
            "last_activity",
        )
    )
