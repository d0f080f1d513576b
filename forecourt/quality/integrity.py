"""Integrity checks across rows and tables: sales reconciliation, orphans, duplicates, conflicts and outliers."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import year_month, parse_date
from forecourt.functions.prices import TOTAL_TYPE
from forecourt.functions.text import match_key
from forecourt.operators.frames import filter_not_null, union_all
from forecourt.operators.joins import lookup_join
from forecourt.operators.quantiles import median_amount
from forecourt.operators.spellings import canonicalize_spellings, materialize_variants
from forecourt.session import materialize

# The business key of each clean table, as (key column, optional date column).
BUSINESS_KEYS = {
    "Customers": ("ID", None),
    "CustomerAddresses": ("ID", None),
    "Sales": ("Vin", "InvoiceDate"),
    "AfterSales": ("ServiceTicket", None),
}
_TICKET_ORDER_COLUMNS = (
    "CreatedAt",
    "ServiceDate",
    "ServiceType",
    "Vin",
    "Model",
    "CustomerID",
    "ServiceTicket",
)


def reconcile_sales(
    raw: DataFrame, rejected: DataFrame, sales: DataFrame, mart: DataFrame
) -> DataFrame:
    """Reconcile monthly row counts and totals, computed separately from the raw, quarantine, Sales and mart tables."""

    def parse_period(date_text: Column) -> Column:
        return year_month(parse_date(date_text).cast("date")).alias("period")

    def sum_or_zero(name: str, dtype: str = "bigint") -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(dtype).alias(name)

    occurrences = F.col("count")
    layer_metrics = [
        raw.groupBy(parse_period(F.col("invoice_date"))).agg(
            F.count("*").alias("raw_rows")
        ),
        rejected.groupBy(
            parse_period(F.get_json_object("source_row", "$.invoice_date"))
        ).agg(F.count("*").alias("rejected_rows")),
        sales.groupBy(*sales.columns)
        .count()
        .select(
            year_month("InvoiceDate").alias("period"),
            occurrences.alias("loaded_rows"),
            F.when(F.isnull("Price"), occurrences).alias("unpriced_rows"),
            (occurrences - 1).alias("repeat_rows"),
            (occurrences * F.col("Price")).alias("clean_total"),
            ((occurrences - 1) * F.col("Price")).alias("repeat_total"),
        ),
        mart.select(
            F.col("Period").alias("period"), F.col("Total").alias("mart_total")
        ),
    ]
    row_counts_match = F.col("raw_rows") == F.col("rejected_rows") + F.col(
        "loaded_rows"
    )
    return (
        union_all(layer_metrics)
        .groupBy("period")
        .agg(
            *map(
                sum_or_zero,
                (
                    "raw_rows",
                    "rejected_rows",
                    "loaded_rows",
                    "unpriced_rows",
                    "repeat_rows",
                ),
            ),
            *(
                sum_or_zero(name, TOTAL_TYPE)
                for name in ("clean_total", "mart_total", "repeat_total")
            ),
        )
        .withColumn(
            "balanced", row_counts_match & (F.col("clean_total") == F.col("mart_total"))
        )
    )


def find_orphan_records(
    tables: Mapping[str, DataFrame], customers: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Count rows with no match in Customers by table and CustomerID, and report the cause."""
    references = (
        union_all(
            df.select(
                F.lit(name).alias("table_name"),
                F.col("CustomerID").alias("customer_id"),
                "CreatedAt",
            )
            for name, df in tables.items()
        )
        .groupBy("table_name", "customer_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("CreatedAt").alias("first_seen"),
            F.max("CreatedAt").alias("last_seen"),
        )
    )
    known_ids = union_all(
        df.select(
            F.col(id_col).alias("customer_id"), F.lit(df is customers).alias("loaded")
        )
        for df, id_col in ((customers, "ID"), (raw_customers, "id"))
    )
    cause = F.when(F.isnull("customer_id"), "no_id").when(
        F.isnull("loaded"), "unknown_customer"
    )
    return (
        references.join(
            known_ids.groupBy("customer_id").agg(F.max("loaded").alias("loaded")),
            "customer_id",
            "left",
        )
        .filter(~F.equal_null("loaded", F.lit(True)))
        .withColumn("cause", cause.otherwise("customer_rejected"))
        .select(
            "table_name", "customer_id", "cause", "row_count", "first_seen", "last_seen"
        )
    )


def find_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate business keys. ``distinct_rows`` is 1 for exact duplicates and higher when versions differ."""
    return union_all(
        _find_table_duplicate_keys(df, *BUSINESS_KEYS[name]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df in tables.items()
    )


def _find_table_duplicate_keys(
    df: DataFrame, key_col: str, date_col: str | None
) -> DataFrame:
    date_cols = [date_col] if date_col else []
    versions = (
        filter_not_null(df, key_col, *date_cols)
        .groupBy(*df.drop("CreatedAt").columns)
        .count()
    )
    is_string = dict(df.dtypes)[key_col] == "string"
    return (
        versions.groupBy(*date_cols, match_key(key_col) if is_string else key_col)
        .agg(
            F.min(key_col).cast("string").alias("key_text"),
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_rows"),
        )
        .filter(F.col("row_count") > 1)
        .select(
            "key_text",
            (F.col(date_col) if date_col else F.lit(None).cast("date")).alias(
                "key_date"
            ),
            "row_count",
            "distinct_rows",
        )
    )


def get_latest_tickets(services: DataFrame) -> DataFrame:
    """Return the latest version of each service ticket with its ``versions`` count, plus all rows without a ticket."""
    latest_tickets = (
        filter_not_null(services, "ServiceTicket")
        .groupBy(match_key("ServiceTicket"))
        .agg(
            F.max(F.struct(*_TICKET_ORDER_COLUMNS)).alias("latest"),
            F.count("*").alias("versions"),
        )
        .select("latest.*", "versions")
    )
    return (
        services.filter(F.isnull("ServiceTicket"))
        .withColumn("versions", F.lit(1))
        .unionByName(latest_tickets)
    )


def find_vehicle_conflicts(sales: DataFrame, services: DataFrame) -> DataFrame:
    """Return serviced vehicles with no matching sale, a service before their first sale, or a model mismatch."""
    sale_events = sales.select("Vin", "Model", "InvoiceDate", F.lit(1), F.lit(0))
    service_events = services.select("Vin", "Model", "ServiceDate", F.lit(0), F.lit(1))
    events = filter_not_null(
        sale_events.union(service_events).toDF(
            "Vin", "Model", "day", "sold", "serviced"
        ),
        "Vin",
    )
    count_aggs = [F.sum(name).alias(name) for name in ("sold", "serviced")]
    events = materialize(events.groupBy("Vin", "Model", "day").agg(*count_aggs))
    variants = materialize_variants(events, "Vin", "Model")

    def count_services_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("serviced")).otherwise(0))

    def aggregate_by_vin(group_col: str) -> DataFrame:
        return canonicalize_spellings(
            events.groupBy("Vin", group_col).agg(*count_aggs),
            variants=variants,
            vehicle="Vin",
        )

    first_sale = F.min(F.when(F.col("sold") > 0, F.col("day"))).over(
        Window.partitionBy("vehicle")
    )
    vehicles = (
        aggregate_by_vin("day")
        .withColumn("first_sale", first_sale)
        .groupBy("vehicle")
        .agg(
            F.min(F.when(F.col("serviced") > 0, F.col("Vin"))).alias("vin"),
            F.sum("serviced").alias("service_rows"),
            F.sum("sold").alias("sale_rows"),
            count_services_where(F.col("day") < F.col("first_sale")).alias(
                "before_sale"
            ),
        )
    )
    model_mismatches = (
        canonicalize_spellings(
            filter_not_null(aggregate_by_vin("Model"), "Model"),
            "Model",
            variants=variants,
        )
        .groupBy("vehicle", "Model")
        .agg(*count_aggs)
        .groupBy("vehicle")
        .agg(
            F.when(F.sum("sold") > 0, count_services_where(F.col("sold") == 0)).alias(
                "other_model"
            )
        )
    )
    return (
        vehicles.join(model_mismatches, "vehicle", "left")
        .fillna({"other_model": 0})
        .filter(
            (F.col("sale_rows") == 0)
            | (F.col("before_sale") > 0)
            | (F.col("other_model") > 0)
        )
        .drop("vehicle")
    )


def find_price_outliers(sales: DataFrame, factor: int | Decimal = 5) -> DataFrame:
    """Return sales priced more than ``factor`` times below or above their model's exact median."""
    priced_sales = materialize(
        filter_not_null(sales, "Model", "Price").select(
            "Vin", "Model", "InvoiceDate", "Price"
        )
    )
    priced_sales = canonicalize_spellings(priced_sales, model_name="Model")
    price, median = F.col("Price"), F.col("median")
    direction = F.when(price * factor < median, "low").when(
        price > median * factor, "high"
    )
    return (
        lookup_join(
            priced_sales,
            materialize(median_amount(priced_sales, "model_name", "Price")),
            ["model_name"],
            "inner",
        )
        .filter(direction.isNotNull())
        .select(
            "Vin",
            "Model",
            "InvoiceDate",
            "Price",
            median.alias("median_price"),
            F.col("size").alias("model_sales"),
            direction.alias("direction"),
        )
    )
