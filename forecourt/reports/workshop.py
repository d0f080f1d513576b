"""Service reports. VIN matching is case- and accent-insensitive.

A placeholder VIN may heavily skew the table, so vehicle windows run over daily or monthly aggregates, not raw rows.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import month_index, year_month
from forecourt.functions.grades import service_priority
from forecourt.functions.text import match_key
from forecourt.operators.as_of import as_of_join
from forecourt.operators.frames import filter_not_null, alias_columns, union_all
from forecourt.operators.joins import lookup_join
from forecourt.operators.spellings import (
    aggregate_across_spellings,
    canonicalize_spellings,
    materialize_variants,
)
from forecourt.reports.customers import build_address_history
from forecourt.session import materialize_all

# HyperLogLog sketches with 2**14 buckets estimate a distinct count with a standard error below 1%.
_SKETCH_BITS = 14


def compute_vehicle_priorities(services: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each serviced vehicle's lifetime service count and priority, and flag those in the after-sales mart."""
    by_customer = (
        filter_not_null(services, "Vin")
        .groupBy("Vin", "CustomerID")
        .agg(
            F.count("ServiceType").alias("typed"),
            F.count("*").alias("tickets"),
            F.min("ServiceDate").alias("first"),
            F.max("ServiceDate").alias("last"),
        )
    )
    known_ids = (
        filter_not_null(customers, "ID")
        .select(F.col("ID").alias("CustomerID"), F.lit(True).alias("known"))
        .distinct()
    )
    agg_funcs = {
        "typed": F.sum,
        "tickets": F.sum,
        "first": F.min,
        "last": F.max,
        "known": F.max,
    }
    agg_exprs = {name: agg_func(name) for name, agg_func in agg_funcs.items()}
    by_raw_vin = (
        lookup_join(by_customer, known_ids, ["CustomerID"])
        .groupBy("Vin")
        .agg(*alias_columns(agg_exprs))
    )
    return (
        aggregate_across_spellings(
            by_raw_vin, "Vin", smallest=F.min("Vin"), **agg_exprs
        )
        .filter(F.col("Vin") == F.col("smallest"))
        .select(
            "Vin",
            F.col("typed").cast("int").alias("CountService"),
            service_priority(F.col("typed")).alias("Priority"),
            (F.col("tickets") - F.col("typed")).alias("untyped_rows"),
            F.col("first").alias("first_service"),
            F.col("last").alias("last_service"),
            F.isnotnull("known").alias("in_report"),
        )
    )


def compute_service_type_mix(services: DataFrame) -> DataFrame:
    """Count services and distinct vehicles by year, model and service type, with each type's share."""
    return (
        canonicalize_spellings(services, "Model", "ServiceType", "Vin")
        .withColumnsRenamed({"Model": "model", "ServiceType": "service_type"})
        .groupBy(F.year("ServiceDate").alias("service_year"), "model", "service_type")
        .agg(F.count("*").alias("services"), F.count_distinct("Vin").alias("vehicles"))
        .withColumn(
            "share",
            F.col("services")
            / F.sum("services").over(Window.partitionBy("service_year", "model")),
        )
    )


def aggregate_vehicle_visits(services: DataFrame) -> DataFrame:
    """Return one row per ``vin`` and ``visit_date``, with its ``service_rows`` count and maximum ``customer_id``."""
    by_raw_vin = (
        filter_not_null(services, "Vin", "ServiceDate")
        .groupBy(F.col("Vin").alias("vin"), F.col("ServiceDate").alias("visit_date"))
        .agg(
            F.count("*").alias("service_rows"), F.max("CustomerID").alias("customer_id")
        )
    )
    return (
        canonicalize_spellings(by_raw_vin, "vin")
        .repartition("vin")
        .groupBy("vin", "visit_date")
        .agg(
            F.sum("service_rows").alias("service_rows"),
            F.max("customer_id").alias("customer_id"),
        )
    )


def compute_visit_intervals(
    services: DataFrame, episode_gap_days: int = 14
) -> DataFrame:
    """Compute the gaps between each vehicle's visits. A gap longer than ``episode_gap_days`` starts a new episode."""
    vin_window = Window.partitionBy("vin").orderBy("visit_date")
    cumulative_window = vin_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    episode_start = F.when(
        F.isnull("gap_days") | (F.col("gap_days") > episode_gap_days),
        F.col("visit_date"),
    )
    return (
        aggregate_vehicle_visits(services)
        .withColumn(
            "gap_days", F.datediff("visit_date", F.lag("visit_date").over(vin_window))
        )
        .select(
            "vin",
            "visit_date",
            "service_rows",
            F.row_number().over(vin_window).alias("visit_no"),
            "gap_days",
            F.count(episode_start)
            .over(cumulative_window)
            .cast("int")
            .alias("episode_no"),
            F.max(episode_start).over(cumulative_window).alias("episode_start"),
        )
    )


def find_overdue_vehicles(
    services: DataFrame, addresses: DataFrame, as_of: date
) -> DataFrame:
    """Return overdue vehicles with the current address of their most recent customer.

    A vehicle is overdue if it has at least three visits and the time since the last one exceeds twice its mean gap.
    """
    visit_stats = (
        aggregate_vehicle_visits(services.filter(F.col("ServiceDate") < as_of))
        .groupBy("vin")
        .agg(
            F.count("*").alias("visits"),
            F.max("visit_date").alias("last_visit"),
            F.datediff(F.max("visit_date"), F.min("visit_date")).alias("span"),
            F.max_by("customer_id", "visit_date").alias("customer_id"),
        )
    )
    gap_count = F.col("visits") - 1
    days_since = F.datediff(F.lit(as_of), "last_visit")
    overdue_vehicles = visit_stats.filter(
        (gap_count >= 2) & (days_since * gap_count > 2 * F.col("span"))
    ).select(
        "vin",
        F.col("visits").cast("int"),
        "last_visit",
        (F.col("span") / gap_count).alias("mean_gap_days"),
        days_since.alias("days_since"),
        "customer_id",
    )
    current_addresses = (
        build_address_history(addresses)
        .filter(F.isnull("valid_to"))
        .select("customer_id", "address", "city")
    )
    return lookup_join(overdue_vehicles, current_addresses, ["customer_id"])


def compute_monthly_priority(services: DataFrame) -> DataFrame:
    """Compute trailing 12-month and cumulative service counts and priorities per vehicle and month."""
    by_raw_vin = (
        filter_not_null(services, "Vin", "ServiceDate", "ServiceType")
        .groupBy(F.col("Vin").alias("vin"), year_month("ServiceDate").alias("period"))
        .count()
    )
    vin_window = Window.partitionBy("vin").orderBy("month_no")
    current_priority = service_priority(F.col("to_date_count"))
    return (
        canonicalize_spellings(by_raw_vin, "vin")
        .repartition("vin")
        .groupBy("vin", month_index("period").alias("month_no"), "period")
        .agg(F.sum("count").alias("month_count"))
        .select(
            "vin",
            "period",
            "month_count",
            F.sum("month_count")
            .over(vin_window.rangeBetween(-11, 0))
            .alias("year_count"),
            F.sum("month_count").over(vin_window).alias("to_date_count"),
        )
        .withColumns(
            {
                "year_priority": service_priority(F.col("year_count")),
                "to_date_priority": current_priority,
                "escalated": current_priority
                != service_priority(F.col("to_date_count") - F.col("month_count")),
            }
        )
    )


def join_services_to_owners(services: DataFrame, sales: DataFrame) -> DataFrame:
    """As-of join each service to the vehicle's latest sale, and flag whether the service customer was the buyer."""
    tickets = services.select("ServiceTicket", "Vin", "ServiceDate", "CustomerID")
    sale_events = sales.select(
        "Vin",
        F.col("InvoiceDate").alias("ServiceDate"),
        F.col("InvoiceDate").alias("sale_date"),
        F.col("CustomerID").alias("owner_id"),
    )
    visits, sale_events = materialize_all(
        tickets.select("Vin", "ServiceDate").distinct(), sale_events
    )
    variants = materialize_variants(
        visits.select("Vin").union(sale_events.select("Vin")), "Vin"
    )
    visits = canonicalize_spellings(visits, variants=variants, vehicle="Vin")
    ownership_history = canonicalize_spellings(
        sale_events, variants=variants, vehicle="Vin"
    ).drop("Vin")
    owners = as_of_join(visits, ownership_history, "vehicle", "ServiceDate").drop(
        "vehicle"
    )
    return lookup_join(tickets, owners, ["Vin", "ServiceDate"]).withColumns(
        {
            "days_owned": F.datediff("ServiceDate", "sale_date"),
            "by_owner": F.col("CustomerID") == F.col("owner_id"),
        }
    )


def compute_retention_cohorts(sales: DataFrame, services: DataFrame) -> DataFrame:
    """Compute the share of vehicles serviced per cohort (month of first sale) and year of ownership."""
    vehicle_events = (
        filter_not_null(
            union_all(
                [
                    sales.select("Vin", "InvoiceDate"),
                    services.select("Vin", "ServiceDate"),
                ]
            ),
            "Vin",
        )
        .groupBy("Vin", "ServiceDate")
        .agg(F.min("InvoiceDate").alias("sold"))
    )
    days_owned = F.datediff("ServiceDate", "start")
    # Add a year 0 for every vehicle, so that its count gives the cohort size.
    service_years = F.array_prepend(
        F.collect_set(F.when(days_owned >= 0, (days_owned / 365).cast("int") + 1)), 0
    )
    return (
        canonicalize_spellings(vehicle_events, "Vin")
        .withColumn("start", F.min("sold").over(Window.partitionBy("Vin")))
        .filter(F.isnotnull("start"))
        .groupBy("Vin")
        .agg(year_month(F.min("start")).alias("cohort"), service_years.alias("years"))
        .select("cohort", F.explode("years").alias("year_no"))
        .groupBy("cohort", "year_no")
        .agg(F.count("*").alias("serviced_vehicles"))
        .withColumn(
            "cohort_vehicles",
            F.max("serviced_vehicles").over(Window.partitionBy("cohort")),
        )
        .filter(F.col("year_no") > 0)
        .select("cohort", "year_no", "cohort_vehicles", "serviced_vehicles")
        .withColumn("retention", F.col("serviced_vehicles") / F.col("cohort_vehicles"))
    )


def estimate_active_vehicles(services: DataFrame) -> DataFrame:
    """Estimate distinct vehicles per month and trailing year. Only one HLL sketch per month and task is shuffled."""
    monthly_sketches = (
        filter_not_null(services, "Vin", "ServiceDate")
        .groupBy(F.trunc("ServiceDate", "month").alias("month"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(match_key("Vin"), _SKETCH_BITS).alias("vehicles"),
        )
    )
    is_same_month = F.col("later") == 0
    return (
        monthly_sketches.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .groupBy(F.add_months("month", "later").alias("month"))
        .agg(
            F.max(F.when(is_same_month, F.col("rows"))).alias("service_rows"),
            F.max(F.when(is_same_month, F.hll_sketch_estimate("vehicles"))).alias(
                "month_vehicles"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("year_vehicles"),
        )
        .filter(F.isnotnull("service_rows"))
        .select(
            year_month("month").alias("period"),
            "service_rows",
            "month_vehicles",
            "year_vehicles",
        )
    )
