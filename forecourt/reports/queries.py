"""Entry points that run each report on a :class:`~forecourt.dataset.Dataset`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.dataset import Dataset
from forecourt.reports import customers, sales, workshop


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units and revenue by month, year and model, with subtotals."""
    return sales.build_rollup(Dataset(spark, data_dir).sales)


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly sales by the buyer's province and city at the time of sale."""
    dataset = Dataset(spark, data_dir)
    return sales.aggregate_by_region(dataset.sales, dataset.addresses)


def sales_by_buyer_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each model's sales by the buyer's age at the time of sale."""
    dataset = Dataset(spark, data_dir)
    return sales.aggregate_by_buyer_age(dataset.sales, dataset.customers)


def repeat_purchase_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count model-to-model transitions between customers' consecutive purchases."""
    return sales.compute_purchase_flows(Dataset(spark, data_dir).sales)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per model and year."""
    return sales.estimate_price_quantiles(Dataset(spark, data_dir).sales)


def address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's addresses with their validity periods."""
    return customers.build_address_history(Dataset(spark, data_dir).addresses)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with address, purchase and service totals."""
    dataset = Dataset(spark, data_dir)
    return customers.build_customer_overview(
        dataset.customers, dataset.addresses, dataset.sales, dataset.services
    )


def vehicle_service_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lifetime service count and priority of each serviced vehicle."""
    dataset = Dataset(spark, data_dir)
    return workshop.compute_vehicle_priorities(dataset.services, dataset.customers)


def service_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate service volume by model, year and service type."""
    return workshop.compute_service_type_mix(Dataset(spark, data_dir).services)


def service_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's visits, grouping closely spaced ones into repair episodes."""
    return workshop.compute_visit_intervals(
        Dataset(spark, data_dir).services, episode_gap_days=14
    )


def overdue_vehicles(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 1, 1)
) -> DataFrame:
    """Build a reminder list of vehicles that are overdue for service."""
    dataset = Dataset(spark, data_dir)
    return workshop.find_overdue_vehicles(dataset.services, dataset.addresses, as_of)


def rolling_service_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's priority as of each month in which it was serviced."""
    return workshop.compute_monthly_priority(Dataset(spark, data_dir).services)


def owner_at_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each service to the vehicle's owner as of the service date."""
    dataset = Dataset(spark, data_dir)
    return workshop.join_services_to_owners(dataset.services, dataset.sales)


def service_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute service retention by monthly sales cohort and year of ownership."""
    dataset = Dataset(spark, data_dir)
    return workshop.compute_retention_cohorts(dataset.sales, dataset.services)


def approx_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct vehicles serviced per month and trailing year."""
    return workshop.estimate_active_vehicles(Dataset(spark, data_dir).services)
