"""Queries that run the data quality checks on a :class:`~forecourt.dataset.Dataset`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.dataset import Dataset
from forecourt.functions.text import cleanse
from forecourt.operators.frames import union_all
from forecourt.operators.mapping import STANDARD_MAPPING
from forecourt.plans.transformation import rejected_rows_table, transform_all
from forecourt.quality import (
    addresses,
    deliveries,
    integrity,
    mapping_checks,
    profile,
    spellings,
    values,
)
from forecourt.sources.warehouse import Warehouse


def _read_date_columns(dataset: Dataset) -> dict[str, DataFrame]:
    table_by_column = {
        "dob": "customers_raw",
        "invoice_date": "sales_raw",
        "service_date": "after_sales_raw",
    }
    return {name: dataset.raw(table) for name, table in table_by_column.items()}


def cleanse_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw addresses with text trimmed and junk placeholders replaced by null."""
    raw_addresses = Dataset(spark, data_dir).raw("customer_addresses")
    return raw_addresses.select(
        "id",
        *(cleanse(F.col(name)).alias(name) for name in ("address", "city", "province"))
    )


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect which standard format parses each service date."""
    return values.detect_date_formats(
        Dataset(spark, data_dir).raw("after_sales_raw"), "service_date"
    )


def repair_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the result of applying the full date rule to every birth, invoice and service date."""
    return values.classify_date_repairs(_read_date_columns(Dataset(spark, data_dir)))


def repair_dates_free_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply lenient parsing to dates that the date rule cannot parse."""
    return values.infer_unparsed_dates(_read_date_columns(Dataset(spark, data_dir)))


def ambiguous_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that may be booked in the wrong month because day and month could be swapped."""
    return values.find_ambiguous_invoice_dates(
        Dataset(spark, data_dir).raw("sales_raw")
    )


def standardize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each price string into an amount using the price rule."""
    return values.parse_price_amounts(Dataset(spark, data_dir).raw("sales_raw"))


def standardize_prices_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which prices would be recovered or changed by parsing with a decimal comma."""
    return values.compare_price_notations(
        Dataset(spark, data_dir).raw("sales_raw"), decimal_mark=","
    )


def resolve_mapping_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the active mapping against the raw table schemas."""
    dataset = Dataset(spark, data_dir)
    return mapping_checks.resolve_rules(
        dataset.mapping_rows(),
        {name: dataset.as_stored(name) for name in dataset.raw_names},
    )


def suggest_mapping_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a draft mapping from the values in the raw tables."""
    return mapping_checks.suggest_rules(Dataset(spark, data_dir).raw_tables())


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column for nulls, distinct values, junk, padding and length."""
    return profile.profile_columns(Dataset(spark, data_dir).raw_tables())


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fleet customers and placeholder VINs that account for at least 0.1% of services."""
    keys = {"CustomerID": F.col("CustomerID"), "Vin": F.upper("Vin")}
    return profile.find_heavy_hitters(Dataset(spark, data_dir).services, keys)


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the data entry lag of each month's sales and services."""
    dataset = Dataset(spark, data_dir)
    return profile.compute_entry_lags(dataset.sales, dataset.services)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spelling variants of models, service types and locations that the reports merge."""
    dataset = Dataset(spark, data_dir)
    table_by_column = {
        "Model": dataset.sales,
        "ServiceType": dataset.services,
        "City": dataset.addresses,
        "Province": dataset.addresses,
    }
    return spellings.group_spelling_variants(table_by_column)


def model_name_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for misspelled model names."""
    dataset = Dataset(spark, data_dir)
    return spellings.find_model_typos(dataset.sales, dataset.services)


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses, sales and services with no matching customer."""
    dataset = Dataset(spark, data_dir)
    tables = dataset.clean_tables()
    customers = tables.pop("Customers")
    return integrity.find_orphan_records(
        tables, customers, dataset.raw("customers_raw")
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys in the clean tables."""
    return integrity.find_duplicate_keys(Dataset(spark, data_dir).clean_tables())


def latest_service_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate services, keeping the latest version of each repeated or corrected ticket."""
    return integrity.get_latest_tickets(Dataset(spark, data_dir).services)


def service_sale_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles whose service records conflict with their sales records."""
    dataset = Dataset(spark, data_dir)
    return integrity.find_vehicle_conflicts(dataset.sales, dataset.services)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices priced below one fifth of, or above five times, their model's median."""
    return integrity.find_price_outliers(Dataset(spark, data_dir).sales, factor=5)


def province_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses whose province is probably wrong, which splits a city across groups in the regional report."""
    return addresses.find_province_mismatches(Dataset(spark, data_dir).addresses)
