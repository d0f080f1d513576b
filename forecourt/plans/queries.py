"""End-to-end runs of the batch jobs on a :class:`~forecourt.dataset.Dataset`, each writing to a scratch warehouse."""

from contextlib import suppress
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.dataset import Dataset
from forecourt.functions.dates import timestamp_literal
from forecourt.functions.prices import parse_price_with_comma_fallback
from forecourt.functions.vins import standardize_vin
from forecourt.operators.frames import union_all
from forecourt.operators.mapping import PRICE_RULE, STANDARD_MAPPING, ColumnMapping
from forecourt.operators.transform import PairTransform
from forecourt.plans import incremental, mart_updates, retention, transformation
from forecourt.schemas import ADDRESSES_RAW, CUSTOMERS_RAW, MAPPING_TABLE, RAW_TABLES
from forecourt.session import materialize, run_concurrently
from forecourt.sources.warehouse import Warehouse


def _open_dataset_and_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[Dataset, Warehouse]:
    return Dataset(spark, data_dir), Warehouse.scratch(spark)


def _refresh_and_read(
    dataset: Dataset, mapping: ColumnMapping, source: str, destination: str
) -> DataFrame:
    warehouse = Warehouse.scratch(dataset.spark)
    transformation.transform_pair(
        warehouse, mapping, source, destination, "FULL", read_raw=dataset.raw
    )
    return warehouse.clean(destination).read()


def transform_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the Customers table."""
    dataset = Dataset(spark, data_dir)
    return _refresh_and_read(dataset, dataset.mapping(), "customers_raw", "Customers")


def transform_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the CustomerAddresses table."""
    dataset = Dataset(spark, data_dir)
    return _refresh_and_read(
        dataset, dataset.mapping(), "customer_addresses", "CustomerAddresses"
    )


def transform_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the Sales table."""
    dataset = Dataset(spark, data_dir)
    return _refresh_and_read(dataset, dataset.mapping(), "sales_raw", "Sales")


def transform_after_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the AfterSales table."""
    dataset = Dataset(spark, data_dir)
    return _refresh_and_read(
        dataset, dataset.mapping(), "after_sales_raw", "AfterSales"
    )


def transform_typed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the SalesArchive table, which stores dates and prices in several data types."""
    dataset = Dataset(spark, data_dir)
    return _refresh_and_read(dataset, dataset.mapping(), "sales_raw", "SalesArchive")


def custom_rule_vin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the custom VIN rule, then refresh and return the ServiceVins table, whose mapping references it."""
    dataset = Dataset(spark, data_dir)
    mapping = dataset.mapping().with_rules({"standardize_vin": standardize_vin})
    return _refresh_and_read(dataset, mapping, "after_sales_raw", "ServiceVins")


def transform_two_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the VehicleEvents table, which is loaded from both sales and service records."""
    dataset, warehouse = _open_dataset_and_warehouse(spark, data_dir)
    transformation.transform_all(
        warehouse,
        dataset.mapping().only(destination="VehicleEvents"),
        read_raw=dataset.raw,
    )
    return warehouse.clean("VehicleEvents").read()


def transform_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every mapped table and return the loaded, rejected and populated row counts per destination column."""
    dataset, warehouse = _open_dataset_and_warehouse(spark, data_dir)
    reports = transformation.transform_all(
        warehouse, dataset.mapping(), read_raw=dataset.raw
    )
    return transformation.summarize_loads(warehouse, reports.values())


def transform_append(
    spark: SparkSession, data_dir: str, initial_cutoff: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Run a full load of the older invoices, append all invoices, and return the Sales table including duplicates."""
    dataset, warehouse = _open_dataset_and_warehouse(spark, data_dir)
    pair_mapping = dataset.mapping().only("sales_raw", "Sales")

    def read_before_cutoff(source: str) -> DataFrame:
        return dataset.raw(source).filter(
            F.col("created_at") < timestamp_literal(initial_cutoff)
        )

    transformation.transform_all(
        warehouse, pair_mapping, "full", read_raw=read_before_cutoff
    )
    transformation.transform_all(warehouse, pair_mapping, "delta", read_raw=dataset.raw)
    return warehouse.clean("Sales").read()


def transform_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all raw rows against the mapping and return those that would be rejected."""
    dataset, warehouse = _open_dataset_and_warehouse(spark, data_dir)
    return transformation.validate_all(warehouse, dataset.mapping(), dataset.raw).drop(
        "source_row"
    )


def incremental_load_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load AfterSales in three increments, rerunning the second, and return it with each row's load number."""
    dataset, warehouse = _open_dataset_and_warehouse(spark, data_dir)
    pair_mapping = dataset.mapping().only("after_sales_raw", "AfterSales")
    for cutoff in (
        datetime(2025, 1, 1),
        datetime(2025, 12, 1),
        datetime(2025, 12, 1),
        None,
    ):
        incremental.load_new_rows(
            warehouse, dataset.raw("after_sales_raw"), pair_mapping, before=cutoff
        )
    return warehouse.clean("AfterSales").read(incremental.LOAD_NO)
