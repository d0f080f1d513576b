"""Queries that replay a :class:`~forecourt.dataset.Dataset` through each stream in micro-batches, with one restart."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.dataset import Dataset
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming import loads, marts, monitors
from forecourt.streaming.runner import replay


def stream_transform_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the invoice stream and return the Sales table."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(
            loads.transform_rows, warehouse, data.mapping().only("sales_raw", "Sales")
        ),
        data.raw("sales_raw"),
    )
    return warehouse.clean("Sales").read()


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the service ticket stream and return the AfterSales table."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(loads.append_unseen_services, warehouse), data.raw("after_sales_raw")
    )
    return warehouse.clean("AfterSales").read()


def stream_current_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream address records and return each customer's current address."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(loads.track_current_addresses, warehouse),
        data.raw("customer_addresses"),
    )
    return loads.current_addresses_table(warehouse).read()


def stream_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the sales mart from the invoice stream and return it."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(partial(marts.keep_sales_mart, warehouse), data.raw("sales_raw"))
    return warehouse.sales_mart.read()


def stream_after_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the after-sales mart from the service ticket stream and return it."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(marts.keep_after_sales_mart, warehouse, data.customers, data.addresses),
        data.raw("after_sales_raw"),
    )
    return marts.StreamingAfterSalesMart(warehouse).read()


def stream_priority_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream service tickets and return the alerts raised when vehicles reach medium and high priority."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(monitors.raise_priority_alerts, warehouse), data.raw("after_sales_raw")
    )
    return monitors.alerts_table(warehouse).read()


def stream_first_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream invoices and service tickets and return each sale's first service within 90 days."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(monitors.track_first_services, warehouse),
        data.raw("sales_raw"),
        data.raw("after_sales_raw"),
    )
    return monitors.first_services_table(warehouse).read()


def stream_intake_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream invoices and return counts of parse failures and rejected rows per entry date."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(partial(monitors.monitor_intake, warehouse), data.raw("sales_raw"))
    return monitors.intake_quality_table(warehouse).read()
