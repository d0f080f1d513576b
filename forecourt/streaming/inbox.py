"""Registry of named streams that read their input from an inbox folder."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from forecourt.plans.landing import CSV, Source
from forecourt.plans.mapping_upload import stored_mapping
from forecourt.schemas import ADDRESSES_RAW, RAW_TABLES
from forecourt.sources.folders import Folder
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming import loads, marts, monitors
from forecourt.streaming.runner import Stream, read_parquet_stream


@dataclass(frozen=True)
class Inbox:
    """An input folder with one Parquet subfolder per raw table, plus ``address_files`` for delimited files."""

    folder: Folder

    def rows(self, table: str) -> DataFrame:
        return read_parquet_stream(
            self.folder.spark, (self.folder / table).path, RAW_TABLES[table].schema
        )

    def address_files(self) -> Source:
        return Source(ADDRESSES_RAW, (self.folder / "address_files").path, CSV)


def _transform_sales(warehouse: Warehouse, inbox: Inbox) -> Stream:
    mapping = stored_mapping(warehouse).only("sales_raw", "Sales")
    return loads.transform_rows(warehouse, mapping, inbox.rows("sales_raw"))


def _after_sales_mart(warehouse: Warehouse, inbox: Inbox) -> Stream:
    customers, addresses = (
        warehouse.clean(name).read() for name in ("Customers", "CustomerAddresses")
    )
    return marts.keep_after_sales_mart(
        warehouse, customers, addresses, inbox.rows("after_sales_raw")
    )


def _first_service(warehouse: Warehouse, inbox: Inbox) -> Stream:
    return monitors.track_first_services(
        warehouse, inbox.rows("sales_raw"), inbox.rows("after_sales_raw")
    )


def _bind_source_table(
    job: Callable[[Warehouse, DataFrame], Stream], table: str
) -> Callable[[Warehouse, Inbox], Stream]:
    return lambda warehouse, inbox: job(warehouse, inbox.rows(table))


STREAMS: dict[str, Callable[[Warehouse, Inbox], Stream]] = {
    "land-address-files": lambda warehouse, inbox: loads.land_folder(
        warehouse, inbox.address_files()
    ),
    "transform-sales": _transform_sales,
    "drop-repeats": _bind_source_table(loads.append_unseen_services, "after_sales_raw"),
    "current-address": _bind_source_table(
        loads.track_current_addresses, "customer_addresses"
    ),
    "sales-mart": _bind_source_table(marts.keep_sales_mart, "sales_raw"),
    "after-sales-mart": _after_sales_mart,
    "priority-alerts": _bind_source_table(
        monitors.raise_priority_alerts, "after_sales_raw"
    ),
    "first-service": _first_service,
    "intake-quality": _bind_source_table(monitors.monitor_intake, "sales_raw"),
}
