"""Schemas for the raw tables, the mapping table and the two data marts."""

from dataclasses import dataclass
from enum import Enum


class ColumnKind(Enum):
    """Data type of a raw column. Business dates and prices remain strings until a mapping rule parses them."""

    INTEGER = "bigint"
    TIME = "timestamp_ntz"
    TEXT = "string"


@dataclass(frozen=True)
class RawColumn:
    """A raw column. ``size`` is a string's max length in code points, or a timestamp's fractional-second precision."""

    name: str
    kind: ColumnKind
    size: int | None = None


@dataclass(frozen=True)
class RawTable:
    name: str
    columns: tuple[RawColumn, ...]

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column.name} {column.kind.value}" for column in self.columns
        )


CUSTOMERS_RAW = RawTable(
    "customers_raw",
    (
        RawColumn("id", ColumnKind.INTEGER),
        RawColumn("name", ColumnKind.TEXT, 255),
        RawColumn("dob", ColumnKind.TEXT, 50),
        RawColumn("created_at", ColumnKind.TIME, 6),
    ),
)
ADDRESSES_RAW = RawTable(
    "customer_addresses",
    (
        RawColumn("id", ColumnKind.INTEGER),
        RawColumn("customer_id", ColumnKind.INTEGER),
        RawColumn("address", ColumnKind.TEXT, 255),
        RawColumn("city", ColumnKind.TEXT, 50),
        RawColumn("province", ColumnKind.TEXT, 50),
        RawColumn("created_at", ColumnKind.TIME, 6),
    ),
)
SALES_RAW = RawTable(
    "sales_raw",
    (
        RawColumn("vin", ColumnKind.TEXT, 255),
        RawColumn("customer_id", ColumnKind.INTEGER),
        RawColumn("model", ColumnKind.TEXT, 50),
        RawColumn("invoice_date", ColumnKind.TEXT, 50),
        RawColumn("price", ColumnKind.TEXT, 255),
        RawColumn("created_at", ColumnKind.TIME, 2),
    ),
)
SERVICES_RAW = RawTable(
    "after_sales_raw",
    (
        RawColumn("service_ticket", ColumnKind.TEXT, 50),
        RawColumn("vin", ColumnKind.TEXT, 255),
        RawColumn("customer_id", ColumnKind.INTEGER),
        RawColumn("model", ColumnKind.TEXT, 255),
        RawColumn("service_date", ColumnKind.TEXT, 50),
        RawColumn("service_type", ColumnKind.TEXT, 50),
        RawColumn("created_at", ColumnKind.TIME, 6),
    ),
)
RAW_TABLES = {
    table.name: table
    for table in (CUSTOMERS_RAW, ADDRESSES_RAW, SALES_RAW, SERVICES_RAW)
}

MAPPING_TABLE = "TBL_Metadata_System"
MAPPING_SCHEMA = (
    "ID string, SourceObjectName string, DestinationObjectName string, SourceColumn string, "
    "DestinationColumn string, Length int, DestinationDataType string, CustomFunction string"
)

SALES_MART = "DM_SalesReport"
SALES_MART_SCHEMA = "Period string, Class string, Model string, Total decimal(38,6)"

AFTER_SALES_MART = "DM_AfterSalesReport"
AFTER_SALES_KEY = ("Address", "Vin", "Period", "CustomerName")
AFTER_SALES_MART_SCHEMA = "Period string, Vin string, CustomerName string, Address string, CountService int, Priority string"
