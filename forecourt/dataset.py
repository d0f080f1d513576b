"""Input tables for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.operators.mapping import RULE_SCHEMA, STANDARD_MAPPING, ColumnMapping
from forecourt.operators.transform import clean
from forecourt.schemas import RAW_TABLES
from forecourt.session import tune_session
from forecourt.sources.folders import Folder
from forecourt.sources.warehouse import Warehouse


class Dataset:
    """Reader for a directory of ``<name>.parquet`` tables, or a warehouse populated by the daily run.

    A Parquet directory holds the four raw tables, ``column_mapping``, and the packed file drops ``workbook_files``,
    ``address_files`` and ``mapping_files``; only the tables a query reads need to exist. Its clean tables are
    computed on read using the standard mapping. A warehouse has its own mapping and clean tables, but no file drops.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = tune_session(spark)
        self.folder = Folder(spark, folder)
        self.warehouse = Warehouse(spark, folder) if self.folder.has("raw") else None

    def path(self, name: str) -> str:
        return (self.folder / f"{name}.parquet").path

    @property
    def raw_names(self) -> list[str]:
        return (self.folder / "raw").names() if self.warehouse else list(RAW_TABLES)

    def as_stored(self, name: str) -> DataFrame:
        """Read a raw table using the schema stored in its files."""
        return (
            self.warehouse.read_raw(name)
            if self.warehouse
            else self.spark.read.parquet(self.path(name))
        )

    def raw(self, name: str) -> DataFrame:
        """Read a raw table using its declared schema, if it has one."""
        if name not in RAW_TABLES:
            return self.as_stored(name)
        if self.warehouse:
            return self.as_stored(name).select(RAW_TABLES[name].column_names)
        return self.spark.read.schema(RAW_TABLES[name].schema).parquet(self.path(name))

    def raw_tables(self) -> dict[str, DataFrame]:
        return {name: self.raw(name) for name in RAW_TABLES}

    def mapping_rows(self) -> DataFrame:
        if self.warehouse:
            return (
                self.warehouse.mapping.read()
                .drop("ID")
                .toDF(*StructType.fromDDL(RULE_SCHEMA).names)
            )
        return self.spark.read.schema(RULE_SCHEMA).parquet(self.path("column_mapping"))

    def mapping(self) -> ColumnMapping:
        return ColumnMapping.from_frame(self.mapping_rows())

    def clean(self, name: str) -> DataFrame:
        if self.warehouse:
            return self.warehouse.clean(name).read()
        [source] = STANDARD_MAPPING.only(destination=name).sources
        return clean(self.raw(source), name)

    def clean_tables(self) -> dict[str, DataFrame]:
        return {name: self.clean(name) for name in STANDARD_MAPPING.destinations}

    @property
    def customers(self) -> DataFrame:
        return self.clean("Customers")

    @property
    def addresses(self) -> DataFrame:
        return self.clean("CustomerAddresses")

    @property
    def sales(self) -> DataFrame:
        return self.clean("Sales")

    @property
    def services(self) -> DataFrame:
        return self.clean("AfterSales")
