"""Build the customer master: one golden record per person, with related rows linked by a master id."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.identity.groups import cluster_identities
from forecourt.operators.frames import filter_not_null, union_all
from forecourt.operators.joins import lookup_join
from forecourt.session import run_concurrently
from forecourt.sources.warehouse import Table, Warehouse

MASTER_TABLE = "CustomerMaster"
MASTER_IDS_TABLE = "MasterIds"
MASTER_SOURCES = ("Customers", "CustomerAddresses", "Sales", "AfterSales")
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)

_ROW_COUNT_COLUMNS = {
    "CustomerAddresses": "address_rows",
    "Sales": "sale_rows",
    "AfterSales": "service_rows",
}


def master_table(warehouse: Warehouse, name: str = MASTER_TABLE) -> Table:
    return Table(warehouse.root / "master" / name)


def build_master(
    warehouse: Warehouse, clean_tables: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Rebuild the ``master`` layer from the four clean tables and return the row count of each table written.

    The layer contains a mapping from customer id to ``master_id`` (the lowest id in its identity cluster); the
    addresses, sales and services with ``master_id`` added (null if unmatched); and the golden records. The clean
    tables are not modified.
    """
    id_mapping = master_table(warehouse, MASTER_IDS_TABLE)
    clusters = cluster_identities(
        clean_tables["Customers"], clean_tables["CustomerAddresses"]
    )
    row_counts = {
        MASTER_IDS_TABLE: id_mapping.replace(
            clusters.toDF("CustomerID", "master_id", "merged_ids")
        )
    }

    def write_with_master_id(name: str) -> int:
        enriched_df = lookup_join(
            clean_tables[name], id_mapping.read().drop("merged_ids"), ["CustomerID"]
        )
        return master_table(warehouse, name).replace(enriched_df)

    row_counts |= run_concurrently(
        warehouse.spark,
        {name: partial(write_with_master_id, name) for name in _ROW_COUNT_COLUMNS},
    )
    customers = lookup_join(
        clean_tables["Customers"].withColumnRenamed("ID", "CustomerID"),
        id_mapping.read(),
        ["CustomerID"],
        "inner",
    )
    related_dfs = (
        master_table(warehouse, name).read().withColumn("table_name", F.lit(name))
        for name in _ROW_COUNT_COLUMNS
    )
    return row_counts | {
        MASTER_TABLE: master_table(warehouse).replace(
            _build_golden_records(union_all([customers, *related_dfs]))
        )
    }


def _build_golden_records(df: DataFrame) -> DataFrame:
    """Return the latest name, non-placeholder birth date and address for each master id, with per-table row counts."""

    def latest_valid(is_valid: Column, *tie_breakers: str) -> Column:
        return F.max(F.when(is_valid, F.struct("CreatedAt", *tie_breakers)))

    latest_address = latest_valid(
        F.isnotnull("Address"), "ID", "Address", "City", "Province"
    )
    return (
        filter_not_null(df, "master_id")
        .groupBy("master_id")
        .agg(
            F.max("merged_ids").alias("merged_ids"),
            latest_valid(F.isnotnull("Name"), "Name")["Name"].alias("name"),
            latest_valid(F.col("Dob") != PLACEHOLDER_BIRTH_DATE, "Dob")["Dob"].alias(
                "dob"
            ),
            *(
                latest_address[field].alias(field.lower())
                for field in ("Address", "City", "Province")
            ),
            *(
                F.count_if(F.col("table_name") == name).alias(count_col)
                for name, count_col in _ROW_COUNT_COLUMNS.items()
            ),
        )
    )
