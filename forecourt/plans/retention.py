"""Retention job: delete long-inactive customers from every layer and unlink their sales and services."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import timestamp_literal
from forecourt.identity.master import (
    MASTER_IDS_TABLE,
    MASTER_SOURCES,
    build_master,
    master_table,
)
from forecourt.operators.frames import column, filter_not_null, empty_like, union_all
from forecourt.operators.mapping import STANDARD_MAPPING, ColumnMapping
from forecourt.plans.incremental import (
    LOADED_AHEAD,
    REJECTED_AHEAD,
    current_customers_table,
    get_ahead_of_watermark_tables,
)
from forecourt.plans.landing import rejected_records_table
from forecourt.plans.marts import refresh_after_sales_mart
from forecourt.plans.transformation import rejected_rows_table, validation_rejects_table
from forecourt.schemas import AFTER_SALES_MART, SALES_MART
from forecourt.session import run_concurrently
from forecourt.sources.warehouse import Table, Warehouse
from forecourt.streaming.loads import current_addresses_table, rejected_arrivals_table

PurgeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# The customer ID column of each raw table, and the tables that hold personal data.
CUSTOMER_ID_COLUMNS = {
    "customers_raw": "id",
    "customer_addresses": "customer_id",
    "sales_raw": "customer_id",
    "after_sales_raw": "customer_id",
}
PII_TABLES = ("customers_raw", "customer_addresses")
# Broadcast up to this many expired IDs to avoid shuffling the tables. Larger sets use a regular join.
BROADCAST_NUMBERS = 4_000_000


def purge_expired_customers(
    warehouse: Warehouse, before: datetime, mapping: ColumnMapping = STANDARD_MAPPING
) -> int:
    """Purge customer IDs whose latest record across the raw tables predates ``before``, and return their count.

    This covers the raw tables, the mapping's clean tables that have a customer ID, the quarantine tables of both
    layers, the after-sales mart and the master layer, including the previous snapshot of each. It also covers
    incremental load state and every version of the current customers and addresses. The pending IDs are persisted
    until the purge finishes, so rerunning an interrupted purge completes it.
    """
    pending_table = Table(warehouse.progress("retention") / "pending")
    expired_ids = _expired(warehouse, before)
    count = pending_table.replace(
        expired_ids.union(pending_table.read()).distinct()
        if pending_table.exists()
        else expired_ids
    )
    if count:
        pending_ids = (
            F.broadcast(pending_table.read())
            if count <= BROADCAST_NUMBERS
            else pending_table.read()
        )
        raw_purges = {
            warehouse.raw(name): partial(_purge_rows, id_col, name in PII_TABLES)
            for name, id_col in CUSTOMER_ID_COLUMNS.items()
        }
        layer_jobs = {
            "derived": partial(_purge_derived, warehouse, mapping, pending_ids),
            "raw": partial(
                _apply_purges,
                warehouse,
                raw_purges | _build_quarantine_purges(warehouse, mapping),
                pending_ids,
            ),
        }
        run_concurrently(warehouse.spark, layer_jobs)
        pending_table.replace(empty_like(expired_ids))
        pending_table.empty_spare_slot()
    return count


def compute_table_stats(
    warehouse: Warehouse, mapping: ColumnMapping = STANDARD_MAPPING
) -> DataFrame:
    """Count rows, distinct customer IDs and null customer IDs for each stored raw table, clean table and mart."""
    tables = [
        (name, warehouse.raw(name), id_col)
        for name, id_col in CUSTOMER_ID_COLUMNS.items()
    ]
    tables += [
        (name, warehouse.clean(name), id_col)
        for name, id_col in _get_clean_customer_id_columns(mapping).items()
    ]
    tables += [
        (name, warehouse.mart(name), None) for name in (SALES_MART, AFTER_SALES_MART)
    ]

    def build_customer_aggs(number: Column) -> list[Column]:
        return [
            F.count_distinct(number).alias("customers_left"),
            F.count_if(number.isNull()).alias("unlinked_rows"),
        ]

    return union_all(
        table.read().agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("rows"),
            *(build_customer_aggs(column(id_col)) if id_col else ()),
        )
        for name, table, id_col in tables
    )


def _get_clean_customer_id_columns(mapping: ColumnMapping) -> dict[str, str]:
    """Return the customer ID column of each destination table that has one."""
    rules = (
        rule
        for rule in mapping.rules
        if CUSTOMER_ID_COLUMNS.get(rule.source_object) == rule.source_column
    )
    return {rule.destination_object: rule.destination_column for rule in rules}


def _expired(warehouse: Warehouse, before: datetime) -> DataFrame:
    activity = union_all(
        warehouse.read_raw(name).select(F.col(id_col).alias("_number"), "created_at")
        for name, id_col in CUSTOMER_ID_COLUMNS.items()
    )
    last_activity = (
        filter_not_null(activity, "_number")
        .groupBy("_number")
        .agg(F.max("created_at").alias("last"))
    )
    return last_activity.filter(F.col("last") < timestamp_literal(before)).select(
        "_number"
    )


def _purge_derived(
    warehouse: Warehouse, mapping: ColumnMapping, numbers: DataFrame
) -> None:
    """Purge the clean tables, then rebuild the after-sales mart and the master layer."""
    _apply_purges(warehouse, _build_clean_purges(warehouse, mapping), numbers)
    refresh_after_sales_mart(warehouse)
    warehouse.after_sales_mart.empty_spare_slot()
    _rebuild_master(warehouse)


def _build_clean_purges(
    warehouse: Warehouse, mapping: ColumnMapping
) -> dict[Table, PurgeFunction]:
    purges = {}
    for name, id_col in _get_clean_customer_id_columns(mapping).items():
        is_personal = any(
            source in PII_TABLES for source in mapping.only(destination=name).sources
        )
        tables = [
            warehouse.clean(name),
            *get_ahead_of_watermark_tables(warehouse, name, LOADED_AHEAD),
        ]
        purges |= dict.fromkeys(tables, partial(_purge_rows, id_col, is_personal))
    for current_table in current_customers_table(warehouse), current_addresses_table(
        warehouse
    ):
        [id_col] = current_table.key
        purges |= dict.fromkeys(
            current_table.parts(), partial(_purge_rows, id_col, True)
        )
    return purges


def _build_quarantine_purges(
    warehouse: Warehouse, mapping: ColumnMapping
) -> dict[Table, PurgeFunction]:
    transform_tables = [validation_rejects_table(warehouse)]
    landing_tables = [rejected_records_table(warehouse)]
    for name in mapping.destinations:
        transform_tables += [
            rejected_rows_table(warehouse, name),
            *get_ahead_of_watermark_tables(warehouse, name, REJECTED_AHEAD),
        ]
    landing_tables += [
        rejected_arrivals_table(warehouse, name) for name in CUSTOMER_ID_COLUMNS
    ]
    purges = dict.fromkeys(transform_tables, _purge_rejects) | dict.fromkeys(
        landing_tables, _purge_rejected_records
    )
    return {table: purge for table, purge in purges.items() if table.exists()}


def _rebuild_master(warehouse: Warehouse) -> None:
    """Rebuild the master layer, as a purged ID may have linked other IDs or supplied their master ID and name."""
    if master_table(warehouse, MASTER_IDS_TABLE).exists():
        for name in build_master(
            warehouse, {name: warehouse.clean(name).read() for name in MASTER_SOURCES}
        ):
            master_table(warehouse, name).empty_spare_slot()


def _apply_purges(
    warehouse: Warehouse, purges: dict[Table, PurgeFunction], numbers: DataFrame
) -> None:
    def purge_table(table: Table) -> None:
        table.replace(purges[table](table.read(), numbers))
        table.empty_spare_slot()

    run_concurrently(
        warehouse.spark,
        {table.folder.path: partial(purge_table, table) for table in purges},
    )


def _flag_expired(rows: DataFrame, number: Column, numbers: DataFrame) -> DataFrame:
    """Add an ``_expired`` column that is null unless the row's customer ID (``number``) is in ``numbers``."""
    return rows.join(numbers.toDF("_expired"), number == F.col("_expired"), "left")


def _purge_rows(
    number: str, is_personal: bool, rows: DataFrame, numbers: DataFrame
) -> DataFrame:
    flagged = _flag_expired(rows, column(number).try_cast("bigint"), numbers)
    not_expired = F.isnull("_expired")
    purged = (
        flagged.filter(not_expired)
        if is_personal
        else flagged.withColumn(number, F.when(not_expired, column(number)))
    )
    return purged.drop("_expired")


def _purge_rejects(rejects: DataFrame, numbers: DataFrame) -> DataFrame:
    """Purge rejected rows stored as JSON. Quotes in string values are escaped, so only the actual ID field matches."""
    id_pattern = F.concat(
        F.lit('([{,]"'),
        _lookup_customer_id_column("source_object"),
        F.lit('":)(-?[0-9]+)'),
    )
    customer_id = F.get(F.regexp_extract_all("source_row", id_pattern, 2), 0).cast(
        "bigint"
    )
    flagged = _flag_expired(rejects, customer_id, numbers)
    redacted_json = F.when(
        F.isnotnull("_expired"),
        F.regexp_replace("source_row", id_pattern, F.lit("$1null")),
    )
    retained = flagged.filter(
        F.isnull("_expired") | ~F.col("source_object").isin(*PII_TABLES)
    )
    return retained.withColumn(
        "source_row", F.coalesce(redacted_json, "source_row")
    ).drop("_expired")


def _purge_rejected_records(records: DataFrame, numbers: DataFrame) -> DataFrame:
    """Purge records rejected at landing, which are stored as string ``fields`` with their source file's ``header``."""
    id_col = _lookup_customer_id_column("table_name")
    not_expired = F.isnull("_expired")
    id_index = F.array_position("header", id_col).cast("int") - 1
    customer_id = F.get("fields", id_index).try_cast("decimal(20,0)").try_cast("bigint")
    flagged = _flag_expired(records, customer_id, numbers)
    redacted_columns = {
        "fields": F.transform(
            "fields", lambda value, i: F.when(not_expired | (i != id_index), value)
        ),
        "raw_value": F.when(
            not_expired | ~F.equal_null("column_name", id_col), F.col("raw_value")
        ),
    }
    return (
        flagged.filter(not_expired | ~F.col("table_name").isin(*PII_TABLES))
        .withColumns(redacted_columns)
        .drop("_expired")
    )


def _lookup_customer_id_column(table_name_col: str) -> Column:
    id_col_by_table = F.create_map(
        *(F.lit(name) for pair in CUSTOMER_ID_COLUMNS.items() for name in pair)
    )
    return F.try_element_at(id_col_by_table, F.col(table_name_col))
