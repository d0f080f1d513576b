"""Streaming loads for the raw and clean layers. None uses a watermark, so late data is never dropped."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.frames import filter_not_null, latest, union_all
from forecourt.operators.landing import (
    check_records,
    file_accounts,
    landed_rows,
    rejected_rows,
)
from forecourt.operators.mapping import ColumnMapping
from forecourt.operators.transform import PairTransform, clean
from forecourt.plans.landing import Source, meant_for, skipped_records
from forecourt.plans.transformation import append_batch
from forecourt.schemas import ADDRESSES_RAW, RawTable
from forecourt.session import run_concurrently, staged
from forecourt.sources.delimited import delimited_records, fragment_records
from forecourt.sources.deliveries import skipped_files, watch_fragments
from forecourt.sources.keyed import KeyedTable
from forecourt.sources.warehouse import Table, Warehouse
from forecourt.streaming.counts import get_before_after_counts, compute_running_counts
from forecourt.streaming.runner import Stream


def land_files(
    warehouse: Warehouse, files_df: DataFrame, table: RawTable = ADDRESSES_RAW
) -> Stream:
    """Append records from a stream of packed files to a raw table, and quarantine rejected records."""
    records = meant_for(delimited_records(files_df), table)
    return Stream(
        records,
        partial(_land_batch, warehouse, table),
        warehouse.progress("streams") / table.name,
    )


def land_folder(warehouse: Warehouse, source: Source) -> Stream:
    """Like :func:`land_files`, but ingest individual delimited files of any size as they arrive in a folder.

    Empty and hidden files are recorded in the file audit table by the first batch that finds them.
    """

    def write_batch(fragments: DataFrame, number: int) -> None:
        records = meant_for(fragment_records(fragments, source.separator), source.table)
        skipped = skipped_files(warehouse.spark, source.folder)
        audit_table = _file_audit_table(warehouse, source.table)
        if audit_table.exists():
            skipped = skipped.join(
                audit_table.read("batch").filter(F.col("batch") < number),
                "file_name",
                "left_anti",
            )
        _land_batch(
            warehouse,
            source.table,
            union_all([records, skipped_records(skipped, source)]),
            number,
        )

    fragments = watch_fragments(warehouse.spark, source.folder, source.separator)
    return Stream(
        fragments, write_batch, warehouse.progress("streams") / source.table.name
    )


def _land_batch(
    warehouse: Warehouse, table: RawTable, records: DataFrame, number: int
) -> None:
    with staged(check_records(records, [table])) as validated_df:
        outputs = {
            "rows": (warehouse.raw(table.name), landed_rows(validated_df, table)),
            "records": (
                rejected_arrivals_table(warehouse, table.name),
                rejected_rows(validated_df),
            ),
            "files": (_file_audit_table(warehouse, table), file_accounts(validated_df)),
        }
        writes = {
            name: partial(target.append_batch, df, number)
            for name, (target, df) in outputs.items()
        }
        run_concurrently(warehouse.spark, writes)


def rejected_arrivals_table(warehouse: Warehouse, table_name: str) -> Table:
    return warehouse.quarantine("arrivals", f"{table_name}_records")


def _file_audit_table(warehouse: Warehouse, table: RawTable) -> Table:
    return warehouse.quarantine("arrivals", f"{table.name}_files")


def transform_rows(warehouse: Warehouse, pair: ColumnMapping, raw: DataFrame) -> Stream:
    """Transform incoming raw rows and append them to the mapping's destination table, quarantining rejected rows."""
    destination = PairTransform(raw, pair).destination
    return Stream(
        raw,
        lambda batch_df, number: append_batch(
            warehouse, PairTransform(batch_df, pair), number
        ),
        warehouse.progress("streams") / destination,
    )


def append_unseen_services(warehouse: Warehouse, raw_services: DataFrame) -> Stream:
    """Clean incoming service tickets, deduplicate them across all batches and append them to AfterSales.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation combines them before
    the shuffle. A row is new if and only if all its occurrences so far are in the current batch.
    """

    def write_batch(batch_df: DataFrame, number: int) -> None:
        new_services = (
            get_before_after_counts(batch_df)
            .filter(F.col("before") == 0)
            .drop("before", "after")
        )
        warehouse.clean("AfterSales").append_batch(new_services, number)

    counts = compute_running_counts(clean(raw_services, "AfterSales"))
    return Stream(counts, write_batch, warehouse.progress("streams") / "AfterSales")


def current_addresses_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse.clean("CurrentAddresses").folder, ["CustomerID"])


def track_current_addresses(warehouse: Warehouse, raw_addresses: DataFrame) -> Stream:
    """Upsert the latest address for each customer, regardless of arrival order."""
    addresses = filter_not_null(
        clean(raw_addresses, "CustomerAddresses"), "CustomerID", "Address"
    )
    cols = ["ID", "Address", "City", "Province"]
    latest_df = latest(addresses, ["CustomerID"], by=["CreatedAt", *cols]).select(
        "CustomerID", *cols, "CreatedAt"
    )
    table = current_addresses_table(warehouse)
    return Stream(
        latest_df, table.upsert, warehouse.progress("streams") / "CurrentAddresses"
    )
