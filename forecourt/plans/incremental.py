"""Idempotent incremental loads into the clean tables."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import timestamp_literal
from forecourt.operators.frames import filter_not_null, latest
from forecourt.operators.mapping import ColumnMapping
from forecourt.operators.transform import PairTransform
from forecourt.plans.transformation import LoadReport, rejected_rows_table
from forecourt.session import run_concurrently
from forecourt.sources.folders import Folder
from forecourt.sources.keyed import KeyedTable
from forecourt.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

LOAD_NO = "load_no"
LOADED_AHEAD = "loaded ahead"
REJECTED_AHEAD = "rejected ahead"


def load_new_rows(
    warehouse: Warehouse,
    raw_df: DataFrame,
    pair_mapping: ColumnMapping,
    before: datetime | None = None,
) -> LoadReport:
    """Append unprocessed raw rows as the next batch, using a watermark on ``created_at``.

    A load covers rows created before the cutoff ``before``, or the whole table if none is given. Only an explicit
    cutoff advances the watermark, because timestamps in the data may be far in the future. Later loads skip rows
    behind the watermark. Rows loaded ahead of it are kept as state until a cutoff passes them, so providing one keeps
    loads small.

    A full refresh resets the load number and leaves all of its rows ahead of the watermark. A load that fails before
    recording its progress is overwritten by the next one.
    """
    [destination] = pair_mapping.destinations
    clean_table = warehouse.clean(destination)
    quarantine_table = rejected_rows_table(warehouse, destination)
    clean_table.create_for(PairTransform(raw_df, pair_mapping).accepted())
    progress_dir = _progress_folder(warehouse, destination).part(
        "version", clean_table.version()
    )
    loads_dir = progress_dir / "loads"
    load_no = len(loads_dir.names()) + 1
    watermark = (
        datetime.fromisoformat(loads_dir.read_note(str(load_no - 1)))
        if load_no > 1
        else datetime.min
    )
    if before is not None and before <= watermark:
        return LoadReport(destination, 0, 0)

    def is_created_before(cutoff: datetime) -> Column:
        return F.isnotnull("created_at") & (
            F.col("created_at") < timestamp_literal(cutoff)
        )

    candidates_df = (
        raw_df
        if watermark == datetime.min
        else raw_df.filter(~is_created_before(watermark))
    )
    transform = PairTransform(
        (
            candidates_df
            if before is None
            else candidates_df.filter(is_created_before(before))
        ),
        pair_mapping,
    )
    append_rows = partial(
        _append_new_rows, load_no=load_no, is_settled=before is not None
    )
    writes = {
        "rows_loaded": partial(
            append_rows, clean_table, transform.accepted(), progress_dir / LOADED_AHEAD
        ),
        "rows_rejected": partial(
            append_rows,
            quarantine_table,
            transform.rejected(),
            progress_dir / REJECTED_AHEAD,
        ),
    }
    report = LoadReport(destination, **run_concurrently(warehouse.spark, writes))
    loads_dir.write_note(str(load_no), (before or watermark).isoformat())
    log.info(report)
    return report


def get_ahead_of_watermark_tables(
    warehouse: Warehouse, destination: str, kind: str
) -> list[Table]:
    """Return the :data:`LOADED_AHEAD` or :data:`REJECTED_AHEAD` state tables for all versions of a destination."""
    progress_dir = _progress_folder(warehouse, destination)
    state_dirs = (
        progress_dir.part("version", version) / kind
        for version in progress_dir.part_values("version")
    )
    tables = (
        Table(state_dir.part("turn", slot))
        for state_dir in state_dirs
        for slot in state_dir.part_values("turn")
    )
    return [table for table in tables if table.exists()]


def _progress_folder(warehouse: Warehouse, destination: str) -> Folder:
    return warehouse.progress("incremental") / destination


def _append_new_rows(
    table: Table, seen: DataFrame, memory: Folder, load_no: int, is_settled: bool
) -> int:
    """Append the ``seen`` rows not already loaded ahead of the watermark, and update the state folder ``memory``."""

    def get_state_table(after_load_no: int) -> Table:
        return Table(memory.part("turn", after_load_no % 2))

    table.create_for(seen)
    if load_no > 1:
        state_df = get_state_table(load_no - 1).read()
    else:
        state_df = table.read(LOAD_NO).filter(F.isnull(LOAD_NO)).drop(LOAD_NO)
    if state_df.isEmpty():
        appended_count = table.append_batch(seen, load_no)
    else:
        appended_count = table.append_batch(seen.exceptAll(state_df), load_no)
        state_df = state_df.exceptAll(seen) if is_settled else state_df
    get_state_table(load_no).replace(
        state_df if is_settled else state_df.union(table.read_batch(load_no))
    )
    return appended_count


def current_customers_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse.clean("CurrentCustomers").folder, ["ID"])


def upsert_customers(warehouse: Warehouse, customers_df: DataFrame) -> DataFrame:
    """Upsert Customers rows into CurrentCustomers by ID and return the table with each row's ``outcome``.

    The latest row for a new ID is inserted. For an existing ID, it replaces the entire stored row, but only if its
    ``CreatedAt`` is strictly later. Rows with a null ID are quarantined.
    """
    table = current_customers_table(warehouse)
    version = table.next_version()
    changes_df = latest(
        filter_not_null(customers_df, "ID"), ["ID"], by=["CreatedAt", "Name", "Dob"]
    )
    outcome = F.lit("inserted")
    if version > 0:
        existing_df = table.read().select("ID", F.struct("CreatedAt").alias("stored"))
        # Compare as structs so that a null timestamp is treated as the earliest.
        is_newer = F.struct("CreatedAt") > F.col("stored")
        changes_df = changes_df.join(existing_df, "ID", "left").filter(
            F.isnull("stored") | is_newer
        )
        outcome = F.when(F.isnull("stored"), outcome).otherwise("updated")
    changes_df = changes_df.select(
        "ID", "Name", "Dob", "CreatedAt", outcome.alias("outcome")
    )
    quarantine_table = warehouse.quarantine("merge", "CurrentCustomers")
    writes = {
        "merged": partial(table.upsert, changes_df, version),
        "set aside": partial(
            quarantine_table.append_batch, customers_df.filter(F.isnull("ID")), version
        ),
    }
    run_concurrently(warehouse.spark, writes)
    merge_outcome = F.when(F.col("version") == version, F.col("outcome")).otherwise(
        "kept"
    )
    return (
        table.read(with_version=True)
        .withColumn("outcome", merge_outcome)
        .drop("version")
    )
