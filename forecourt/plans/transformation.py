"""Transformation job: build the clean tables defined by a mapping, with no table-specific code."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.frames import column, union_all
from forecourt.operators.lenient_dates import with_lenient_dates
from forecourt.operators.mapping import ColumnMapping
from forecourt.operators.transform import (
    PairTransform,
    RawReader,
    TableTransform,
    destination_types,
    rejected_rows,
)
from forecourt.session import CONCURRENT_JOBS, materialize, once, run_concurrently
from forecourt.sources.warehouse import Table, TableError, Warehouse, is_full_refresh

log = logging.getLogger(__name__)


class RejectedRowsError(ValueError):
    """Raised when a strict load finds a row that doesn't conform to the destination schema."""


@dataclass(frozen=True)
class LoadReport:
    destination: str
    rows_loaded: int
    rows_rejected: int


def rejected_rows_table(warehouse: Warehouse, destination: str) -> Table:
    return warehouse.quarantine("transform", destination)


def validation_rejects_table(warehouse: Warehouse) -> Table:
    return warehouse.quarantine("validation", "rejects")


def build_table_transforms(
    read_raw: RawReader, mapping: ColumnMapping
) -> list[TableTransform]:
    """One transform per destination. A rule that needs an absent source column raises here, before any write."""
    raw_tables = {source: read_raw(source) for source in mapping.sources}
    return [
        TableTransform(raw_tables.__getitem__, mapping.only(destination=name))
        for name in mapping.destinations
    ]


def transform_all(
    warehouse: Warehouse,
    mapping: ColumnMapping,
    load_type: str = "FULL",
    *,
    read_raw: RawReader | None = None,
    strict: bool = False,
    lenient_dates: bool = False,
    max_concurrency: int = CONCURRENT_JOBS,
    on_loaded: Callable[[LoadReport], None] = log.info,
) -> dict[str, LoadReport]:
    """Load every destination in the mapping: ``FULL`` overwrites data and schema, any other load type appends.

    Raw tables are read with ``read_raw``, which defaults to the warehouse's reader. Rejected rows are quarantined; with
    ``strict``, any rejected row fails the job instead. Strict failures, invalid mappings and schema mismatches on append
    all raise before anything is written. With ``lenient_dates``, dates in unlisted formats get a best-effort parse.
    """
    read_raw = read_raw or warehouse.read_raw
    if lenient_dates:
        read_raw, mapping = with_lenient_dates(read_raw, mapping)
    transforms = build_table_transforms(read_raw, mapping)
    tables = {
        t.destination: warehouse.clean(t.destination, t.lengths) for t in transforms
    }

    def write(table: Table, df: DataFrame) -> int:
        return table.replace(df) if is_full_refresh(load_type) else table.append(df)

    if not is_full_refresh(load_type):
        for transform in transforms:
            tables[transform.destination].check_append(transform.accepted())

    @once
    def get_rejects() -> DataFrame:
        """Find the rejected rows for all destinations in one scan per source, while accepted rows are being written."""
        rejects = _union_rejected_rows(transforms)
        return (
            materialize(rejects.hint("rebalance")) if len(transforms) > 1 else rejects
        )

    if strict:
        _raise_if_rejected(get_rejects())

    def load(transform: TableTransform) -> LoadReport:
        name = transform.destination
        matches_destination = F.col("destination_object") == name
        writes = {
            "rows_loaded": lambda: write(tables[name], transform.accepted()),
            "rows_rejected": lambda: write(
                rejected_rows_table(warehouse, name),
                get_rejects().filter(matches_destination),
            ),
        }
        report = LoadReport(name, **run_concurrently(warehouse.spark, writes))
        on_loaded(report)
        return report

    return run_concurrently(
        warehouse.spark,
        {t.destination: partial(load, t) for t in transforms},
        max_concurrency,
    )


def transform_pair(
    warehouse: Warehouse,
    mapping: ColumnMapping,
    source: str,
    destination: str,
    load_type: str = "FULL",
    *,
    read_raw: RawReader | None = None,
    strict: bool = False,
) -> LoadReport:
    """Load one destination from one source using :func:`transform_all`."""
    pair_mapping = mapping.only(source, destination)
    return transform_all(
        warehouse, pair_mapping, load_type, read_raw=read_raw, strict=strict
    )[destination]


def append_batch(
    warehouse: Warehouse, transform: PairTransform, batch_id: int
) -> LoadReport:
    """Append a batch to a clean table and its quarantine. Idempotent: reusing a batch ID replaces that batch."""
    name = transform.destination
    writes = {
        "rows_loaded": partial(
            warehouse.clean(name).append_batch, transform.accepted(), batch_id
        ),
        "rows_rejected": partial(
            rejected_rows_table(warehouse, name).append_batch,
            transform.rejected(),
            batch_id,
        ),
    }
    report = LoadReport(name, **run_concurrently(warehouse.spark, writes))
    log.info(report)
    return report


def validate_all(
    warehouse: Warehouse, mapping: ColumnMapping, read_raw: RawReader | None = None
) -> DataFrame:
    """Store and return the rows a load would reject, each with its full source row, without loading anything."""
    table = validation_rejects_table(warehouse)
    table.replace(
        _union_rejected_rows(
            build_table_transforms(read_raw or warehouse.read_raw, mapping)
        )
    )
    return table.read()


def reload_for_mapping(
    warehouse: Warehouse, mapping: ColumnMapping, read_raw: RawReader | None = None
) -> list[str]:
    """Fully refresh the destinations of a revised mapping, and return those where an append would have failed."""
    incompatible = []
    for transform in build_table_transforms(read_raw or warehouse.read_raw, mapping):
        try:
            warehouse.clean(transform.destination).check_append(transform.accepted())
        except TableError as error:
            log.warning("%s; replacing its rows and schema instead", error)
            incompatible.append(transform.destination)
    transform_all(warehouse, mapping, "FULL", read_raw=read_raw)
    return incompatible


def summarize_loads(warehouse: Warehouse, reports: Iterable[LoadReport]) -> DataFrame:
    """Return one row per loaded column, with its non-null count and its table's loaded and rejected row counts."""
    return union_all(
        _count_non_nulls(warehouse.clean(report.destination).read()).select(
            F.lit(report.destination).alias("destination_object"),
            "destination_column",
            F.lit(report.rows_loaded).cast("bigint").alias("rows_loaded"),
            F.lit(report.rows_rejected).cast("bigint").alias("rows_rejected"),
            "non_null_count",
        )
        for report in reports
    )


def summarize_column_changes(
    warehouse: Warehouse, old_mapping: ColumnMapping, new_mapping: ColumnMapping
) -> DataFrame:
    """Report one destination's schema changes under a revised mapping, with each column's current non-null count."""
    [destination] = new_mapping.destinations
    old_types, new_types = (
        {name: dtype.name for name, dtype in destination_types(mapping).items()}
        for mapping in (old_mapping, new_mapping)
    )
    column_summaries = (
        F.struct(
            F.lit(name).alias("destination_column"),
            F.lit(old_types.get(name)).cast("string").alias("old_type"),
            F.lit(new_types.get(name)).cast("string").alias("new_type"),
            F.lit(
                _classify_column_change(old_types.get(name), new_types.get(name))
            ).alias("outcome"),
            F.count("*").alias("row_count"),
            (F.count(column(name)) if name in new_types else F.lit(None)).alias(
                "non_null_count"
            ),
        )
        for name in old_types | new_types
    )
    return (
        warehouse.clean(destination).read().select(F.inline(F.array(*column_summaries)))
    )


def _classify_column_change(old_type: str | None, new_type: str | None) -> str:
    if old_type is None:
        return "added"
    if new_type is None:
        return "dropped"
    return "kept" if old_type == new_type else "retyped"


def _count_non_nulls(df: DataFrame) -> DataFrame:
    counts = df.select(*(F.count(column(name)).alias(name) for name in df.columns))
    return counts.unpivot([], None, "destination_column", "non_null_count")


def _union_rejected_rows(transforms: list[TableTransform]) -> DataFrame:
    return rejected_rows([pair for transform in transforms for pair in transform.pairs])


def _raise_if_rejected(rejects: DataFrame) -> None:
    example = rejects.first()
    if example is not None:
        raise RejectedRowsError(
            f"{example.destination_object}.{example.destination_column}: {example.reason} in {example.source_row}"
        )
