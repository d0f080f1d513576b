"""Tests for the data marts, in-place updates and incremental loads. All customers and vehicles are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from forecourt.operators.frames import literal_frame
from forecourt.operators.mapping import STANDARD_MAPPING
from forecourt.operators.transform import PairTransform
from forecourt.plans import incremental, mart_updates
from forecourt.plans.transformation import transform_all
from forecourt.schemas import AFTER_SALES_MART_SCHEMA, CUSTOMERS_RAW
from forecourt.sources.folders import Folder
from tests.support import assert_rows, collect_row_counts, get_shuffle_keys

JANUARY, FEBRUARY, MARCH = (date(2025, month, 5) for month in (1, 2, 3))
SERVICES_SCHEMA = "CustomerID bigint, Vin string, ServiceDate date, ServiceType string"
MILLION = Decimal(1_000_000)


def sales(spark, *rows):
    scaled_rows = (
        (invoice_date, model, price_millions and price_millions * MILLION)
        for invoice_date, model, price_millions in rows
    )
    return literal_frame(
        spark, scaled_rows, "InvoiceDate date, Model string, Price decimal(15,2)"
    )


def fail_next_progress_commit(monkeypatch):
    """Make the next progress commit fail, simulating a crash just before the job records its progress."""
    original_write_note = Folder.write_note

    def fail_once(folder, name, content):
        if folder.path.endswith("/versions"):
            return original_write_note(folder, name, content)
        monkeypatch.undo()
        raise InterruptedError

    monkeypatch.setattr(Folder, "write_note", fail_once)


def test_after_sales_update_ignores_case_differences_and_preserves_changes_on_rerun(
    spark, warehouse
):
    low, medium = (4, "LOW"), (5, "MED")
    old_rows = [
        ("N/A", "V2", "Ana", None, *low),
        ("2025-01", "v1", "Budi", "A", *low),
        ("N/A", None, "c", "A", 0, "LOW"),
    ]
    new_rows = [
        ("N/A", "V2", "ANA", None, *low),
        ("2025-01", "V1", "Budi", "A", *medium),
        ("N/A", "V1", "c", "A", *medium),
    ]
    old_df, new_df = (
        literal_frame(spark, rows, AFTER_SALES_MART_SCHEMA)
        for rows in (old_rows, new_rows)
    )
    warehouse.after_sales_mart.replace(old_df)
    for _ in range(2):
        changes_df = mart_updates.update_after_sales_mart(warehouse, "1", new_df)
    assert_rows(warehouse.after_sales_mart.read(), new_rows)
    assert_rows(
        changes_df,
        [
            ("2025-01", "V1", "Budi", "A", "update", 4, "LOW", 5, "MED"),
            ("N/A", None, "c", "A", "delete", 0, "LOW", None, None),
            ("N/A", "V1", "c", "A", "insert", None, None, 5, "MED"),
        ],
    )


def test_mart_diff_uses_single_shuffle_that_colocates_months_per_vehicle(spark):
    unchanged_row, old_row, new_row = (
        ("2025-01", vin, "Ana", None, count, "LOW")
        for vin, count in ((None, 0), ("V1", 1), ("V1", 2))
    )
    mart_dfs = (
        literal_frame(spark, [unchanged_row, row], AFTER_SALES_MART_SCHEMA)
        for row in (old_row, new_row)
    )
    diff_df = mart_updates.get_differing_rows(*mart_dfs)
    assert get_shuffle_keys(diff_df) == ["Address, Vin, CustomerName"]
    assert_rows(diff_df, [(old_row, None), (None, new_row)])


def test_incremental_loads_ingest_each_row_exactly_once(spark, warehouse, monkeypatch):
    mapping = STANDARD_MAPPING.only(destination="Customers")
    cutoff = datetime(2025, 1, 1)
    initial_rows = [
        (1, "a", None, datetime(2024, 12, 31, 23, 59, 59, 900000)),
        (2, "b", None, cutoff),
        (3, "c", None, None),
    ]
    all_rows = [
        *initial_rows,
        (3, "c", None, None),
        (4, "d", None, datetime(2025, 2, 1)),
    ]

    def load(rows, before=None):
        raw_df = literal_frame(spark, rows, CUSTOMERS_RAW.schema)
        return incremental.load_new_rows(warehouse, raw_df, mapping, before).rows_loaded

    assert [load(initial_rows, cutoff), load(initial_rows, cutoff)] == [1, 0]
    fail_next_progress_commit(monkeypatch)
    with pytest.raises(InterruptedError):
        load(initial_rows)
    assert [load(initial_rows), load(all_rows), load(all_rows)] == [2, 2, 0]
    stored_df = warehouse.clean("Customers").read("load_no")
    assert_rows(
        stored_df.select("ID", "load_no"), [(1, 1), (2, 2), (3, 2), (3, 3), (4, 3)]
    )


def test_future_timestamps_and_full_refreshes_do_not_lose_or_duplicate_rows(
    spark, warehouse
):
    mapping = STANDARD_MAPPING.only(destination="Customers")
    rows = []

    def append_raw_rows(*timestamps):
        rows.extend(
            (len(rows), name, None, created_at)
            for created_at in timestamps
            for name in ("fits", "x" * 256)
        )
        return literal_frame(spark, rows, CUSTOMERS_RAW.schema)

    def load(raw_df, before=None):
        report = incremental.load_new_rows(warehouse, raw_df, mapping, before)
        assert report.rows_loaded == report.rows_rejected
        return report.rows_loaded

    assert load(append_raw_rows(datetime(2025, 1, 1), datetime(2052, 1, 1))) == 2
    rows.extend(
        [
            (-1, "last moment", None, datetime.max),
            (-2, "last day", None, datetime(9999, 12, 31)),
        ]
    )
    assert load(append_raw_rows()) == 1
    assert (
        load(
            append_raw_rows(datetime(2025, 1, 2), datetime(2025, 3, 1)),
            before=datetime(2025, 2, 1),
        )
        == 1
    )
    transform_all(
        warehouse, mapping, "FULL", read_raw=lambda name: append_raw_rows(None)
    )
    assert load(append_raw_rows(datetime(2025, 2, 2)), before=datetime(2025, 2, 3)) == 1
    assert load(append_raw_rows(datetime(2025, 4, 1), None)) == 2
    assert collect_row_counts(
        warehouse.clean("Customers").read()
    ) == collect_row_counts(PairTransform(append_raw_rows(), mapping).accepted())


def test_upsert_updates_customers_only_from_strictly_newer_rows(spark, warehouse):
    earlier = datetime(2025, 1, 1)
    later = datetime(2025, 1, 2)

    def upsert(*rows):
        customers_df = literal_frame(
            spark, rows, "ID bigint, Name string, Dob date, CreatedAt timestamp_ntz"
        )
        return incremental.upsert_customers(warehouse, customers_df)

    null_timestamp_rows = [(3, "c", None, None), (4, "d", None, None)]
    upsert(
        (1, "a", JANUARY, earlier),
        (2, "b", None, earlier),
        (2, "B", None, earlier),
        *null_timestamp_rows,
    )
    updates = [
        (1, None, None, later),
        (2, "z", None, earlier),
        (3, "z", None, earlier),
        (4, "z", None, None),
    ]
    updates += [(5, "e", None, None), (None, "f", None, later)]
    expected = [
        (1, None, None, later),
        (2, "b", None, earlier),
        (3, "z", None, earlier),
        (4, "d", None, None),
        updates[4],
    ]
    outcomes = ["updated", "kept", "updated", "kept", "inserted"]
    assert_rows(
        upsert(*updates), [(*row, outcome) for row, outcome in zip(expected, outcomes)]
    )
    assert_rows(warehouse.quarantine("merge", "CurrentCustomers").read(), [updates[5]])
    assert_rows(upsert(*updates), [(*row, "kept") for row in expected])
