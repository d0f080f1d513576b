"""Tests for the data retention job. All customer data is synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forecourt.identity.master import build_master, master_table
from forecourt.operators.mapping import STANDARD_MAPPING
from forecourt.plans import retention
from forecourt.plans.incremental import load_new_rows, upsert_customers
from forecourt.plans.transformation import (
    rejected_rows_table,
    transform_all,
    validate_all,
)
from forecourt.sources.warehouse import Table
from forecourt.streaming.loads import current_addresses_table
from tests.builders import write_raw
from tests.support import settings, get_shuffle_keys

CUT_OFF = datetime(2023, 1, 1)
OLD = datetime(2022, 12, 31, 23, 59, 59, 999999)
GONE = 7770001
ACTIVE = 2
UNDATED = 3
UNKNOWN = 7770004
NOTE = '{"customer_id":2, pasted} ' * 3
RAW_ROWS = {
    "customers_raw": [
        (GONE, "Expired", None, OLD),
        (GONE, "Expired" * 40, None, None),
        (ACTIVE, "Ana", None, OLD),
        (UNDATED, "Budi", None, None),
        (None, "Cici", None, OLD),
    ],
    "customer_addresses": [
        (1, GONE, "Expired Road", None, None, OLD),
        (2, ACTIVE, "High St", None, None, OLD),
    ],
    "sales_raw": [
        ("V1", GONE, "Zeta", None, "5", OLD),
        ("V2", UNKNOWN, NOTE, None, "5", OLD),
    ],
    "after_sales_raw": [
        ("T1", "V1", GONE, None, None, "Tyres", OLD),
        ("T2", "V1", ACTIVE, None, None, "Oil", CUT_OFF),
    ],
}
REJECTED_RECORDS = [
    (
        "customers_raw",
        "a",
        1,
        "bad_time",
        "created_at",
        "?",
        ["name", "id"],
        ["Expired", f" {GONE}.0"],
    ),
    (
        "customer_addresses",
        "b",
        2,
        "extra_field",
        None,
        None,
        ["id", "customer_id"],
        ["9", str(ACTIVE), "Low St"],
    ),
    (
        "customer_addresses",
        "c",
        3,
        "extra_field",
        None,
        None,
        ["city"],
        ["Solo", "Side St"],
    ),
    (
        "sales_raw",
        "a",
        4,
        "too_long",
        "vin",
        "V9",
        ["customer_id", "vin"],
        [str(GONE), "V9"],
    ),
    (
        "sales_raw",
        "a",
        5,
        "bad_integer",
        "customer_id",
        f"{GONE}.",
        ["customer_id", "vin"],
        [f"{GONE}.", "V8"],
    ),
]


@pytest.fixture
def folder(tmp_path):
    for name, rows in RAW_ROWS.items():
        write_raw(tmp_path / f"{name}.parquet", name, rows)
    return tmp_path


def store_raw_and_clean(warehouse, source_dir):
    for name in RAW_ROWS:
        warehouse.raw(name).replace(
            warehouse.spark.read.parquet(str(source_dir / f"{name}.parquet"))
        )
    transform_all(warehouse, STANDARD_MAPPING)


def assert_expired_customer_purged(warehouse):
    contents = str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in Path(warehouse.root.path).rglob("*.parquet")
        ]
    )
    assert "Ana" in contents and "Expired" not in contents and "777000" not in contents


def test_purge_does_not_shuffle_raw_or_clean_tables(
    spark, warehouse, folder, monkeypatch
):
    store_raw_and_clean(warehouse, folder)
    shuffle_keys, original_replace = [], Table.replace

    def capture_shuffle_keys(table, df):
        if Path(table.folder.path).parent.name in ("raw", "clean"):
            shuffle_keys.append(get_shuffle_keys(df))
        return original_replace(table, df)

    monkeypatch.setattr(Table, "replace", capture_shuffle_keys)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert retention.purge_expired_customers(warehouse, CUT_OFF) == 2
    assert shuffle_keys == [[]] * 8


def test_purge_succeeds_when_customer_ids_exceed_broadcast_limit(
    spark, warehouse, folder, monkeypatch
):
    store_raw_and_clean(warehouse, folder)
    monkeypatch.setattr(retention, "BROADCAST_NUMBERS", 1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert retention.purge_expired_customers(warehouse, CUT_OFF) == 2
    assert_expired_customer_purged(warehouse)
