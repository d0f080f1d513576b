"""Tests for the batch jobs using an embedded database, so no server is required. All rows are synthetic."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from forecourt.operators.frames import literal_frame
from forecourt.operators.mapping import STANDARD_MAPPING, ColumnMapping, ColumnRule
from forecourt.plans import queries
from forecourt.plans.transformation import LoadReport, transform_all, transform_pair
from forecourt.schemas import CUSTOMERS_RAW, SALES_MART_SCHEMA
from forecourt.sources.warehouse import TableError
from tests.support import assert_rows


def test_round_trip_preserves_values(spark, warehouse):
    created_at = datetime(2024, 3, 10, 2, 30)
    raw_rows = [
        (2**63 - 1, " 𠮷 Зорвик", "1/2/1500", created_at),
        (None, None, None, None),
        (-5, "x" * 256, "", datetime.min),
    ]
    warehouse.raw("customers_raw").replace(
        literal_frame(spark, raw_rows, CUSTOMERS_RAW.schema)
    )
    for load_type in ("FULL", "FULL", "delta"):
        report = transform_pair(
            warehouse, STANDARD_MAPPING, "customers_raw", "Customers", load_type
        )
        assert report == LoadReport("Customers", 2, 1)
    expected = [
        (created_at, date(1500, 2, 1), 2**63 - 1, "𠮷 Зорвик"),
        (None, None, None, None),
    ]
    assert_rows(warehouse.clean("Customers").read(), expected * 2)

    totals = [("2025-01", None, "Zeta", Decimal("123456789012345678.000001"))]
    warehouse.sales_mart.replace(literal_frame(spark, totals, SALES_MART_SCHEMA))
    assert_rows(warehouse.sales_mart.read(), totals)


def test_two_sources_load_one_table_and_schema_change_requires_full_refresh(
    spark, warehouse
):
    for name, value in (("bought", "1.5"), ("sold", "2.5")):
        warehouse.raw(name).replace(literal_frame(spark, [(value,)], "amount string"))
    rules = [
        ColumnRule(name, "Deals", "amount", "Amount", None, "bit")
        for name in ("bought", "sold")
    ]
    for load_type in ("FULL", "delta"):
        transform_all(warehouse, ColumnMapping(rules), load_type)
    assert_rows(warehouse.clean("Deals").read(), [(2,), (3,)] * 2)

    updated_mapping = ColumnMapping(
        replace(rule, destination_type="decimal") for rule in rules
    )
    with pytest.raises(TableError, match="cannot append"):
        transform_all(warehouse, updated_mapping, "delta")
    transform_all(warehouse, updated_mapping)
    assert_rows(warehouse.clean("Deals").read(), [(Decimal("1.5"),), (Decimal("2.5"),)])


def test_missing_table_or_unsafe_name_raises(warehouse):
    with pytest.raises(TableError):
        warehouse.read_raw("absent")
    with pytest.raises(ValueError):
        warehouse.clean("Customers; DROP TABLE Customers")
