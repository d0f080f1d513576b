"""Tests for mapping-driven transforms and table loads."""

from dataclasses import astuple, replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from forecourt.dataset import Dataset
from forecourt.operators.frames import literal_frame
from forecourt.operators.lenient_dates import with_lenient_dates
from forecourt.operators.mapping import (
    RULE_SCHEMA,
    ColumnMapping,
    ColumnRule,
    MappingError,
)
from forecourt.operators.transform import PairTransform, rejected_rows
from forecourt.plans import transformation
from forecourt.plans.transformation import (
    LoadReport,
    RejectedRowsError,
    transform_all,
    transform_pair,
)
from forecourt.quality.mapping_checks import dry_run, resolve_rules
from forecourt.sources.warehouse import TableError
from tests.support import assert_rows, data_dir, get_executed_plan

NAME = ColumnRule("items", "Items", "item.name", "name", 4, "varchar")
COST = ColumnRule("items", "Items", "cost", "Price", None, "int", " standardize_price ")
MAPPING = ColumnMapping([COST, NAME, NAME])
EXPECTED_ROWS = [("ab", 3), (None, None)]


@pytest.fixture(autouse=True)
def items(spark, warehouse):
    rows = [
        (" ab ", "Rp 2.5"),
        ("<null>", "free"),
        ("too long", "3000000000"),
        (None, "3000000000"),
    ]
    warehouse.raw("items").replace(
        literal_frame(spark, rows, "`item.name` string, cost string")
    )


def test_full_refresh_loads_valid_rows_and_quarantines_invalid_rows(warehouse):
    for load_type in ("FULL", "full"):
        assert transform_pair(
            warehouse, MAPPING, "items", "Items", load_type
        ) == LoadReport("Items", 2, 2)
    clean_df = warehouse.clean("Items").read()
    assert clean_df.dtypes == [("name", "string"), ("Price", "int")]
    assert_rows(clean_df, EXPECTED_ROWS)
    assert_rows(
        transformation.rejected_rows_table(warehouse, "Items").read(),
        [
            (
                "items",
                "Items",
                "name",
                "too_long",
                "too long",
                '{"item.name":"too long","cost":"3000000000"}',
            ),
            (
                "items",
                "Items",
                "Price",
                "out_of_range",
                "3000000000",
                '{"item.name":null,"cost":"3000000000"}',
            ),
        ],
    )


def test_append_keeps_duplicates_and_rejects_schema_mismatch(warehouse):
    for _ in range(2):
        transform_all(warehouse, MAPPING, "delta")
    with pytest.raises(TableError):
        transform_all(
            warehouse,
            ColumnMapping([NAME, replace(COST, destination_type="bigint")]),
            "delta",
        )
    assert_rows(warehouse.clean("Items").read(), EXPECTED_ROWS * 2)


def test_revised_mapping_replaces_rows_and_schema(warehouse):
    transform_all(warehouse, MAPPING)
    new_mapping = ColumnMapping(
        [
            replace(COST, destination_type="decimal"),
            replace(NAME, destination_column="Label"),
        ]
    )
    assert transformation.reload_for_mapping(warehouse, new_mapping) == ["Items"]
    assert_rows(
        warehouse.clean("Items").read(),
        [("ab", Decimal("2.5")), (None, None), (None, 3_000_000_000)],
    )
    assert_rows(
        transformation.summarize_column_changes(warehouse, MAPPING, new_mapping),
        [
            ("name", "varchar(4)", None, "dropped", 3, None),
            ("Label", None, "varchar(4)", "added", 3, 1),
            ("Price", "int", "decimal(15,2)", "retyped", 3, 2),
        ],
    )


@pytest.mark.parametrize(
    ("extra", "strict", "error"),
    [
        ([], True, RejectedRowsError),
        (
            [ColumnRule("items", "Other", "COST", "Cost", None, "varchar")],
            False,
            MappingError,
        ),
        (
            [ColumnRule("items", "../raw", "cost", "Cost", None, "varchar")],
            False,
            ValueError,
        ),
    ],
    ids=["strict", "absent source column", "bad table name"],
)
def test_validation_errors_are_raised_before_any_write(warehouse, extra, strict, error):
    with pytest.raises(error):
        transform_all(warehouse, ColumnMapping([*MAPPING.rules, *extra]), strict=strict)
    assert warehouse.root.names() == ["raw"]


def test_rejects_conflicting_mappings(warehouse):
    with pytest.raises(MappingError, match="two different"):
        ColumnMapping([NAME, replace(NAME, destination_column="NAME")])
    with pytest.raises(MappingError, match="nothing is mapped"):
        MAPPING.only("items", "Elsewhere")
    conflicting_mapping = ColumnMapping(
        [COST, replace(COST, source_object="more", destination_type="date")]
    )
    with pytest.raises(MappingError, match="is date, but"):
        transform_all(
            warehouse,
            conflicting_mapping,
            read_raw=lambda name: warehouse.read_raw("items"),
        )


def test_unknown_rule_is_ignored_with_warning_until_registered(warehouse, caplog):
    mapping = ColumnMapping([replace(NAME, custom_function="initial")])
    assert_rows(
        PairTransform(warehouse.read_raw("items"), mapping).accepted(),
        [("ab",), (None,), (None,)],
    )
    assert "unknown rule 'initial'" in caplog.text
    mapping_with_rule = mapping.with_rules(
        {"initial": lambda value: F.substring(value, 1, 1)}
    )
    assert_rows(
        PairTransform(warehouse.read_raw("items"), mapping_with_rule).accepted(),
        [(" ",), ("<",), ("t",), (None,)],
    )


def test_mapping_checks_are_read_only(spark, warehouse):
    missing_source_rules = [
        ColumnRule("items", "Items", "gone", name, None, dtype)
        for name, dtype in (("X", "bit"), ("Y", "varchar"))
    ]
    mapping = ColumnMapping([*MAPPING.rules, *missing_source_rules])
    rules_df = literal_frame(spark, map(astuple, [NAME, *mapping.rules]), RULE_SCHEMA)
    assert_rows(
        resolve_rules(rules_df, {"items": warehouse.read_raw("items")}).drop(
            "source_object", "destination_object"
        ),
        [
            ("name", 1, "varchar(4)", "cleanse", None),
            ("Price", 2, "int", "standardize_price", None),
            ("X", 3, "tinyint", "none", "loads_null"),
            ("Y", 4, "varchar(255)", "cleanse", "missing_source"),
        ],
    )
    assert_rows(
        dry_run(mapping, warehouse.read_raw).drop(
            "source_object", "destination_object"
        ),
        [
            ("name", 1, 1, 1, 1),
            ("Price", 0, 1, 2, 1),
            ("X", 4, 0, 0, 0),
            ("Y", 4, 0, 0, 0),
        ],
    )
    assert warehouse.root.names() == ["raw"]


def test_lenient_dates_are_parsed_before_transform_runs(spark, warehouse):
    expected_dates = {
        "01/02/2025": date(2025, 2, 1),
        "Feb 3 2025": date(2025, 2, 3),
        "soon": None,
        None: None,
    }
    warehouse.raw("diary").replace(
        literal_frame(spark, zip([*expected_dates] * 2), "day string")
    )
    text_rule = ColumnRule("diary", "Diary", "day", "AsTyped", None, "text")
    mapping = ColumnMapping(
        [
            text_rule,
            ColumnRule(
                "diary", "Diary", "day", "Day", None, "date", "standardize_date"
            ),
        ]
    )
    transform_all(warehouse, mapping, lenient_dates=True)
    assert_rows(warehouse.clean("Diary").read(), [*expected_dates.items()] * 2)
    read_raw, lenient_mapping = with_lenient_dates(warehouse.read_raw, mapping)
    assert "Python" not in get_executed_plan(
        PairTransform(read_raw("diary"), lenient_mapping).accepted()
    )


def test_rejected_rows_scans_each_source_once(spark):
    dataset = Dataset(spark, data_dir("sf0.001"))
    pairs = [
        pair
        for transform in transformation.build_table_transforms(
            dataset.raw, dataset.mapping()
        )
        for pair in transform.pairs
    ]
    assert (
        len(pairs) == 8
        and get_executed_plan(rejected_rows(pairs)).count("FileScan") == 4
    )


def test_transform_plan_has_no_shuffle_or_python_udf(spark):
    plan = get_executed_plan(Dataset(spark, data_dir("sf0.001")).sales)
    assert "Exchange" not in plan and "Python" not in plan
