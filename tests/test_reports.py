"""Test exact reports and integrity checks against hand-calculated results for a small synthetic dealer dataset."""

from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest

from forecourt.operators.frames import literal_frame
from forecourt.quality import integrity
from forecourt.quality.addresses import find_province_mismatches
from forecourt.quality.deliveries import find_duplicate_files
from forecourt.reports import customers, sales, workshop
from tests.support import assert_rows

M = Decimal(1_000_000)
JAN = date(2024, 1, 10)
JAN_20 = date(2024, 1, 20)
FEB = date(2024, 2, 9)
NEXT_JAN = date(2025, 1, 10)
EARLY = datetime(2024, 1, 15)
MIDDLE = datetime(2024, 3, 1)
LATE = datetime(2024, 6, 1)

CUSTOMERS = [
    (1, "Ana", date(1994, 2, 1), EARLY),
    (1, "Ana B", None, LATE),
    (2, "Budi", date(1900, 1, 1), None),
]
ADDRESSES = [
    (1, 1, "Old Road", "Alton", "North", EARLY),
    (2, 1, "OLD ROAD", "ALTON", "north", MIDDLE),
    (3, 1, "New Road", "Belby", "South", LATE),
    (3, 2, "High St", "Álton", "South", LATE),
]
SALES = [
    ("V1", 1, "Zeta", JAN, 100 * M, EARLY),
    ("V2", 1, "ZETA", FEB, 300 * M, MIDDLE),
    ("V3", 2, "Alto", JAN, 100 * M, EARLY),
    ("V4", None, None, JAN, 200 * M, None),
    ("v1", 2, "zeta", NEXT_JAN, 10 * M, LATE),
    ("V5", 1, "Alto", NEXT_JAN, None, LATE),
]
SERVICES = [
    *[("T1", "V1", 1, "Zeta", JAN, "Tyres", EARLY)] * 3,
    ("t1", "v1", 1, "zeta", JAN_20, "tyres", LATE),
    ("T2", "V1", 9, "Alto", FEB, None, MIDDLE),
    ("T3", "V1", 1, "Zeta", NEXT_JAN, "Brakes", LATE),
    (None, "V2", 8, "Zeta", JAN, "Brakes", EARLY),
    (None, "V9", None, None, None, None, None),
]


@pytest.fixture(scope="module")
def dealer(spark):
    def create_df(rows, schema):
        return literal_frame(spark, rows, f"{schema}, CreatedAt timestamp_ntz")

    vehicle_schema = "Vin string, CustomerID bigint, Model string"
    return SimpleNamespace(
        customers=create_df(CUSTOMERS, "ID bigint, Name string, Dob date"),
        addresses=create_df(
            ADDRESSES,
            "ID bigint, CustomerID bigint, Address string, City string, Province string",
        ),
        sales=create_df(
            SALES, f"{vehicle_schema}, InvoiceDate date, Price decimal(15,2)"
        ),
        services=create_df(
            SERVICES,
            f"ServiceTicket string, {vehicle_schema}, ServiceDate date, ServiceType string",
        ),
    )


def test_rollup(dealer):
    assert_rows(
        sales.build_rollup(dealer.sales.filter("CustomerID = 1")),
        [
            ("month_model", "2024-01", "ZETA", 1, 1, 100 * M),
            ("month_model", "2024-02", "ZETA", 1, 1, 300 * M),
            ("month_model", "2025-01", "Alto", 1, 0, None),
            ("month", "2024-01", None, 1, 1, 100 * M),
            ("month", "2024-02", None, 1, 1, 300 * M),
            ("month", "2025-01", None, 1, 0, None),
            ("year_model", "2024", "ZETA", 2, 2, 400 * M),
            ("year_model", "2025", "Alto", 1, 0, None),
            ("year", "2024", None, 2, 2, 400 * M),
            ("year", "2025", None, 1, 0, None),
            ("model", None, "ZETA", 2, 2, 400 * M),
            ("model", None, "Alto", 1, 0, None),
            ("all", None, None, 3, 2, 400 * M),
        ],
    )


def test_sales_region_uses_as_of_address_or_falls_back_to_earliest(dealer):
    assert_rows(
        sales.aggregate_by_region(dealer.sales, dealer.addresses),
        [
            (2024, "North", "Alton", 2, 1, 400 * M),
            (2024, "South", "Álton", 1, 1, 100 * M),
            (2024, None, None, 1, 0, 200 * M),
            (2025, "South", "Álton", 1, 1, 10 * M),
            (2025, "South", "Belby", 1, 1, None),
        ],
    )


def test_buyer_age_is_computed_at_purchase_date(dealer):
    known_age = [
        ("Zeta", 20, 1, 100 * M),
        ("ZETA", 30, 1, 300 * M),
        ("Alto", 30, 1, None),
    ]
    unknown_age = [
        ("Alto", None, 1, 100 * M),
        ("zeta", None, 1, 10 * M),
        (None, None, 1, 200 * M),
    ]
    assert_rows(
        sales.aggregate_by_buyer_age(dealer.sales, dealer.customers),
        known_age + unknown_age,
    )


def test_purchase_flows(dealer):
    expected = [
        ("ZETA", "ZETA", 1, 1, 30.0),
        ("ZETA", "Alto", 1, 1, 336.0),
        ("Alto", "ZETA", 1, 1, 366.0),
    ]
    assert_rows(
        sales.compute_purchase_flows(dealer.sales.union(dealer.sales)), expected
    )


def test_address_history_collapses_consecutive_duplicates(dealer):
    assert_rows(
        customers.build_address_history(dealer.addresses),
        [
            (1, 1, "Old Road", "Alton", "North", EARLY, LATE),
            (1, 2, "New Road", "Belby", "South", LATE, None),
            (2, 1, "High St", "Álton", "South", LATE, None),
        ],
    )


def test_customer_overview(dealer):
    overview_df = customers.build_customer_overview(
        dealer.customers, dealer.addresses, dealer.sales, dealer.services
    )
    assert_rows(
        overview_df,
        [
            (1, "Ana B", 2, 3, 400 * M, 5, 3, NEXT_JAN),
            (2, "Budi", 1, 2, 110 * M, 0, 2, NEXT_JAN),
        ],
    )


def test_vehicle_priorities(dealer):
    assert_rows(
        workshop.compute_vehicle_priorities(dealer.services, dealer.customers),
        [
            ("V1", 5, "MED", 1, JAN, NEXT_JAN, True),
            ("V2", 1, "LOW", 0, JAN, JAN, False),
            ("V9", 0, "LOW", 1, None, None, False),
        ],
    )


def test_service_type_mix(dealer):
    assert_rows(
        workshop.compute_service_type_mix(dealer.services),
        [
            (2024, "Zeta", "Tyres", 4, 1, 0.8),
            (2024, "Zeta", "Brakes", 1, 1, 0.2),
            (2024, "Alto", None, 1, 1, 1.0),
            (2025, "Zeta", "Brakes", 1, 1, 1.0),
            (None, None, None, 1, 1, 1.0),
        ],
    )


def test_visits_within_14_days_form_one_episode(dealer):
    assert_rows(
        workshop.compute_visit_intervals(dealer.services),
        [
            ("V1", JAN, 3, 1, None, 1, JAN),
            ("V1", JAN_20, 1, 2, 10, 1, JAN),
            ("V1", FEB, 1, 3, 20, 2, FEB),
            ("V1", NEXT_JAN, 1, 4, 336, 3, NEXT_JAN),
            ("V2", JAN, 1, 1, None, 1, JAN),
        ],
    )


def test_vehicle_is_overdue_only_after_twice_its_mean_visit_interval(dealer):
    assert workshop.find_overdue_vehicles(
        dealer.services, dealer.addresses, date(2025, 9, 11)
    ).isEmpty()
    overdue_df = workshop.find_overdue_vehicles(
        dealer.services, dealer.addresses, date(2025, 9, 12)
    )
    assert_rows(overdue_df, [("V1", 4, NEXT_JAN, 122.0, 245, 1, "New Road", "Belby")])


def test_old_services_count_toward_lifetime_but_not_trailing_year(dealer):
    assert_rows(
        workshop.compute_monthly_priority(dealer.services),
        [
            ("V1", "2024-01", 4, 4, 4, "LOW", "LOW", False),
            ("V1", "2025-01", 1, 1, 5, "LOW", "MED", True),
            ("V2", "2024-01", 1, 1, 1, "LOW", "LOW", False),
        ],
    )


def test_resale_changes_owner_on_invoice_date(dealer):
    assert_rows(
        workshop.join_services_to_owners(dealer.services, dealer.sales),
        [
            *[("T1", "V1", JAN, 1, JAN, 1, 0, True)] * 3,
            ("t1", "v1", JAN_20, 1, JAN, 1, 10, True),
            ("T2", "V1", FEB, 9, JAN, 1, 30, False),
            ("T3", "V1", NEXT_JAN, 1, NEXT_JAN, 2, 0, False),
            (None, "V2", JAN, 8, None, None, None, None),
            (None, "V9", None, None, None, None, None, None),
        ],
    )


def test_retention_ignores_services_before_the_sale(dealer):
    cohorts_df = workshop.compute_retention_cohorts(dealer.sales, dealer.services)
    assert_rows(cohorts_df, [("2024-01", 1, 3, 1, 1 / 3), ("2024-01", 2, 3, 1, 1 / 3)])


def test_active_vehicles_ignore_extended_unicode_accents(spark):
    rows = [(f"{letter}{number}", JAN) for letter in "EỆẽ" for number in range(100)]
    active_df = workshop.estimate_active_vehicles(
        literal_frame(spark, rows, "Vin string, ServiceDate date")
    )
    assert_rows(active_df, [("2024-01", 300, 100, 100)])


def test_orphan_records_by_cause(spark, dealer):
    orphans_df = integrity.find_orphan_records(
        {"AfterSales": dealer.services}, dealer.customers, spark.range(9)
    )
    assert_rows(
        orphans_df.drop("table_name"),
        [
            (8, "customer_rejected", 1, EARLY, EARLY),
            (9, "unknown_customer", 1, MIDDLE, MIDDLE),
            (None, "no_id", 1, None, None),
        ],
    )


def test_duplicate_keys_distinguish_exact_duplicates_from_versions(dealer):
    tables = {
        "Sales": dealer.sales.union(dealer.sales.filter("Vin = 'V2'")),
        "AfterSales": dealer.services,
    }
    assert_rows(
        integrity.find_duplicate_keys(tables | {"Customers": dealer.customers}),
        [
            ("Sales", "V2", FEB, 2, 1),
            ("AfterSales", "T1", None, 4, 2),
            ("Customers", "1", None, 2, 2),
        ],
    )


def test_latest_tickets(dealer):
    latest_df = integrity.get_latest_tickets(dealer.services)
    assert_rows(latest_df, [(*SERVICES[3], 4), *((*row, 1) for row in SERVICES[4:])])


def test_vehicle_conflicts(dealer):
    conflicts_df = integrity.find_vehicle_conflicts(dealer.sales, dealer.services)
    assert_rows(
        conflicts_df, [("V1", 6, 2, 0, 1), ("V2", 1, 1, 1, 0), ("V9", 1, 0, 0, 0)]
    )


def test_price_exactly_at_threshold_is_not_an_outlier(dealer):
    low = ("v1", "zeta", NEXT_JAN, 10 * M, 100 * M, 3, "low")
    high = ("V2", "ZETA", FEB, 300 * M, 100 * M, 3, "high")
    assert_rows(integrity.find_price_outliers(dealer.sales, factor=3), [low])
    assert_rows(integrity.find_price_outliers(dealer.sales, factor=2), [low, high])


def test_province_mismatch_requires_minimum_majority(dealer):
    assert_rows(
        find_province_mismatches(dealer.addresses, min_percent=66),
        [(3, 2, "Álton", "South", "North", 2, 3)],
    )
    assert find_province_mismatches(dealer.addresses, min_percent=67).isEmpty()


def test_duplicate_file_references_first_delivery(spark):
    files = [
        ("a", LATE, "x"),
        ("b", EARLY, "x"),
        ("c", EARLY, "X"),
        ("d", EARLY, ""),
        ("e", LATE, ""),
    ]
    files_df = literal_frame(
        spark, files, "file_name string, delivered_at timestamp_ntz, file_text string"
    )
    assert_rows(
        find_duplicate_files(files_df, "file_text"), [("a", LATE, "b", EARLY, 2)]
    )
