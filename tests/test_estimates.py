"""Test queries with no exact SQL equivalent against brute force or exact aggregates. All typos are synthetic."""

import random
import re
from bisect import bisect_left, bisect_right

import pytest

from forecourt.operators.frames import literal_frame
from forecourt.operators.mapping import STANDARD_MAPPING, ColumnMapping
from forecourt.quality import queries as quality
from forecourt.quality.mapping_checks import suggest_rules
from forecourt.quality.spellings import find_model_typos
from forecourt.reports import queries as reports
from tests.support import assert_rows, data_dir, collect_row_counts, select


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir("sf0.1")


def test_active_vehicle_estimates_are_within_five_percent(spark, folder):
    exact_counts = select(
        folder,
        """-- uses: clean_services
        WITH seen AS (
            SELECT date_trunc('month', ServiceDate) AS month, lower(strip_accents(Vin)) AS vehicle
            FROM clean_services WHERE Vin IS NOT NULL
        )
        SELECT strftime(m.month, '%Y-%m'), count(*) FILTER (s.month = m.month),
            count(DISTINCT vehicle) FILTER (s.month = m.month), count(DISTINCT vehicle)
        FROM (SELECT DISTINCT month FROM seen) m JOIN seen s ON s.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month
        GROUP BY m.month""",
    )
    for actual, expected in zip(
        sorted(reports.approx_active_vehicles(spark, folder).collect()),
        sorted(exact_counts),
        strict=True,
    ):
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], rel=0.05, abs=2
        )


def test_price_quantile_rank_error_is_within_one_percent(spark, folder):
    groups = select(
        folder,
        """-- uses: clean_sales
        SELECT min(Model), year(InvoiceDate), list_sort(list(Price)) FROM clean_sales
        WHERE Model IS NOT NULL AND InvoiceDate IS NOT NULL AND Price IS NOT NULL
        GROUP BY lower(strip_accents(Model)), year(InvoiceDate)""",
    )
    actual = sorted(reports.approx_price_quantiles(spark, folder).collect())
    for row, (model, year, prices) in zip(actual, sorted(groups), strict=True):
        assert row[:3] == (model, year, len(prices))
        tolerance = 0.01 * len(prices) + 1
        for quantile, price in zip((0.1, 0.5, 0.9), row[3:]):
            assert price in prices
            assert (
                bisect_left(prices, price) + 1 - tolerance
                <= quantile * len(prices)
                <= bisect_right(prices, price) + tolerance
            )


def test_heavy_keys_match_exact_counts_at_frequency_threshold(spark, folder):
    expected = select(
        folder,
        """-- uses: clean_services
        SELECT name, value, count(*)
        FROM (
            SELECT unnest(['CustomerID', 'Vin']) AS name, unnest([CustomerID::VARCHAR, upper(Vin)]) AS value
            FROM clean_services
        )
        WHERE value IS NOT NULL GROUP BY ALL HAVING count(*) * 1000 >= (SELECT count(*) FROM clean_services)""",
    )
    assert_rows(quality.approx_heavy_keys(spark, folder), expected)


def _edit_distance(source: str, target: str) -> int:
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        row = [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (source_char != target_char),
                )
            )
        previous_row = row
    return previous_row[-1]


def test_typo_suggestions_match_brute_force(spark):
    rng = random.Random(6)
    names = (
        "".join(rng.choices("abé𠮷1 2", k=rng.randrange(1, 8))) for _ in range(300)
    )
    counts = {name: rng.choice([1, 1, 1, 2, 19, 20, 40, 400]) for name in names}
    expected = []
    for name, row_count in counts.items():
        candidates = [
            (_edit_distance(name, candidate), -counts[candidate], candidate)
            for candidate in counts
            if counts[candidate] >= 20 * row_count
            and re.findall("[0-9]", candidate) == re.findall("[0-9]", name)
        ]
        if candidates and (best_match := min(candidates))[0] <= 2:
            expected.append(
                (name, row_count, best_match[2], best_match[0], -best_match[1])
            )
    sales_df = literal_frame(
        spark, [(None,), *((name.upper(),) for name in counts)], "Model string"
    )
    services_df = literal_frame(
        spark,
        ((name,) for name in counts for _ in range(counts[name] - 1)),
        "Model string",
    )
    assert len(expected) > 50
    assert_rows(find_model_typos(sales_df, services_df), expected)


def test_suggested_mapping_matches_standard_types_and_rules(spark):
    def get_types_and_rules(mapping):
        return {
            (rule.source_object, rule.destination_column): (
                rule.stored_type.spark_type,
                mapping.applied_rule(rule),
            )
            for rule in mapping.rules
        }

    suggested_df = quality.suggest_mapping_rules(spark, data_dir("sf0.01")).drop(
        "fitting_share", "filled_rows"
    )
    assert get_types_and_rules(
        ColumnMapping.from_frame(suggested_df)
    ) == get_types_and_rules(STANDARD_MAPPING)


def test_infers_types_for_numbers_codes_timestamps_and_empty_columns(spark):
    rows = [
        (f" {i}", f"00{i}", f"1/2/2025 10:00:{i % 60}", "x" * (21 if i else 5000), "-")
        for i in range(200)
    ]
    df = literal_frame(
        spark, rows, "whole string, code string, time string, note string, empty string"
    )
    assert_rows(
        suggest_rules({"t": df}).select(
            "source_column", "destination_type", "max_length", "fitting_share"
        ),
        [
            ("whole", "bigint", None, 1.0),
            ("code", "varchar", 20, 1.0),
            ("time", "datetime", None, 1.0),
            ("note", "varchar", 50, 0.995),
            ("empty", "varchar", None, None),
        ],
    )


def test_free_form_parsing_covers_exactly_the_unparseable_dates(spark):
    input_dir = data_dir("sf0.01")
    free_form_df = quality.repair_dates_free_form(spark, input_dir)
    unparseable_df = quality.repair_dates(spark, input_dir).filter(
        "outcome = 'unreadable'"
    )
    assert collect_row_counts(
        free_form_df.select(free_form_df.columns[:3])
    ) == collect_row_counts(unparseable_df.select(free_form_df.columns[:3]))
    month_name_rows = free_form_df.filter(
        "raw_value RLIKE '^[A-Z][a-z]+ [0-9]+, [0-9]{4}$'"
    ).collect()
    assert month_name_rows
    for row in month_name_rows:
        assert (
            f"{row.parsed:%B} {row.parsed.day}, {row.parsed.year}"
            == row.raw_value.strip()
        )
