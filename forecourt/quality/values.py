"""Profile how the date and price rules parse raw values. Each distinct value is parsed once."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import (
    FALLBACK_FORMATS,
    STANDARD_FORMATS,
    matched_format_index,
    parse_date,
)
from forecourt.functions.free_form_dates import DEFAULT_DATE, parse_free_form_date
from forecourt.functions.prices import parse_price
from forecourt.operators.frames import filter_not_null, union_all

_DAY_FIRST_WITH_SLASHES = ("D/M/Y h:m:s", "D/M/Y")


def value_counts(df: DataFrame, column_name: str) -> DataFrame:
    return (
        filter_not_null(df, column_name)
        .groupBy(column_name)
        .agg(F.count("*").alias("row_count"))
    )


def detect_date_formats(df: DataFrame, column_name: str) -> DataFrame:
    """Return each distinct date string with its matching standard format and parsed timestamp."""
    raw_value = F.col(column_name)
    return value_counts(df, column_name).withColumns(
        {
            "format_no": matched_format_index(raw_value),
            "parsed": parse_date(raw_value, STANDARD_FORMATS),
        }
    )


def classify_date_repairs(dfs_by_column: Mapping[str, DataFrame]) -> DataFrame:
    """Classify each distinct date string as ``standard``, ``repaired`` by a fallback format, or ``unreadable``."""
    raw_value = F.col("raw_value")
    outcome = (
        F.when(F.isnull("parsed"), "unreadable")
        .when(F.isnull("standard"), "repaired")
        .otherwise("standard")
    )
    return (
        _count_date_strings(dfs_by_column)
        .withColumn("standard", parse_date(raw_value, STANDARD_FORMATS))
        .withColumn(
            "parsed", F.coalesce("standard", parse_date(raw_value, FALLBACK_FORMATS))
        )
        .select(
            "column_name", "raw_value", "row_count", outcome.alias("outcome"), "parsed"
        )
    )


def infer_unparsed_dates(
    dfs_by_column: Mapping[str, DataFrame], default: date = DEFAULT_DATE
) -> DataFrame:
    """Try lenient parsing on date strings that match no format, reporting the fields that were ``assumed``."""
    raw_value = F.col("raw_value")
    outcome = F.when(F.isnotnull("guess.parsed"), "guessed").otherwise("unreadable")
    return (
        _count_date_strings(dfs_by_column)
        .filter(parse_date(raw_value).isNull())
        .withColumn("guess", parse_free_form_date(raw_value, default))
        .select(
            "column_name", "raw_value", "row_count", outcome.alias("outcome"), "guess.*"
        )
    )


def _count_date_strings(dfs_by_column: Mapping[str, DataFrame]) -> DataFrame:
    date_strings = union_all(
        filter_not_null(df, name).select(
            F.lit(name).alias("column_name"), F.col(name).alias("raw_value")
        )
        for name, df in dfs_by_column.items()
    )
    return date_strings.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("row_count")
    )


def find_ambiguous_invoice_dates(raw_sales: DataFrame) -> DataFrame:
    """Find invoices with an ambiguous day/month order and report which interpretation is closer to ``created_at``."""
    day = F.dayofmonth("day_first")
    month = F.month("day_first")
    created_on = F.col("created_at").cast("date")
    swapped_is_closer = F.abs(F.datediff("month_first", created_on)) < F.abs(
        F.datediff("day_first", created_on)
    )
    likely_order = (
        F.when(created_on.isNull(), "unknown")
        .when(swapped_is_closer, "month_first")
        .otherwise("day_first")
    )
    day_first = parse_date(F.col("invoice_date"), _DAY_FIRST_WITH_SLASHES).cast("date")
    return (
        raw_sales.filter(F.col("invoice_date").contains("/"))
        .select("vin", "invoice_date", "created_at", day_first.alias("day_first"))
        .filter((day <= 12) & (day != month))
        .withColumn("month_first", F.make_date(F.year("day_first"), day, month))
        .withColumn("likelier", likely_order)
    )


def parse_price_amounts(raw_sales: DataFrame) -> DataFrame:
    return value_counts(raw_sales, "price").withColumn(
        "amount", parse_price(F.col("price"))
    )


def compare_price_notations(raw_sales: DataFrame, decimal_mark: str = ",") -> DataFrame:
    """Parse each distinct price string with ``decimal_mark`` and with the default rule, and compare the results."""
    local_amount = F.col("local_amount")
    default_amount = F.col("default_amount")
    outcome = (
        F.when(local_amount.isNull() & default_amount.isNull(), "neither")
        .when(default_amount.isNull(), "local_only")
        .when(local_amount.isNull(), "default_only")
        .when(local_amount == default_amount, "same")
        .otherwise("conflict")
    )
    amounts = {
        "local_amount": parse_price(F.col("price"), decimal_mark),
        "default_amount": parse_price(F.col("price")),
    }
    return (
        value_counts(raw_sales, "price")
        .withColumns(amounts)
        .withColumn("outcome", outcome)
    )
