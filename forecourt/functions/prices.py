"""Parse monetary amounts from price strings."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.stored_types import DECIMAL

TOTAL_TYPE = "decimal(38,2)"


def price_digits(value: Column, decimal_mark: str = ".") -> Column:
    """Extract the amount as a plain decimal string, so no precision is lost before casting to a numeric type.

    All characters except digits and the decimal mark are removed, including signs. Returns null if there are no
    digits or more than one decimal mark.
    """
    if len(decimal_mark) != 1 or decimal_mark.isalnum():
        raise ValueError(f"{decimal_mark!r} is not a decimal mark")
    text = value.cast("string")
    mark = re.escape(decimal_mark)
    is_parseable = text.rlike(rf"\A(?=[^0-9]*+[0-9])[^{mark}]*+{mark}?+[^{mark}]*+\z")
    digits = F.regexp_replace(text, f"[^0-9{mark}]+", "")
    return F.when(
        is_parseable,
        digits if decimal_mark == "." else F.translate(digits, decimal_mark, "."),
    )


def exceeds_integer_digits(value: Column, max_digits: int) -> Column:
    """Check whether a price has more than ``max_digits`` digits before its first dot. Much cheaper than parsing it."""
    return value.cast("string").rlike(rf"\A(?:[^0-9.]*+[0-9]){{{max_digits + 1}}}")


def parse_price(value: Column, decimal_mark: str = ".") -> Column:
    """Parse a price with :func:`price_digits` and cast it to the nearest double."""
    return price_digits(value, decimal_mark).cast("double")


def parse_price_with_comma_fallback(value: Column) -> Column:
    """Parse a price with the default rule, falling back to a decimal comma if that result fits the stored type."""
    comma_price = price_digits(value, ",")
    return F.coalesce(
        price_digits(value),
        F.when(comma_price.try_cast(DECIMAL.spark_type).isNotNull(), comma_price),
    )


def sum_amount(amount: Column | str) -> Column:
    """Return the exact sum of a monetary column, or null if it has no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)
