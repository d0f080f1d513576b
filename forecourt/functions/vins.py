"""Vehicle identification number (VIN) validation and normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_vin(text: Column) -> Column:
    """Uppercase a VIN, or return null if invalid. A valid VIN is 17 ASCII letters or digits, not all identical."""
    return F.when(text.rlike(r"(?i)\A(?!(.)\1{16})[A-Z0-9]{17}\z"), F.upper(text))


def standardize_vin(value: Column) -> Column:
    """Mapping rule that strips whitespace, dashes and other non-alphanumerics, and returns null for invalid VINs."""
    return normalize_vin(F.regexp_replace(value.cast("string"), "[^A-Za-z0-9]+", ""))
