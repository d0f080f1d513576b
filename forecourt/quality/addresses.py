"""Data quality checks for address records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.frames import filter_not_null
from forecourt.operators.joins import lookup_join
from forecourt.operators.spellings import canonicalize_spellings
from forecourt.session import materialize


def find_province_mismatches(addresses: DataFrame, min_percent: int = 80) -> DataFrame:
    """Return addresses whose province differs from the one used by at least ``min_percent`` of their city's rows."""
    location_counts = materialize(
        filter_not_null(addresses, "City", "Province")
        .groupBy("City", "Province")
        .count()
    )
    locations = canonicalize_spellings(
        location_counts, city_key="City", province_key="Province"
    )
    dominant_provinces = (
        locations.groupBy("city_key", "province_key")
        .agg(F.sum("count").alias("count"))
        .groupBy("city_key")
        .agg(
            F.max_by("province_key", F.struct("count", "province_key")).alias(
                "usual_province"
            ),
            F.max("count").alias("usual_rows"),
            F.sum("count").alias("city_rows"),
        )
        .filter(F.col("usual_rows") * 100 >= F.col("city_rows") * min_percent)
    )
    mismatches = materialize(
        locations.join(dominant_provinces, "city_key").filter(
            F.col("province_key") != F.col("usual_province")
        )
    )
    return lookup_join(addresses, mismatches, ["City", "Province"], "inner").select(
        "ID",
        "CustomerID",
        "City",
        "Province",
        "usual_province",
        "usual_rows",
        "city_rows",
    )
