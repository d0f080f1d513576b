"""File-level checks on source deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join
from forecourt.session import materialize


def find_duplicate_files(files: DataFrame, content_col: str) -> DataFrame:
    """Return files that are byte-identical to an earlier file with another name, and so would load duplicate rows."""
    non_empty_files = files.filter(F.octet_length(content_col) > 0)
    digests = materialize(
        non_empty_files.select(
            "file_name", "delivered_at", F.sha2(content_col, 256).alias("digest")
        )
    )
    originals = digests.groupBy("digest").agg(
        F.min_by("file_name", F.struct("delivered_at", "file_name")).alias(
            "first_file_name"
        ),
        F.min("delivered_at").alias("first_delivered_at"),
        F.count("*").alias("deliveries"),
    )
    duplicates = lookup_join(
        digests, originals.filter(F.col("deliveries") > 1), ["digest"], "inner"
    )
    return duplicates.filter(F.col("file_name") != F.col("first_file_name")).drop(
        "digest"
    )
