"""Tools for drafting a mapping, validating it against source schemas and dry-running it on the full data."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import parse_date
from forecourt.functions.stored_types import DEFAULT_LENGTH, stored_type_name
from forecourt.functions.text import cleanse, strip
from forecourt.operators.frames import literal_frame, union_all
from forecourt.operators.mapping import (
    BUILT_IN_RULES,
    CLEANSE,
    DATE_RULE,
    LOADS_NULL,
    MISSING_SOURCE,
    NO_RULE,
    PRICE_RULE,
    UNKNOWN_RULE,
    ColumnMapping,
)
from forecourt.operators.transform import MappedColumn, RawReader, map_columns
from forecourt.quality.profile import (
    COLUMN_METADATA_FIELDS,
    count_column_values,
    count_rows_where,
)

_RULE_OUTCOMES = ("source_nulls", "nulled_by_rule", "unfit", "loadable")

# Mapping types that follow from the Spark type alone, and the candidate varchar lengths for suggested rules.
_DECLARED_TYPES = {
    "tinyint": "int",
    "smallint": "int",
    "int": "int",
    "bigint": "bigint",
    "float": "float",
    "double": "float",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "datetime",
    "timestamp_ntz": "datetime",
    "decimal": "decimal",
}
_STANDARD_LENGTHS = (20, 50, 100, DEFAULT_LENGTH, 1000, 4000)
_INTEGER_PATTERN = r"\A-?(?:0|[1-9][0-9]{0,17})\z"
_AMOUNT_PATTERN = (
    r"\A(?:[A-Za-z]{1,3}\.? ?|\p{Sc} ?)?[+-]?(?!0[0-9])[0-9][0-9., ]*+-?\z"
)


def resolve_rules(
    rules: DataFrame,
    tables: Mapping[str, DataFrame],
    known_rules: Collection[str] = BUILT_IN_RULES.keys(),
) -> DataFrame:
    """Resolve the stored type and rule that a load would use for each mapping row, and report any problems.

    Only the schemas of the source ``tables`` are read.
    """
    columns = (
        (table, name, True) for table, df in tables.items() for name in df.columns
    )
    source_columns = literal_frame(
        rules.sparkSession,
        columns,
        "source_object string, source_column string, found boolean",
    )
    rule_name = F.nullif(strip(F.col("custom_function")), F.lit(""))
    is_known = rule_name.isin(*known_rules)
    applied_rule = (
        F.when(is_known, rule_name)
        .when(F.lower("destination_type") == "varchar", CLEANSE)
        .otherwise(NO_RULE)
    )
    missing_source_finding = F.when(applied_rule == NO_RULE, LOADS_NULL).otherwise(
        MISSING_SOURCE
    )
    pair_window = Window.partitionBy("source_object", "destination_object").orderBy(
        F.lower("destination_column")
    )
    return (
        rules.distinct()
        .join(source_columns, ["source_object", "source_column"], "left")
        .select(
            "source_object",
            "destination_object",
            "destination_column",
            F.row_number().over(pair_window).alias("column_no"),
            stored_type_name(F.col("destination_type"), F.col("max_length")).alias(
                "stored_type"
            ),
            applied_rule.alias("applied_rule"),
            F.when(F.isnull("found"), missing_source_finding)
            .when(~is_known, UNKNOWN_RULE)
            .alias("finding"),
        )
    )


def dry_run(mapping: ColumnMapping, read_raw: RawReader) -> DataFrame:
    """Count the outcomes of each rule, evaluated independently. Scans each source once and writes nothing."""
    return union_all(
        _dry_run_source(read_raw(source), mapping.only(source))
        for source in mapping.sources
    )


def _dry_run_source(df: DataFrame, mapping: ColumnMapping) -> DataFrame:
    mapped_columns = map_columns(df, mapping)
    outcomes = df.select(
        *(
            _get_outcome_index(mapped).alias(f"fate_{i}")
            for i, mapped in enumerate(mapped_columns)
        )
    )
    counts = (
        F.struct(
            F.lit(mapped.rule.source_object).alias("source_object"),
            F.lit(mapped.rule.destination_object).alias("destination_object"),
            F.lit(mapped.rule.destination_column).alias("destination_column"),
            *(
                F.count_if(F.col(f"fate_{i}") == code).alias(outcome)
                for code, outcome in enumerate(_RULE_OUTCOMES)
            ),
        )
        for i, mapped in enumerate(mapped_columns)
    )
    return outcomes.select(F.inline(F.array(*counts)))


def _get_outcome_index(mapped: MappedColumn) -> Column:
    """Return each value's outcome as an index into ``_RULE_OUTCOMES``."""
    return (
        F.when(mapped.raw.isNull(), 0)
        .when(mapped.ruled.isNull(), 1)
        .when(~mapped.stored.fits, 2)
        .otherwise(3)
    )


def suggest_rules(
    tables: Mapping[str, DataFrame], min_share: float = 0.9, length_share: float = 0.99
) -> DataFrame:
    """Suggest a mapping row for each raw column, with supporting statistics.

    A string column is inferred as a date, integer or price if at least ``min_share`` of its non-null cleansed values
    parse as one. Otherwise it is a varchar with the smallest standard length that fits ``length_share`` of them, so
    outliers such as pasted notes don't set the limit. ``fitting_share`` is the share of ``filled_rows`` that fit the
    suggestion.
    """
    text, timestamp = F.col("text"), F.col("time")

    def compute_share(condition: Column) -> Column:
        return F.try_divide(
            count_rows_where(condition), count_rows_where(text.isNotNull())
        )

    def build_suggestion(
        dtype: Column | str,
        fitting_share: Column,
        rule: str | None = None,
        length: Column | int | None = None,
    ) -> Column:
        return F.struct(
            F.lit(length).cast("int").alias("max_length"),
            F.lit(dtype).alias("destination_type"),
            F.lit(rule).cast("string").alias("custom_function"),
            fitting_share.alias("fitting_share"),
        )

    type_map = F.create_map(
        *(F.lit(name) for pair in _DECLARED_TYPES.items() for name in pair)
    )
    declared_type = F.try_element_at(type_map, F.substring_index("column_type", "(", 1))
    date_share = compute_share(timestamp.isNotNull())
    integer_share = compute_share(text.rlike(_INTEGER_PATTERN))
    amount_share = compute_share(text.rlike(_AMOUNT_PATTERN))
    date_type = F.when(
        compute_share(timestamp != timestamp.cast("date")) > 0.5, "datetime"
    ).otherwise("date")
    suggestion = (
        F.when(declared_type.isNotNull(), build_suggestion(declared_type, F.lit(1.0)))
        .when(
            date_share >= min_share, build_suggestion(date_type, date_share, DATE_RULE)
        )
        .when(integer_share >= min_share, build_suggestion("bigint", integer_share))
        .when(
            amount_share >= min_share,
            build_suggestion("decimal", amount_share, PRICE_RULE),
        )
    )
    for length in _STANDARD_LENGTHS:
        coverage = compute_share(F.length(text) <= length)
        suggestion = suggestion.when(
            coverage >= length_share,
            build_suggestion("varchar", coverage, length=length),
        )
    suggestion = suggestion.otherwise(
        build_suggestion(
            "varchar", compute_share(text.isNotNull()), length=F.max(F.length(text))
        )
    )

    return (
        count_column_values(tables)
        .withColumn("text", cleanse(F.col("value")))
        .withColumn("time", F.when(F.col("column_type") == "string", parse_date(text)))
        .groupBy(*COLUMN_METADATA_FIELDS)
        .agg(
            suggestion.alias("draft"),
            count_rows_where(text.isNotNull()).alias("filled_rows"),
        )
        .select(
            F.col("table_name").alias("source_object"),
            _title_case(F.regexp_replace("table_name", "_raw$", "")).alias(
                "destination_object"
            ),
            F.col("column_name").alias("source_column"),
            _title_case(F.col("column_name")).alias("destination_column"),
            "draft.*",
            "filled_rows",
        )
    )


def _title_case(name: Column) -> Column:
    """Convert snake_case to PascalCase, e.g. ``customer_id`` to ``CustomerID``."""
    words = F.initcap(F.translate(name, "_", " "))
    return F.replace(F.regexp_replace(words, r"\bId\b", "ID"), F.lit(" "))
