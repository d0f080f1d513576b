"""Opt-in lenient parsing of dates that match no supported format. Each distinct string is parsed once."""

from collections import defaultdict
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import parse_date
from forecourt.functions.free_form_dates import parse_free_form_date
from forecourt.operators.frames import column
from forecourt.operators.mapping import DATE_RULE, ColumnMapping
from forecourt.operators.transform import RawReader
from forecourt.session import materialize


def with_lenient_dates(
    read_raw: RawReader, mapping: ColumnMapping
) -> tuple[RawReader, ColumnMapping]:
    """Return a raw reader that adds a ``_guessed`` column per date-rule column, and a mapping that reads from them."""
    raw_dfs = {source: read_raw(source) for source in mapping.sources}
    date_columns_by_source = defaultdict(set)
    rules = []
    for rule in mapping.rules:
        if (
            mapping.applied_rule(rule) == DATE_RULE
            and rule.source_column in raw_dfs[rule.source_object].columns
        ):
            date_columns_by_source[rule.source_object].add(rule.source_column)
            rule = replace(rule, source_column=f"{rule.source_column}_guessed")
        rules.append(rule)
    for source, date_columns in date_columns_by_source.items():
        raw_dfs[source] = _with_guessed_dates(raw_dfs[source], sorted(date_columns))
    return raw_dfs.__getitem__, ColumnMapping(rules, mapping.value_rules)


def _with_guessed_dates(df: DataFrame, date_columns: list[str]) -> DataFrame:
    """Add ``_guessed`` columns holding the inferred date in a supported format, falling back to the original string."""
    values_df = df.select(
        F.explode(
            F.array(*(column(name).cast("string") for name in date_columns))
        ).alias("_text")
    ).distinct()
    unparsed_df = values_df.filter(parse_date(F.col("_text")).isNull())
    inferred_df = materialize(
        unparsed_df.withColumn(
            "_guess", parse_free_form_date(F.col("_text"))["parsed"].cast("string")
        )
    )
    for name in date_columns:
        raw_text = column(name).cast("string")
        df = df.join(inferred_df, raw_text == F.col("_text"), "left")
        df = df.withColumn(f"{name}_guessed", F.coalesce("_guess", raw_text)).drop(
            "_text", "_guess"
        )
    return df
