"""Apply column rules to raw rows. Each result is one filter and one projection, with no shuffles or Python UDFs."""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from forecourt.functions.dates import parse_date
from forecourt.functions.prices import exceeds_integer_digits, price_digits
from forecourt.functions.stored_types import DATE, CastResult, StoredType
from forecourt.functions.text import MAX_JUNK_LENGTH, cleanse, strip
from forecourt.operators.frames import all_of, column, union_all
from forecourt.operators.mapping import (
    MISSING_SOURCE,
    STANDARD_MAPPING,
    UNKNOWN_RULE,
    ColumnMapping,
    ColumnRule,
    MappingError,
    ValueRule,
)

log = logging.getLogger(__name__)

RawReader = Callable[[str], DataFrame]

_ROW_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class MappedColumn:
    """The expressions for one column rule: the source value, the transformed value, and its cast to the target type."""

    rule: ColumnRule
    raw: Column
    ruled: Column
    stored: CastResult


def map_columns(rows: DataFrame, mapping: ColumnMapping) -> list[MappedColumn]:
    """Build the expressions of mapping rows that share the source ``rows``. An absent source column gives null."""
    source_types = {field.name: field.dataType for field in rows.schema}
    mapped_columns = []
    for rule in mapping.rules:
        raw_type = source_types.get(rule.source_column)
        expressions = _build_expressions(
            rule.source_column, raw_type, mapping.value_rule(rule), rule.stored_type
        )
        mapped_columns.append(MappedColumn(rule, *expressions))
    return mapped_columns


@lru_cache(maxsize=1024)
def _build_expressions(
    name: str,
    raw_type: DataType | None,
    value_rule: ValueRule | None,
    target: StoredType,
) -> tuple[Column, Column, CastResult]:
    """Build the raw, transformed and cast expressions for one column.

    Cached because building them takes hundreds of JVM calls and streaming jobs request them in every micro-batch.
    """
    if raw_type is None:
        null_value = F.lit(None).cast(target.spark_type)
        return null_value, null_value, CastResult(null_value, F.lit(True), F.lit(None))
    raw = column(name)
    if value_rule is None:
        return raw, raw, target.fit(raw, raw_type)

    transformed = value_rule(raw)
    empty_df = (
        SparkSession.active().range(0).select(F.lit(None).cast(raw_type).alias(name))
    )
    cast_result = target.fit(
        transformed,
        empty_df.select(transformed).schema[0].dataType,
        is_number=value_rule is price_digits,
    )
    # Validation skips the value rule when a value is guaranteed to fit, so pruned columns cost almost nothing.
    if value_rule is cleanse and (target.length or 0) >= MAX_JUNK_LENGTH:
        text = raw.cast("string")
        fits_length = (
            text.isNull()
            | (F.octet_length(text) <= target.length)
            | (F.length(strip(text)) <= target.length)
        )
        cast_result = replace(cast_result, fits=fits_length)
    elif value_rule is parse_date and target == DATE:
        cast_result = replace(cast_result, fits=F.lit(True))
    elif value_rule is price_digits and target.safe_digits:
        cast_result = replace(
            cast_result,
            fits=raw.isNull()
            | ~exceeds_integer_digits(raw, target.safe_digits)
            | cast_result.fits,
        )
    return raw, transformed, cast_result


class PairTransform:
    """Applies one source-destination mapping to a batch or streaming DataFrame, rejecting rows with invalid values."""

    def __init__(self, rows: DataFrame, pair_mapping: ColumnMapping):
        [(self.source, self.destination)] = pair_mapping.pairs
        for rule in pair_mapping.rules:
            issue = pair_mapping.finding(rule, rows.columns)
            if issue == MISSING_SOURCE:
                raise MappingError(
                    f"{rule}: rule '{pair_mapping.applied_rule(rule)}' needs a source column that is absent"
                )
            if issue == UNKNOWN_RULE:
                log.warning(
                    "%s: unknown rule '%s' is ignored", rule, rule.function_name
                )
        self.rows = rows
        self.columns = map_columns(rows, pair_mapping)
        self.fits = all_of(mapped.stored.fits for mapped in self.columns)

    def accepted(self) -> DataFrame:
        output_cols = (
            mapped.stored.value.alias(mapped.rule.destination_column)
            for mapped in self.columns
        )
        return self.rows.filter(self.fits).select(*output_cols)

    def rejected(self) -> DataFrame:
        return rejected_rows([self])

    def fault(self) -> Column:
        """Return a struct with the row's first invalid column and the rejection reason, or null if the row is valid."""
        errors = (
            F.when(
                ~mapped.stored.fits,
                F.struct(
                    F.lit(self.source).alias("source_object"),
                    F.lit(self.destination).alias("destination_object"),
                    F.lit(mapped.rule.destination_column).alias("destination_column"),
                    mapped.stored.reason.alias("reason"),
                    mapped.raw.cast("string").alias("raw_value"),
                ),
            )
            for mapped in self.columns
        )
        return F.coalesce(*errors)


def rejected_rows(pairs: Sequence[PairTransform]) -> DataFrame:
    """Return each rejected row as JSON with its validation error. Pairs with the same source share a single scan."""

    def get_source_rejects(source_pairs: list[PairTransform]) -> DataFrame:
        errors = F.array_compact(F.array(*(pair.fault() for pair in source_pairs)))
        invalid_df = source_pairs[0].rows.filter(
            ~all_of(pair.fits for pair in source_pairs)
        )
        return invalid_df.select(
            F.inline(errors),
            F.to_json(F.struct("*"), _ROW_JSON_OPTIONS).alias("source_row"),
        )

    sources = dict.fromkeys(pair.source for pair in pairs)
    return union_all(
        get_source_rejects([pair for pair in pairs if pair.source == source])
        for source in sources
    )


class TableTransform:
    """Transforms and unions all sources of one destination into a single schema, with columns in alphabetical order."""

    def __init__(self, read_raw: RawReader, mapping: ColumnMapping):
        [self.destination] = mapping.destinations
        self.types = destination_types(mapping)
        self.lengths = {
            name: stored_type.length
            for name, stored_type in self.types.items()
            if stored_type.length
        }
        self.pairs = [
            PairTransform(read_raw(source), mapping.only(source))
            for source in mapping.sources
        ]

    def accepted(self) -> DataFrame:
        return union_all(pair.accepted() for pair in self.pairs).select(
            *map(column, self.types)
        )


def destination_types(mapping: ColumnMapping) -> dict[str, StoredType]:
    """Return one destination's column types. Sources must agree on the type; the largest string length is used."""
    widest_rules: dict[str, ColumnRule] = {}
    for rule in sorted(mapping.rules, key=lambda rule: -(rule.stored_type.length or 0)):
        widest_rule = widest_rules.setdefault(rule.destination_column.lower(), rule)
        if widest_rule.stored_type.spark_type != rule.stored_type.spark_type:
            raise MappingError(
                f"{rule} is {rule.stored_type.name}, but {widest_rule} is {widest_rule.stored_type.name}"
            )
    return {
        widest_rules[name].destination_column: widest_rules[name].stored_type
        for name in sorted(widest_rules)
    }


def standard_transform(raw_df: DataFrame, destination: str) -> PairTransform:
    """Build the standard transform for Customers, CustomerAddresses, Sales or AfterSales."""
    return PairTransform(raw_df, STANDARD_MAPPING.only(destination=destination))


def clean(raw_df: DataFrame, destination: str) -> DataFrame:
    """Return the rows accepted by :func:`standard_transform`, for use in downstream queries.

    The row count is published as an observed metric. This also blocks predicate pushdown, so a downstream filter
    on a clean column uses the computed value instead of evaluating its rule a second time.
    """
    accepted_df = standard_transform(raw_df, destination).accepted()
    return accepted_df.observe(
        f"{destination}-{uuid.uuid4().hex}", F.count("*").alias("rows")
    )
