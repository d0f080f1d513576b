"""Data types that a mapping can declare, and safe casts to them without truncation or overflow."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from forecourt.functions.dates import ISO_FORMATS, parse_date, round_timestamp

DEFAULT_LENGTH = 255
NUMBER_PATTERN = r"\A\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]{1,3})?\s*\z"

TOO_LONG = "too_long"
OUT_OF_RANGE = "out_of_range"
NOT_CONVERTIBLE = "not_convertible"


@dataclass(frozen=True)
class CastResult:
    """A value cast to its stored type. When ``fits`` is false, ``reason`` gives the cause. Null input always fits."""

    value: Column
    fits: Column
    reason: Column


@dataclass(frozen=True)
class StoredType:
    """A target column type.

    ``length`` is the maximum string length. A numeric type holds any number with up to ``safe_digits`` integer digits.
    """

    name: str
    spark_type: DataType
    length: int | None = None
    safe_digits: int | None = None

    def fit(
        self, value: Column, source_type: DataType, is_number: bool = False
    ) -> CastResult:
        """Cast a value to this type. Numbers and timestamps round half away from zero; dates drop the time.

        Set ``is_number`` to skip format validation when a string is known to be a plain decimal.
        """
        if isinstance(source_type, (FloatType, DoubleType)):
            value = F.when(~F.isnan(value), value)
        if self.length is not None:
            text = value.cast("string")
            return CastResult(
                text,
                F.coalesce(F.length(text) <= self.length, F.lit(True)),
                F.lit(TOO_LONG),
            )
        if isinstance(self.spark_type, NumericType):
            parsed = value if is_number else _as_number(value, source_type)
            converted = self._store_number(parsed, source_type)
            in_range = converted.isNotNull()
        else:
            parsed = _as_timestamp(value, source_type)
            converted = parsed.cast("date") if self == DATE else round_timestamp(parsed)
            in_range = F.coalesce(self._in_calendar(parsed), F.lit(False))
        reason = F.when(parsed.isNull(), NOT_CONVERTIBLE).otherwise(OUT_OF_RANGE)
        return CastResult(converted, in_range | value.isNull(), reason)

    def _store_number(self, number: Column, source_type: DataType) -> Column:
        if isinstance(self.spark_type, FloatType):
            float_value = number.try_cast("double").cast("float")
            return F.when(F.abs(float_value) < float("inf"), float_value)
        if isinstance(self.spark_type, IntegralType) and not isinstance(
            source_type, IntegralType
        ):
            number = number.try_cast("decimal(20,0)")
        return number.try_cast(self.spark_type)

    def _in_calendar(self, ts: Column) -> Column:
        max_time = "23:59:59.999999" if self == DATE else "23:59:59.499999"
        return ts.between(
            F.expr("TIMESTAMP_NTZ '0001-01-01'"),
            F.expr(f"TIMESTAMP_NTZ '9999-12-31 {max_time}'"),
        )


def varchar(length: int) -> StoredType:
    return StoredType(f"varchar({length})", StringType(), length)


DECIMAL = StoredType("decimal(15,2)", DecimalType(15, 2), safe_digits=12)
DATE = StoredType("date", DateType())
TINYINT = StoredType("tinyint", ByteType(), safe_digits=2)

# Stored type for each declared type name other than varchar.
_DECLARED_TYPES = {
    "int": StoredType("int", IntegerType(), safe_digits=9),
    "bigint": StoredType("bigint", LongType(), safe_digits=18),
    "decimal": DECIMAL,
    "float": StoredType("float", FloatType(), safe_digits=38),
    "date": DATE,
    "datetime": StoredType("datetime", TimestampNTZType()),
    "boolean": TINYINT,
    "bit": TINYINT,
}


def stored_type(declared_type: str | None, max_length: int | None = None) -> StoredType:
    """How a declared type is stored. Case is ignored, padding is not, and an unknown name means ``varchar(255)``."""
    name = (declared_type or "").lower()
    if name == "varchar" and max_length is not None:
        return varchar(max_length)
    return _DECLARED_TYPES.get(name, varchar(DEFAULT_LENGTH))


def stored_type_name(declared_type: Column, max_length: Column) -> Column:
    """Return the :func:`stored_type` name for each row of a mapping table."""
    type_map = F.create_map(
        *(
            F.lit(text)
            for name, dtype in _DECLARED_TYPES.items()
            for text in (name, dtype.name)
        )
    )
    length = F.coalesce(
        F.when(F.lower(declared_type) == "varchar", max_length), F.lit(DEFAULT_LENGTH)
    )
    return F.coalesce(
        F.try_element_at(type_map, F.lower(declared_type)),
        F.format_string("varchar(%d)", length),
    )


def _as_number(value: Column, source_type: DataType) -> Column:
    """Return the value if it represents a number of any magnitude, otherwise null. Booleans become integers."""
    if isinstance(source_type, NumericType):
        return value
    if isinstance(source_type, BooleanType):
        return value.cast("int")
    if isinstance(source_type, StringType):
        return F.when(value.rlike(NUMBER_PATTERN), value)
    return F.lit(None).cast("int")


def _as_timestamp(value: Column, source_type: DataType) -> Column:
    """Convert a date, timestamp or ISO string to ``timestamp_ntz``. Other values become null."""
    if isinstance(source_type, (DateType, TimestampType, TimestampNTZType)):
        return value.cast("timestamp_ntz")
    if isinstance(source_type, StringType):
        return F.when(value.rlike(r"\A\s*[0-9]"), parse_date(value, ISO_FORMATS))
    return F.lit(None).cast("timestamp_ntz")
