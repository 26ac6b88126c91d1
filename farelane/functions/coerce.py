"""Coerce source columns of any type to timestamps, doubles and integers. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    lit,
    regexp_replace,
    rint,
    trim,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from farelane.functions.nulls import nan_to_null
from farelane.functions.times import from_epoch_micros

NANOS_PER_MICRO = 1000

# Spark's casts also accept other formats ('2022', 'NaN', '1d'), so strings are validated first.
_LOCAL_TIME = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_UTC_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"
_DECIMAL = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
_SHORT_INTEGER = r"[+-]?\d{1,18}"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def is_present(value: Column, stored: DataType) -> Column:
    """Check that the source value is not null, a floating-point NaN or a blank string."""
    if isinstance(stored, StringType):
        return value.isNotNull() & (trim(value) != "")
    if isinstance(stored, DoubleType | FloatType):
        return nan_to_null(value).isNotNull()
    return value.isNotNull()


def to_time(value: Column, stored: DataType) -> Column:
    """Convert to a UTC timestamp. Strings must be ISO 8601 datetimes and are read as UTC if they have no offset.

    Integers are treated as epoch nanoseconds, which is how Spark reads Parquet's nanosecond timestamps.
    """
    if isinstance(stored, TimestampNTZType | DateType):
        return value.cast("timestamp_ntz")
    if isinstance(stored, TimestampType):
        return from_epoch_micros(unix_micros(value))
    if isinstance(stored, IntegralType):
        return from_epoch_micros(call_function("div", value, lit(NANOS_PER_MICRO)))
    text = trim(value.cast("string"))
    with_seconds = regexp_replace(text, r"\A(.{16})(?!:)", "$1:00")
    utc_timestamp = from_epoch_micros(
        unix_micros(with_seconds.try_cast("timestamp_ltz"))
    )
    naive_timestamp = when(
        _full_match(text, _LOCAL_TIME), text.try_cast("timestamp_ntz")
    )
    return naive_timestamp.when(
        _full_match(text, _LOCAL_TIME + _UTC_OFFSET), utc_timestamp
    )


def to_real(value: Column, stored: DataType) -> Column:
    """Convert to a double. Strings must be finite decimals, with optional surrounding spaces, sign and exponent."""
    if isinstance(stored, NumericType):
        return nan_to_null(value.cast("double"))
    text = trim(value.cast("string"))
    number = text.try_cast("double")
    return when(_full_match(text, _DECIMAL) & (F.abs(number) < float("inf")), number)


def to_integer(value: Column, stored: DataType) -> Column:
    """Convert to a 64-bit integer. '1.0' and '1e2' are valid; fractional or out-of-range values become null."""
    if isinstance(stored, IntegralType):
        return value.cast("long")
    if isinstance(stored, NumericType):
        return when(value == value.try_cast("long"), value.try_cast("long"))
    text = trim(value.cast("string"))
    # The decimal cast preserves all 19 digits of a large ID; the double cast detects fractions below its scale.
    as_decimal = text.try_cast("decimal(38,19)")
    as_long = as_decimal.try_cast("long")
    direct_cast = when(_full_match(text, _SHORT_INTEGER), text.try_cast("long"))
    return direct_cast.when(
        _full_match(text, _DECIMAL)
        & (as_decimal == as_long)
        & (text.try_cast("double") == as_long),
        as_long,
    )


def has_fraction(value: Column, stored: DataType) -> Column:
    number = to_real(value, stored)
    return number != rint(number)


def coerce(value: Column, stored: DataType, target_type: DataType) -> Column:
    """Convert to ``target_type``, which must be ``timestamp_ntz``, ``double`` or ``long``."""
    converters = {TimestampNTZType: to_time, DoubleType: to_real, LongType: to_integer}
    return converters[type(target_type)](value, stored)
