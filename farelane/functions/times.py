"""Arithmetic on ``timestamp_ntz`` columns. Uses intervals, so daylight saving time cannot affect the results."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    pmod,
    rint,
    sequence,
    trunc,
    weekday,
)

from farelane.functions import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MICROS_PER_SECOND = 1_000_000


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def timestamp_lit(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def to_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(timestamp), "month")


def iso_weekday(timestamp: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(to_date(timestamp)) + 1


def date_range(start: date, end: date) -> Column:
    """Return an array of the dates from ``start`` to ``end``, inclusive."""
    return sequence(lit(start), lit(end))


def epoch_micros(timestamp: ColumnOrName) -> Column:
    return call_function(
        "div", as_column(timestamp) - timestamp_lit(EPOCH), lit(MICROSECOND)
    )


def from_epoch_micros(micros: ColumnOrName) -> Column:
    return timestamp_lit(EPOCH) + lit(MICROSECOND) * as_column(micros)


def time_bucket(micros: ColumnOrName, width: timedelta) -> Column:
    """Return the fixed-width bucket index for a time given in epoch microseconds."""
    micros = as_column(micros)
    width_micros = lit(to_micros(width))
    return call_function("div", micros - pmod(micros, width_micros), width_micros)


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating fractional seconds."""
    return (as_column(end) - as_column(start)).cast("long")


def duration_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Convert the whole seconds elapsed to minutes, rounded to two decimal places."""
    # Multiples of 1/60 never produce a tie at two decimal places, so the cheaper rint is safe to use.
    return rint(elapsed_seconds(start, end) * 100 / 60) / 100
