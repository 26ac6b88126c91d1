"""Sums and means of double columns with decimal accuracy.

Floating-point sums depend on row order and can round to the wrong cent. Spark's decimal type avoids
this but is several times slower and can overflow. Instead, each amount is split into whole cents
and a remainder, which is 0 for ordinary monetary values. Whole cents sum exactly up to a total of
ninety trillion, beyond which the resulting double would no longer have cent precision anyway.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, log1p, nanvl, rint, signum, try_divide

from farelane.functions import ColumnOrName, as_column

SCALE_FACTOR = 1e6


def in_units(amount: ColumnOrName) -> Column:
    """Scale the amount to a whole number of millionths, for comparing individual amounts."""
    return rint(as_column(amount) * SCALE_FACTOR)


def sum_parts(amount: ColumnOrName) -> tuple[Column, Column]:
    """Sum the whole cents and the remainders separately. These partial sums can be re-aggregated."""
    cents = rint(as_column(amount) * 100)
    return F.sum(cents), F.sum(nanvl(as_column(amount) - cents / 100, lit(0.0)))


def total_from_parts(cents: Column, remainder: Column) -> Column:
    return cents / 100 + remainder


def rounded_mean_from_parts(cents: Column, remainder: Column, count: Column) -> Column:
    # Round the remainder first so that floating-point error cannot change how a half-cent tie is rounded.
    return F.round(try_divide(cents + rint(remainder * 1e10) / 1e8, count)) / 100


def exact_sum(amount: ColumnOrName) -> Column:
    """Sum non-null amounts without rounding them. Offsetting monetary amounts sum to exactly 0."""
    return total_from_parts(*sum_parts(amount))


def sum_or_zero(amount: ColumnOrName) -> Column:
    return coalesce(exact_sum(amount), lit(0.0))


def exact_mean(amount: ColumnOrName) -> Column:
    return try_divide(exact_sum(amount), F.count(amount))


def rounded_mean(amount: ColumnOrName) -> Column:
    """Return the mean to two decimal places, rounding half away from zero: 1.00 and 1.01 give 1.01."""
    return rounded_mean_from_parts(*sum_parts(amount), F.count(amount))


def log_bucket(amount: ColumnOrName, buckets_per_log_unit: int) -> Column:
    """Return the amount's log-scale bucket index, which is monotonic in the amount and has low cardinality."""
    return rint(signum(amount) * log1p(F.abs(amount)) * buckets_per_log_unit)
