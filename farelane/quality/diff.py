"""Compare two versions of a trip table, such as before and after a rerun, or a test and a production warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, concat_ws, isnull, struct, when

from farelane.functions.nulls import key_hash
from farelane.operators.combine import join_null_safe
from farelane.periods import DaySet
from farelane.plans.reports import trip_date
from farelane.schemas import TRIP_KEY


def find_changed_days(old_df: DataFrame, new_df: DataFrame) -> DaySet:
    """Return the pickup days on which two duplicate-free tables differ, without shuffling trip rows.

    Each day's checksum is the XOR of the 64-bit row hashes, so rows present in both tables cancel out.
    """
    checksums_df = (
        old_df.unionByName(new_df)
        .groupBy(trip_date())
        .agg(bit_xor(key_hash(old_df.columns)).alias("residue"))
    )
    return DaySet(
        row.trip_date for row in checksums_df.filter(col("residue") != 0).collect()
    )


def find_changed_trips(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str] = TRIP_KEY
) -> DataFrame:
    """Return the staged trips that were ``added``, ``removed`` or ``changed`` (with their ``changed_columns``).

    Only the days that differ are joined, so confirming that two large tables match costs one scan of each.
    """
    in_changed_days = find_changed_days(old_df, new_df).contains("pickup_datetime")
    value_columns = [name for name in old_df.columns if name not in keys]
    before_df, after_df = (
        df.filter(in_changed_days).select(*keys, struct(*value_columns).alias(side))
        for side, df in (("old", old_df), ("new", new_df))
    )
    changed_names = (
        when(~col("old")[name].eqNullSafe(col("new")[name]), name)
        for name in value_columns
    )
    is_changed = col("old") != col("new")
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(is_changed, "changed")
    )
    changed_columns = when(is_changed, concat_ws(",", *changed_names))
    return (
        join_null_safe(before_df, after_df, keys, "full")
        .select(
            *keys,
            change_type.alias("difference"),
            changed_columns.alias("changed_columns")
        )
        .filter(col("difference").isNotNull())
    )
