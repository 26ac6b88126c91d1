"""Audits for diagnosing failed checks and tracing bad records to their source."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    rank,
    stack,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, StructField

from farelane.functions.amounts import (
    SCALE_FACTOR,
    exact_mean,
    exact_sum,
    in_units,
    sum_or_zero,
)
from farelane.functions.nulls import replace_nans_with_null
from farelane.operators.combine import join_null_safe, union_all
from farelane.periods import Period
from farelane.plans.corrections import REPORT_KEY
from farelane.plans.reports import pickup_month, trip_date
from farelane.plans.staging import LOOKUP_JOINS, Lookups, is_valid
from farelane.quality.declared import MAX_PLAUSIBLE_FARE, has_implausible_fare
from farelane.schemas import TRIP_KEY

# The primary key that staging declares to its consumers: the trip key without the dropoff time.
DECLARED_PRIMARY_KEY = (
    "pickup_datetime",
    "pu_location_id",
    "do_location_id",
    "fare_amount",
)
# A valid record counts as incomplete if any of these columns is null.
EXPECTED_COLUMNS = (
    "passenger_count",
    "payment_type",
    "rate_code_id",
    "pu_location_id",
    "do_location_id",
)
# The components of total_amount that have their own column, and the maximum expected sum of all other fees.
ITEMISED_CHARGES = ("fare_amount", "tip_amount", "tolls_amount", "congestion_surcharge")
MAX_EXTRA_CHARGES = 10.0


def find_unmatched_codes(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Return each column's codes missing from its lookup, including null, with row counts and extraction time ranges.

    Codes in all four columns are counted in one scan, and only the aggregated counts are joined to the lookups.
    """
    code_counts = (
        raw.unpivot(
            "extracted_at", [join.code for join in LOOKUP_JOINS], "column_name", "code"
        )
        .groupBy("column_name", "code")
        .agg(
            count("*").alias("row_count"),
            F.min("extracted_at").alias("first_extracted"),
            F.max("extracted_at").alias("last_extracted"),
        )
    )
    lookup_codes = union_all(
        getattr(lookups, join.lookup).select(
            lit(join.code).alias("column_name"), col(join.lookup_id).alias("code")
        )
        for join in LOOKUP_JOINS
    )
    row_share = (col("row_count") / raw.agg(count("*")).scalar()).alias("row_share")
    unmatched = code_counts.join(lookup_codes, ["column_name", "code"], "left_anti")
    return unmatched.select(
        "column_name",
        "code",
        "row_count",
        row_share,
        "first_extracted",
        "last_extracted",
    )


def find_key_collisions(staged: DataFrame) -> DataFrame:
    """Return the declared primary key values shared by more than one staged trip."""
    return (
        staged.groupBy(*DECLARED_PRIMARY_KEY)
        .agg(
            count("*").alias("trip_count"),
            F.min("dropoff_datetime").alias("first_dropoff"),
            F.max("dropoff_datetime").alias("last_dropoff"),
            exact_sum("total_amount").alias("total_revenue"),
        )
        .filter(col("trip_count") > 1)
    )


def split_implausible_fares_by_vendor(
    trips_report: DataFrame, staged: DataFrame
) -> DataFrame:
    """Break down report rows that fail the plausible-fare check by vendor, including vendors with plausible fares."""
    group_avg_fare = col("avg_fare").alias("group_avg_fare")
    failing_rows = trips_report.filter(has_implausible_fare()).select(
        *REPORT_KEY, group_avg_fare
    )
    vendor_stats = staged.groupBy(
        trip_date(), "taxi_type", "payment_type_name", "vendor_id"
    ).agg(
        count("*").alias("trip_count"),
        count_if(col("fare_amount") > MAX_PLAUSIBLE_FARE).alias("high_fares"),
        exact_mean("fare_amount").alias("mean_fare"),
    )
    return join_null_safe(vendor_stats, failing_rows, REPORT_KEY).select(
        *REPORT_KEY,
        "vendor_id",
        "group_avg_fare",
        "trip_count",
        "high_fares",
        "mean_fare"
    )


def profile_numeric_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute null, zero, negative and exact distinct counts, plus min, max and mean, per group and numeric column.

    All statistics are derived from a single table of value counts, so the input is scanned once.
    """
    numeric_fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in keys
    ]
    stack_args = [
        expr for field in numeric_fields for expr in _build_profile_entry(field)
    ]
    value_counts = (
        replace_nans_with_null(df)
        .select(
            *keys,
            stack(lit(len(numeric_fields)), *stack_args).alias(
                "column_name", "value", "exact_value"
            )
        )
        .groupBy(*keys, "column_name", "value", "exact_value")
        .agg(count("*").alias("rows"))
    )
    value = col("value")
    return value_counts.groupBy(*keys, "column_name").agg(
        F.sum("rows").alias("row_count"),
        _count_rows_where(value.isNull()).alias("null_count"),
        _count_rows_where(value == 0).alias("zero_count"),
        _count_rows_where(value < 0).alias("negative_count"),
        count(value).alias("distinct_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        try_divide(
            F.sum(value * col("rows")), _count_rows_where(value.isNotNull())
        ).alias("mean_value"),
    )


def rank_vendors_by_quality(raw: DataFrame, period: Period) -> DataFrame:
    """Rank vendors within each month by their share of invalid or incomplete records, lowest first."""
    is_incomplete = reduce(or_, map(isnull, EXPECTED_COLUMNS))
    counts_per_trip = (
        raw.filter(period.contains("pickup_datetime"))
        .groupBy("vendor_id", *TRIP_KEY)
        .agg(
            count("*").alias("rows"),
            count_if(is_valid()).alias("valid"),
            count_if(is_valid() & is_incomplete).alias("incomplete"),
        )
    )
    vendor_rank = rank().over(
        Window.partitionBy("pickup_month").orderBy("faulty_share")
    )
    return (
        counts_per_trip.groupBy(pickup_month(), "vendor_id")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(col("rows") - col("valid")).alias("invalid_rows"),
            F.sum("incomplete").alias("incomplete_rows"),
            (F.sum("valid") - count_if(col("valid") > 0)).alias("repeated_rows"),
        )
        .withColumn(
            "faulty_share",
            (col("invalid_rows") + col("incomplete_rows")) / col("row_count"),
        )
        .withColumn("place", vendor_rank.cast("long"))
    )


def find_total_amount_mismatches(
    staged: DataFrame, max_extra_charges: float = MAX_EXTRA_CHARGES
) -> DataFrame:
    """Count trips whose total does not reconcile with their itemised charges, for each affected day and vendor.

    A total may exceed the itemised sum by small fees that have no column. A total below the sum is ``undercharged``,
    and one more than ``max_extra_charges`` above it is ``overcharged``. Null charges count as 0.
    """
    itemised_total = sum(
        coalesce(in_units(name), lit(0.0)) for name in ITEMISED_CHARGES
    )
    difference = (in_units("total_amount") - itemised_total) / SCALE_FACTOR
    daily_stats = staged.groupBy(trip_date(), "vendor_id").agg(
        count("*").alias("trip_count"),
        count_if(difference < 0).alias("undercharged"),
        count_if(difference > max_extra_charges).alias("overcharged"),
        sum_or_zero(when(~difference.between(0, max_extra_charges), difference)).alias(
            "unexplained_amount"
        ),
    )
    return daily_stats.filter(col("undercharged") + col("overcharged") > 0)


def _build_profile_entry(field: StructField) -> tuple[Column, Column, Column]:
    # Also keep integers as longs, because casting to double loses precision for very large values.
    exact_value = (
        col(field.name) if isinstance(field.dataType, IntegralType) else lit(0)
    )
    return lit(field.name), col(field.name).cast("double"), exact_value.cast("long")


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("rows")).otherwise(0))
