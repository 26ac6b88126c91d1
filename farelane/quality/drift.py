"""Detect volume anomalies and distribution drift that row-level checks cannot catch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    lit,
    log10,
    median,
    rint,
    stack,
    weekday,
    when,
)

from farelane.functions.amounts import exact_sum
from farelane.functions.times import month_start
from farelane.operators.combine import join_null_safe
from farelane.operators.distribution import add_cumulative_counts, exact_median
from farelane.periods import Period
from farelane.plans.reports import trip_date
from farelane.schemas import DATE, TEXT, schema
from farelane.session import create_small_dataframe
from farelane.settings import TAXI_TYPES

# A day is anomalous when its trip count is above or below the baseline by more than this factor.
VOLUME_ANOMALY_FACTOR = 2
DRIFT_COLUMNS = ("fare_amount", "trip_distance", "trip_duration_minutes")
# Unit error thresholds: the minimum sample size, and how close log10 of the fare ratio must be to an integer.
MIN_SAMPLE_TRIPS = 5
MAGNITUDE_TOLERANCE = 0.25


def detect_volume_anomalies(
    staged_df: DataFrame, period: Period, taxi_types: Sequence[str] = TAXI_TYPES
) -> DataFrame:
    """Classify each taxi type's daily trip count against the median for that weekday, including days with no trips."""
    date_spine = [(day, taxi_type) for day in period.days for taxi_type in taxi_types]
    counts_df = staged_df.groupBy(trip_date(), "taxi_type").agg(
        count("*").alias("trip_count")
    )
    trip_count = col("trip_count")
    baseline = col("usual_trips")
    status = (
        when(trip_count == 0, "missing")
        .when(trip_count * VOLUME_ANOMALY_FACTOR < baseline, "low")
        .when(trip_count > baseline * VOLUME_ANOMALY_FACTOR, "high")
        .otherwise("normal")
    )
    return (
        create_small_dataframe(
            staged_df.sparkSession, date_spine, schema(trip_date=DATE, taxi_type=TEXT)
        )
        .join(counts_df, ["trip_date", "taxi_type"], "left")
        .fillna({"trip_count": 0})
        .withColumn(
            "usual_trips",
            median(trip_count).over(
                Window.partitionBy("taxi_type", weekday("trip_date"))
            ),
        )
        .withColumn("verdict", status)
    )


def compute_monthly_drift(
    staged_df: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance of each month from the previous one, per taxi type and column."""
    group_keys = ["taxi_type", "pickup_month", "column_name"]
    counts_df = (
        staged_df.select(
            "taxi_type", month_start("pickup_datetime").alias("month"), *columns
        )
        .unpivot(["taxi_type", "month"], list(columns), "column_name", "value")
        .groupBy("taxi_type", "month", "column_name", "value")
        .agg(count("value").alias("rows"))
        .filter(col("rows") > 0)
    )
    # Emit each count twice: for its own month, and as the baseline for the next.
    row_count = col("rows")
    zero = lit(0).cast("long")
    stacked_counts = stack(
        lit(2), col("month"), row_count, zero, add_months("month", 1), zero, row_count
    )
    paired_df = (
        counts_df.select(
            "taxi_type",
            "column_name",
            "value",
            stacked_counts.alias("pickup_month", "current", "previous"),
        )
        .groupBy(*group_keys, "value")
        .agg(F.sum("current").alias("current"), F.sum("previous").alias("previous"))
    )
    has_both_months = (col("current_total") > 0) & (col("previous_total") > 0)
    cdf_diff = col("current_through") / col("current_total") - col(
        "previous_through"
    ) / col("previous_total")
    return (
        add_cumulative_counts(
            paired_df, group_keys, "value", ["current", "previous"], has_both_months
        )
        .groupBy(*group_keys)
        .agg(
            F.max("current_total").alias("trip_count"),
            F.max("previous_total").alias("previous_count"),
            F.max(F.abs(cdf_diff)).alias("drift"),
        )
    )


def detect_unit_errors(staged_df: DataFrame) -> DataFrame:
    """Find the days on which a vendor's amounts are off by a power of ten, such as cents sent instead of dollars.

    Each day's median fare is compared with the median of the vendor's daily medians. ``excess_revenue``
    is how much the day's reported revenue would drop if the amounts were divided by ``factor``.
    """
    group_keys = ["trip_date", "vendor_id"]
    paid_df = staged_df.filter(col("fare_amount") > 0).select(
        trip_date(), "vendor_id", "fare_amount", "total_amount"
    )
    medians_df = exact_median(paid_df, group_keys, "fare_amount").toDF(
        *group_keys, "trip_count", "median_fare"
    )
    revenue_df = paid_df.groupBy(*group_keys).agg(
        exact_sum("total_amount").alias("revenue")
    )

    magnitude = log10(col("median_fare") / col("usual_fare"))
    is_unit_error = (rint(magnitude) != 0) & (
        F.abs(magnitude - rint(magnitude)) <= MAGNITUDE_TOLERANCE
    )
    errors_df = (
        medians_df.withColumn(
            "usual_fare", median("median_fare").over(Window.partitionBy("vendor_id"))
        )
        .filter((col("trip_count") >= MIN_SAMPLE_TRIPS) & is_unit_error)
        .withColumn("factor", F.pow(10, rint(magnitude)))
    )
    excess_revenue = col("revenue") - col("revenue") / col("factor")
    return join_null_safe(errors_df, revenue_df, group_keys).select(
        *errors_df.columns, excess_revenue.alias("excess_revenue")
    )
