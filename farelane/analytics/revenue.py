"""Revenue and payment analyses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    lag,
    lit,
    map_from_entries,
    row_number,
    struct,
    try_divide,
    when,
)

from farelane.functions.amounts import exact_sum
from farelane.functions.times import date_range, month_start
from farelane.periods import RunWindow
from farelane.plans.reports import borough_or_unknown, pickup_month

DAYS_PER_WEEK = 7


def compute_revenue_subtotals(staged_df: DataFrame) -> DataFrame:
    """Roll up trips and revenue by month, taxi type and pickup borough, with subtotals at each coarser ``grain``."""
    rollup_keys = ["pickup_month", "taxi_type", "pickup_borough"]
    # Pre-aggregate by zone so the rollup expands a few thousand rows instead of every trip.
    zone_totals_df = staged_df.groupBy(
        pickup_month(), "taxi_type", borough_or_unknown("pickup"), "pu_location_id"
    ).agg(
        count("*").alias("trips"),
        exact_sum("total_amount").alias("revenue"),
        exact_sum("fare_amount").alias("fares"),
    )
    grain = (
        when(grouping("pickup_month") == 1, "all")
        .when(grouping("taxi_type") == 1, "month")
        .when(grouping("pickup_borough") == 1, "taxi_type")
        .otherwise("borough")
    )
    metrics = {
        "trip_count": F.sum("trips"),
        "total_revenue": exact_sum("revenue"),
        "mean_fare": exact_sum("fares") / F.sum("trips"),
        "active_zones": count_distinct("pu_location_id"),
    }
    rollup_df = zone_totals_df.rollup(*rollup_keys).agg(
        grain.alias("grain"), *(expr.alias(name) for name, expr in metrics.items())
    )
    return rollup_df.select("grain", *rollup_keys, *metrics)


def compute_borough_trend(borough_report_df: DataFrame, window: RunWindow) -> DataFrame:
    """Compute daily totals per borough with a seven-day rolling mean, week-on-week ratio and month-to-date revenue."""
    daily_df = borough_report_df.groupBy("pickup_borough", "trip_date").agg(
        struct(
            F.sum("trip_count").alias("trips"),
            exact_sum("total_revenue").alias("revenue"),
        ).alias("totals")
    )
    # Zero-fill missing dates using a map keyed by date, which avoids a second scan of the report.
    day_totals = col("by_day")[col("trip_date")]
    filled_df = (
        daily_df.groupBy("pickup_borough")
        .agg(
            map_from_entries(collect_list(struct("trip_date", "totals"))).alias(
                "by_day"
            )
        )
        .withColumn("trip_date", explode(date_range(window.days[0], window.days[-1])))
        .select(
            "pickup_borough",
            "trip_date",
            coalesce(day_totals["trips"], lit(0)).alias("trip_count"),
            coalesce(day_totals["revenue"], lit(0.0)).alias("total_revenue"),
        )
    )
    borough_window = Window.partitionBy("pickup_borough").orderBy("trip_date")
    prior_week_trips = lag("trip_count", DAYS_PER_WEEK).over(borough_window)
    rolling_mean = avg("trip_count").over(
        borough_window.rowsBetween(1 - DAYS_PER_WEEK, 0)
    )
    month_to_date_window = Window.partitionBy(
        "pickup_borough", month_start("trip_date")
    ).orderBy("trip_date")
    return filled_df.withColumns(
        {
            "mean_trips_7d": when(
                row_number().over(borough_window) >= DAYS_PER_WEEK, rolling_mean
            ),
            "week_ratio": try_divide("trip_count", prior_week_trips),
            "month_revenue": F.sum("total_revenue").over(month_to_date_window),
        }
    )


def compute_payment_shares(staged_df: DataFrame) -> DataFrame:
    """Compute each payment type's trip share and tip metrics by month and borough. Tip metrics exclude null tips."""
    fare_if_tip_known = when(col("tip_amount").isNotNull(), col("fare_amount"))
    payments_df = staged_df.groupBy(
        pickup_month(), borough_or_unknown("pickup"), "payment_type_name"
    ).agg(
        count("*").alias("trip_count"),
        try_divide(count_if(col("tip_amount") > 0), count("tip_amount")).alias(
            "tipped_share"
        ),
        try_divide(exact_sum("tip_amount"), exact_sum(fare_if_tip_known)).alias(
            "tip_rate"
        ),
    )
    partition_keys = ["pickup_month", "pickup_borough"]
    share = col("trip_count") / F.sum("trip_count").over(
        Window.partitionBy(*partition_keys)
    )
    return payments_df.select(
        *partition_keys,
        "payment_type_name",
        "trip_count",
        share.alias("trip_share"),
        "tipped_share",
        "tip_rate"
    )
