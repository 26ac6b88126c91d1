"""Fleet demand analyses by zone and time."""

from collections import Counter
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    element_at,
    hour,
    lit,
    stack,
    try_divide,
    when,
)

from farelane.functions.times import to_date, iso_weekday
from farelane.operators.distribution import exact_median
from farelane.operators.timeline import (
    compute_daily_peak_concurrency,
    compute_time_to_next_event,
)
from farelane.periods import RunWindow
from farelane.plans.staging import filter_known_zones

MAX_PICKUP_WAIT = timedelta(hours=1)


def compute_hourly_demand(staged_df: DataFrame, window: RunWindow) -> DataFrame:
    """Compute trip count, trips per day and exact median speed per pickup zone and hour of the week."""
    miles = col("trip_distance")
    minutes = col("trip_duration_minutes")
    group_keys = ["pu_location_id", "pickup_weekday", "pickup_hour"]
    trips_df = staged_df.filter(col("pu_location_id").isNotNull()).withColumns(
        {
            "pickup_weekday": iso_weekday("pickup_datetime"),
            "pickup_hour": hour("pickup_datetime"),
            "mph": when((miles > 0) & (minutes > 0), 60 * miles / minutes),
        }
    )
    weekday_counts = Counter(day.isoweekday() for day in window.days)
    num_days = element_at(
        lit([weekday_counts[weekday] for weekday in range(1, 8)]), col("pickup_weekday")
    )
    return exact_median(trips_df, group_keys, "mph").select(
        *group_keys,
        col("row_count").alias("trip_count"),
        try_divide("row_count", num_days).alias("trips_per_day"),
        col("median").alias("median_mph"),
    )


def compute_net_flows(staged_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Compute daily and cumulative net flow (dropoffs minus pickups) per zone, for trips between known zones."""
    flows_df = (
        filter_known_zones(staged_df, zones_df)
        .select(_explode_trip_events())
        .groupBy("location_id", to_date("time").alias("flow_date"))
        .agg(
            count_if("is_pickup").alias("pickups"),
            count_if(~col("is_pickup")).alias("dropoffs"),
        )
        .withColumn("net_flow", col("dropoffs") - col("pickups"))
        .withColumn(
            "running_net",
            F.sum("net_flow").over(
                Window.partitionBy("location_id").orderBy("flow_date")
            ),
        )
    )
    return flows_df.join(zones_df, "location_id").select(
        "location_id",
        "flow_date",
        "borough",
        "pickups",
        "dropoffs",
        "net_flow",
        "running_net",
    )


def compute_peak_concurrency(staged_df: DataFrame, window: RunWindow) -> DataFrame:
    """Compute peak concurrent trips per day and taxi type, and the time each peak was first reached."""
    peaks_df = compute_daily_peak_concurrency(
        staged_df, ["taxi_type"], "pickup_datetime", "dropoff_datetime", window
    )
    return peaks_df.withColumnsRenamed({"day": "service_date", "peak": "peak_trips"})


def compute_pickup_waits(
    staged_df: DataFrame, max_wait: timedelta = MAX_PICKUP_WAIT
) -> DataFrame:
    """Aggregate the time from dropoff to next pickup per zone and taxi type, ignoring waits over ``max_wait``."""
    group_keys = ["location_id", "taxi_type"]
    events_df = staged_df.select("taxi_type", _explode_trip_events()).filter(
        col("location_id").isNotNull()
    )
    served_count = F.sum(
        when(col("wait_seconds").isNotNull(), col("waiting")).otherwise(0)
    )
    return (
        compute_time_to_next_event(events_df, group_keys, "time", "is_pickup", max_wait)
        .groupBy(*group_keys)
        .agg(
            F.sum("waiting").alias("dropoffs"),
            served_count.alias("served_dropoffs"),
            try_divide(F.sum(col("wait_seconds") * col("waiting")), served_count).alias(
                "mean_wait_seconds"
            ),
            F.max("wait_seconds").alias("max_wait_seconds"),
        )
    )


def _explode_trip_events() -> Column:
    """Explode each trip into a pickup event and a dropoff event, each with a location and timestamp."""
    pickup = col("pu_location_id"), col("pickup_datetime"), lit(True)
    dropoff = col("do_location_id"), col("dropoff_datetime"), lit(False)
    return stack(lit(2), *pickup, *dropoff).alias("location_id", "time", "is_pickup")
