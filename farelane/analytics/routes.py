"""What routes are driven, how long they take and what they cost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, hour, lit, when

from farelane.functions.amounts import exact_sum, in_units
from farelane.operators.combine import join_null_safe
from farelane.operators.distribution import quantile_position, exact_quantiles
from farelane.operators.ranking import top_n_per_group
from farelane.plans.reports import borough_or_unknown, pickup_month
from farelane.plans.staging import add_zone_labels, filter_known_zones
from farelane.schemas import ROUTE_KEY, TRIP_KEY
from farelane.session import materialize

# A fare is an outlier this many spreads beyond a quartile, in a group of at least this many trips.
# Flat-fare routes have no spread at all, hence the floor.
OUTLIER_IQR_MULTIPLIER = 3
MIN_OUTLIER_GROUP_SIZE = 8
MIN_IQR = 1.0


def find_busiest_routes(
    staged: DataFrame, zones: DataFrame, count: int = 5
) -> DataFrame:
    """The routes between listed zones with the most trips, per month and pickup borough."""
    routes = staged.groupBy(pickup_month(), *ROUTE_KEY).agg(
        F.count("*").alias("trip_count"),
        exact_sum("total_amount").alias("total_revenue"),
    )
    listed = filter_known_zones(routes, zones)
    named = add_zone_labels(
        listed, zones, ["pickup_borough", "pickup_zone", "dropoff_zone"]
    )
    return top_n_per_group(
        named,
        ["pickup_month", "pickup_borough"],
        [desc("trip_count"), *ROUTE_KEY],
        count,
    ).select(
        "pickup_month",
        "pickup_borough",
        "place",
        *ROUTE_KEY,
        "pickup_zone",
        "dropoff_zone",
        "trip_count",
        "total_revenue",
    )


def compute_duration_percentiles(staged: DataFrame) -> DataFrame:
    """Exact median, 90th and 99th percentile and longest duration per borough pair and hour of the day."""
    trips = staged.select(
        borough_or_unknown("pickup"),
        borough_or_unknown("dropoff"),
        hour("pickup_datetime").alias("pickup_hour"),
        "trip_duration_minutes",
    )
    positions = {
        f"p{percent}_minutes": quantile_position(percent, 100)
        for percent in (50, 90, 99)
    }
    quantiles = exact_quantiles(
        trips,
        trips.columns[:-1],
        "trip_duration_minutes",
        {**positions, "max_minutes": quantile_position(1, 1)},
    )
    return quantiles.withColumnRenamed("row_count", "trip_count")


def find_fare_outliers(staged: DataFrame) -> DataFrame:
    """Trips whose fare lies far outside the quartiles of their route and rate. A fare on the limit is fine."""
    group = [*ROUTE_KEY, "rate_code_id"]
    trips = staged.filter(
        col("pu_location_id").isNotNull() & col("do_location_id").isNotNull()
    )
    positions = {
        "lower_quartile": quantile_position(1, 4),
        "upper_quartile": quantile_position(3, 4),
    }
    judged = exact_quantiles(trips, group, "fare_amount", positions).filter(
        col("row_count") >= MIN_OUTLIER_GROUP_SIZE
    )
    # Once their size is known, the quartiles go to the trips and not the other way.
    quartiles = materialize(judged, "route-quartiles")

    fare, lower, upper = map(in_units, ["fare_amount", *positions])
    margin = OUTLIER_IQR_MULTIPLIER * greatest(upper - lower, in_units(lit(MIN_IQR)))
    side = when(fare > upper + margin, "high").when(fare < lower - margin, "low")
    return (
        join_null_safe(trips, quartiles, group)
        .select(
            *TRIP_KEY,
            "rate_code_id",
            col("row_count").alias("group_trips"),
            *positions,
            side.alias("side"),
        )
        .filter(col("side").isNotNull())
    )
