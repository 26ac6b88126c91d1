"""Built-in analytics queries that run on extracts or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from farelane.analytics import fleet, revenue, routes
from farelane.dataset import open_dataset, windowed
from farelane.periods import RunWindow
from farelane.storage.warehouse import BOROUGH_REPORT


@windowed
def revenue_rollup(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Return trip count and revenue by month, taxi type and pickup borough, with subtotals."""
    staged_df = open_dataset(spark, data_dir).staged(
        window, "taxi_type", "pickup_borough", "total_amount"
    )
    return revenue.compute_revenue_subtotals(staged_df)


@windowed
def borough_daily_trend(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Return daily trips per borough with a seven-day rolling mean, week-on-week ratio and month-to-date revenue."""
    return revenue.compute_borough_trend(
        open_dataset(spark, data_dir).report(BOROUGH_REPORT, window), window
    )


@windowed
def payment_mix(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Return each payment type's trip share and tip metrics by month and pickup borough."""
    staged_df = open_dataset(spark, data_dir).staged(
        window, "pickup_borough", "payment_type_name", "tip_amount"
    )
    return revenue.compute_payment_shares(staged_df)


@windowed
def top_routes(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Return the top five routes by trip count per month and pickup borough."""
    dataset = open_dataset(spark, data_dir)
    return routes.find_busiest_routes(
        dataset.staged(window, "total_amount"), dataset.lookups.zones
    )


@windowed
def route_duration_percentiles(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Return exact trip duration percentiles per borough pair and hour of the day."""
    staged_df = open_dataset(spark, data_dir).staged(
        window, "pickup_borough", "dropoff_borough", "trip_duration_minutes"
    )
    return routes.compute_duration_percentiles(staged_df)


@windowed
def route_fare_outliers(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Return trips whose fare is an outlier for their route and rate code."""
    return routes.find_fare_outliers(
        open_dataset(spark, data_dir).stored_staged(window, "rate_code_id")
    )


@windowed
def zone_hour_demand(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Return demand and median speed by pickup zone and hour of the week."""
    staged_df = open_dataset(spark, data_dir).staged(
        window, "trip_distance", "trip_duration_minutes"
    )
    return fleet.compute_hourly_demand(staged_df, window)


@windowed
def zone_net_flow(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Return daily net flow (dropoffs minus pickups) per zone."""
    dataset = open_dataset(spark, data_dir)
    return fleet.compute_net_flows(dataset.staged(window), dataset.lookups.zones)


@windowed
def peak_concurrent_trips(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Return the peak number of concurrent trips per day and taxi type."""
    return fleet.compute_peak_concurrency(
        open_dataset(spark, data_dir).staged(window, "taxi_type"), window
    )


@windowed
def next_pickup_wait(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Return wait times from dropoff to next pickup, aggregated by zone and taxi type."""
    return fleet.compute_pickup_waits(
        open_dataset(spark, data_dir).staged(window, "taxi_type")
    )
