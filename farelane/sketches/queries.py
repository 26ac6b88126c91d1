"""Entry points for running approximate queries and sampling on extracts or a warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farelane.dataset import open_dataset, windowed
from farelane.periods import RunWindow
from farelane.plans.reports import borough_or_unknown, pickup_month
from farelane.plans.staging import extracted_before
from farelane.schemas import TRIP_KEY
from farelane.session import new_scratch_path
from farelane.sketches import cardinality, frequency
from farelane.sketches.membership import BloomFilter
from farelane.sketches.sampling import stratified_sample
from farelane.storage.warehouse import Warehouse

# Rows extracted before this cutoff form the history that later rows are checked against for duplicates.
HISTORY_END = datetime(2022, 4, 1)


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct trip count per month and taxi type without deduplicating the raw table."""
    return cardinality.distinct_trips_per_month(open_dataset(spark, data_dir).raw_trips)


def approx_rolling_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct counts of ingested trips from stored daily sketches."""
    warehouse = Warehouse.scratch(spark)
    cardinality.update_daily_sketches(
        warehouse, open_dataset(spark, data_dir).raw_trips
    )
    return cardinality.rolling_distinct_trips(
        warehouse[cardinality.DAILY_SKETCHES].read()
    )


@windowed
def approx_fare_quantiles(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Estimate the median and upper quantiles of fare, tip, distance and duration per pickup borough."""
    columns = ["fare_amount", "tip_amount", "trip_distance", "trip_duration_minutes"]
    staged_df = open_dataset(spark, data_dir).staged(window, "pickup_borough", *columns)
    return frequency.approximate_quantiles(
        staged_df.select(borough_or_unknown("pickup"), *columns),
        ["pickup_borough"],
        columns,
    )


def approx_hot_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip keys that account for more than 0.1% of the raw table, a sign of a stuck taxi meter."""
    return frequency.find_frequent_keys(
        open_dataset(spark, data_dir).raw_trips, TRIP_KEY
    )


def screen_seen_trips(
    spark: SparkSession, data_dir: str, history_end: datetime = HISTORY_END
) -> DataFrame:
    """Classify trips as definitely new or possible duplicates using a stored Bloom filter of earlier extractions."""
    raw_df = open_dataset(spark, data_dir).raw_trips
    path = new_scratch_path(spark, "seen-trips")
    is_history = extracted_before(history_end)
    BloomFilter.build(raw_df.filter(is_history), TRIP_KEY).save(path)
    return BloomFilter.load(spark, path).screen(raw_df.filter(~is_history))


@windowed
def audit_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = 25,
    seed: int = 42,
    window: RunWindow | None = None,
) -> DataFrame:
    """Return a deterministic, weighted trip sample for manual review, stratified by month, taxi type and borough."""
    staged_df = open_dataset(spark, data_dir).staged(
        window, "taxi_type", "pickup_borough"
    )
    trips_df = staged_df.select(
        *TRIP_KEY, pickup_month(), "taxi_type", borough_or_unknown("pickup")
    )
    sample_df = stratified_sample(
        trips_df, ["pickup_month", "taxi_type", "pickup_borough"], TRIP_KEY, size, seed
    )
    return sample_df.withColumnRenamed("stratum_rows", "stratum_trips")
