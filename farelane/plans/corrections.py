"""Late-arriving and corrected records: upserts, change history and arrival lag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    inline,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    size,
    struct,
    when,
    zeroifnull,
)

from farelane.functions.amounts import exact_sum, in_units, sum_or_zero
from farelane.functions.nulls import replace_nans_with_null
from farelane.functions.times import to_date, epoch_micros, month_start
from farelane.operators.combine import join_null_safe
from farelane.operators.ranking import deduplicate_by_key
from farelane.periods import Period
from farelane.plans.reports import pickup_month, trip_date
from farelane.plans.staging import is_valid, latest_records, filter_valid_trips
from farelane.schemas import RAW_TRIP, TRIP_DETAILS, TRIP_KEY, drop_fields
from farelane.session import Scratch
from farelane.sketches.membership import BroadcastBloomFilter
from farelane.storage.merge import merge
from farelane.storage.table import WriteDistribution, TableSpec
from farelane.storage.warehouse import BY_PICKUP_DAY, Warehouse

CURRENT_TRIPS = TableSpec(
    "staging.current_trips", RAW_TRIP, BY_PICKUP_DAY, WriteDistribution.BY_SIZE
)

TRIP_COLUMNS = tuple(drop_fields(RAW_TRIP, "extracted_at").names)
# A refund matches its original trip on these columns and negates the fare.
JOURNEY_KEY = tuple(name for name in TRIP_KEY if name != "fare_amount")
# Additive detail columns. The remaining detail columns are categorical codes.
MEASURE_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "congestion_surcharge",
)
REPORT_KEY = ("trip_date", "taxi_type", "payment_type_name")
AMOUNT_TOLERANCE = 0.005


def get_latest_with_duplicate_counts(raw_df: DataFrame) -> DataFrame:
    """Return the latest raw record per trip, valid or not, with counts of its ``copies`` and distinct ``extractions``.

    Uses a single aggregation, so skewed keys (e.g. from a stuck meter) are combined map-side before the only shuffle.
    The set of extraction timestamps per trip is bounded by the number of runs.
    """
    extracted_at = col("extracted_at")
    # Structs sort nulls first, so prefix each column with an is-null flag to sort them last.
    tiebreakers = (
        field
        for name in TRIP_DETAILS
        for field in (isnull(name).alias(f"no_{name}"), col(name))
    )
    sort_key = struct(
        extracted_at.isNull().alias("unstamped"),
        (-epoch_micros(extracted_at)).alias("age"),
        *tiebreakers,
        extracted_at,
    )
    return (
        replace_nans_with_null(raw_df)
        .groupBy(*TRIP_KEY)
        .agg(
            F.min(sort_key).alias("latest"),
            count("*").alias("copies"),
            size(collect_set(extracted_at)).cast("long").alias("extractions"),
        )
        .select("*", "latest.*")
        .select(*RAW_TRIP.names, "copies", "extractions")
    )


def merge_corrections(warehouse: Warehouse, batch: DataFrame, period: Period) -> None:
    """Upsert raw records into ``staging.current_trips``, rewriting only day partitions with a corrected trip.

    A stored record is replaced only by a higher-ranked one, so the merge is idempotent and batches may
    arrive out of order. Within the batch, only trips with duplicate keys are ranked.
    """
    valid_df = filter_valid_trips(batch, period).select(*RAW_TRIP.names)
    with Scratch(warehouse.spark, "corrections") as scratch:
        possible_duplicates_df, unique_df = BroadcastBloomFilter.of_repeats(
            valid_df, TRIP_KEY, scratch
        ).split(valid_df)
        deduplicated_df = unique_df.union(latest_records(possible_duplicates_df))
        merge(
            warehouse[CURRENT_TRIPS],
            deduplicated_df,
            TRIP_KEY,
            latest_records,
            one_per_key=True,
        )


def classify_merge_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each current trip ``inserted``, ``updated`` or ``unchanged``, ignoring changes to ``extracted_at``."""
    previous_df = before.select(*TRIP_KEY, struct(*TRIP_DETAILS).alias("earlier"))
    outcome = (
        when(isnull("earlier"), "inserted")
        .when(col("earlier") == struct(*TRIP_DETAILS), "unchanged")
        .otherwise("updated")
    )
    return join_null_safe(after, previous_df, TRIP_KEY, "left").select(
        *after.columns, outcome.alias("outcome")
    )


def build_version_history(raw_df: DataFrame, period: Period) -> DataFrame:
    """Build an SCD Type 2 history with one row per trip version and its validity range in extraction time.

    An unchanged re-extraction does not create a version, but reverting to earlier values does. Each trip
    is deduplicated to one row per extraction before its rows are shuffled to a single task.
    """
    extractions_df = deduplicate_by_key(
        filter_valid_trips(raw_df, period),
        [*TRIP_KEY, "extracted_at"],
        [asc_nulls_last(name) for name in TRIP_DETAILS],
    )
    trip_window = Window.partitionBy(*TRIP_KEY).orderBy("extracted_at")
    details = struct(*TRIP_DETAILS)
    return (
        extractions_df.withColumn(
            "changed", ~details.eqNullSafe(lag(details).over(trip_window))
        )
        .filter("changed")
        .select(
            *TRIP_COLUMNS,
            row_number().over(trip_window).cast("long").alias("version_number"),
            col("extracted_at").alias("valid_from"),
            lead("extracted_at").over(trip_window).alias("valid_to"),
        )
    )


def count_changes_per_column(versions_df: DataFrame) -> DataFrame:
    """Count how often a new version changed, ``filled`` or ``cleared`` a value, per pickup month and column.

    ``net_change`` is the sum of a measure's deltas, treating nulls as 0. It is null for categorical columns.
    """
    previous_details = lag(struct(*TRIP_DETAILS)).over(
        Window.partitionBy(*TRIP_KEY).orderBy("valid_from")
    )

    def build_column_diff(name: str) -> Column:
        old_value = col("earlier")[name]
        new_value = col(name)
        delta = (
            zeroifnull(new_value) - zeroifnull(old_value)
            if name in MEASURE_COLUMNS
            else lit(None)
        )
        return struct(
            lit(name).alias("column_name"),
            (~new_value.eqNullSafe(old_value)).alias("changed"),
            old_value.isNull().alias("filled"),
            new_value.isNull().alias("cleared"),
            delta.cast("double").alias("growth"),
        )

    return (
        versions_df.withColumn("earlier", previous_details)
        .filter(col("earlier").isNotNull())
        .select(pickup_month(), inline(array(*map(build_column_diff, TRIP_DETAILS))))
        .filter("changed")
        .groupBy("pickup_month", "column_name")
        .agg(
            count("*").alias("corrections"),
            count_if("filled").alias("filled"),
            count_if("cleared").alias("cleared"),
            exact_sum("growth").alias("net_change"),
        )
    )


def diff_trips_reports(old_report_df: DataFrame, new_report_df: DataFrame) -> DataFrame:
    """Return the rows ``added``, ``removed`` or ``changed`` between two versions of the trips report."""

    def select_metrics(report_df: DataFrame, prefix: str) -> DataFrame:
        metrics = col("trip_count").alias(f"{prefix}_trips"), col(
            "total_revenue"
        ).alias(f"{prefix}_revenue")
        return report_df.select(*REPORT_KEY, *metrics)

    revenue_changed = F.abs(
        in_units("new_revenue") - in_units("old_revenue")
    ) >= in_units(lit(AMOUNT_TOLERANCE))
    change_type = (
        when(isnull("old_trips"), "added")
        .when(isnull("new_trips"), "removed")
        .when((col("old_trips") != col("new_trips")) | revenue_changed, "changed")
    )
    return (
        join_null_safe(
            select_metrics(old_report_df, "old"),
            select_metrics(new_report_df, "new"),
            REPORT_KEY,
            "full",
        )
        .select(
            *REPORT_KEY,
            change_type.alias("difference"),
            "old_trips",
            "new_trips",
            "old_revenue",
            "new_revenue",
        )
        .filter(col("difference").isNotNull())
    )


def count_first_arrivals(raw_df: DataFrame, period: Period) -> DataFrame:
    """Count trips by pickup day and ``lag_days``, the number of days from pickup to first extraction."""
    lag_days = datediff(to_date("first_extracted"), to_date("pickup_datetime")).cast(
        "long"
    )
    return (
        filter_valid_trips(raw_df, period)
        .groupBy(*TRIP_KEY)
        .agg(F.min("extracted_at").alias("first_extracted"))
        .groupBy(trip_date(), lag_days.alias("lag_days"))
        .agg(count("*").alias("trip_count"))
    )


def compute_arrival_lags(raw_df: DataFrame, period: Period) -> DataFrame:
    """Compute the arrival lag distribution per pickup month: trip count and cumulative share by ``lag_days``."""
    month_window = Window.partitionBy("pickup_month")
    cumulative_share = F.sum("trip_count").over(
        month_window.orderBy("lag_days")
    ) / F.sum("trip_count").over(month_window)
    return (
        count_first_arrivals(raw_df, period)
        .groupBy(month_start("trip_date").alias("pickup_month"), "lag_days")
        .agg(F.sum("trip_count").alias("trip_count"))
        .withColumn("cumulative_share", cumulative_share)
    )


def compute_fares_net_of_refunds(raw_df: DataFrame, period: Period) -> DataFrame:
    """Compute daily gross and net fares, accounting for the refunds that staging filters out.

    Grouping by absolute fare puts a trip and its refund in the same group, which avoids a join.
    """
    is_refund = coalesce(col("fare_amount") < 0, lit(False))
    fares_df = (
        raw_df.filter(period.contains("pickup_datetime") & (is_valid() | is_refund))
        .groupBy(*JOURNEY_KEY, F.abs("fare_amount").alias("fare"))
        .agg(bool_or(~is_refund).alias("charged"), bool_or(is_refund).alias("refunded"))
    )
    charged = col("charged")
    refunded = col("refunded")
    fare = col("fare")
    return fares_df.groupBy(trip_date()).agg(
        count_if(charged).alias("trip_count"),
        sum_or_zero(when(charged, fare)).alias("gross_fare"),
        count_if(refunded).alias("refunds"),
        count_if(charged & refunded).alias("matched_refunds"),
        sum_or_zero(when(charged & refunded, fare)).alias("refunded_fare"),
        sum_or_zero(when(charged & ~refunded, fare)).alias("net_fare"),
    )
