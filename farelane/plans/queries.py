"""Batch job entry points that run on extracts or a warehouse. Jobs that write tables use a scratch warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farelane.dataset import open_dataset, windowed
from farelane.periods import RunWindow
from farelane.plans import corrections, players, reports
from farelane.plans.bootstrap import get_or_build_warehouse
from farelane.plans.ingest import SALVAGED_TRIPS, salvage_trips
from farelane.plans.maintenance import compact_raw_table
from farelane.plans.refresh import refresh_from_raw
from farelane.plans.staging import extracted_before
from farelane.quality.suite import RECORD_ONLY
from farelane.settings import EXTRACTION_TIME, PUBLICATION_TIME
from farelane.sources.profiles import parse_profiles
from farelane.storage.sql import find_referenced_tables, query_warehouse
from farelane.storage.table import TableSpec
from farelane.storage.warehouse import (
    BOROUGH_REPORT,
    PLAYER_STATS,
    RATE_CODE_REPORT,
    RAW_TRIPS,
    STAGED_TRIPS,
    STANDARD_TABLES,
    TRIPS_REPORT,
    Warehouse,
)

LAYER_OVERVIEW_SQL = """
WITH raw AS (
    SELECT taxi_type, count(*) AS raw_rows FROM ingestion_trips GROUP BY taxi_type
), staged AS (
    SELECT taxi_type, count(*) AS staged_trips, count(location_id) AS trips_from_listed_zones
    FROM staging_trips LEFT JOIN ingestion_zone_lookup ON pu_location_id = location_id
    GROUP BY taxi_type
), reported AS (
    SELECT taxi_type, sum(trip_count) AS reported_trips, max(trip_date) AS last_day
    FROM reports_trips_report GROUP BY taxi_type
)
SELECT * FROM raw LEFT JOIN staged USING (taxi_type) LEFT JOIN reported USING (taxi_type)
"""


@windowed
def stage_trips(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Filter, deduplicate and enrich the raw trips, then write and validate the staging table."""
    return _build_refreshed_warehouse(spark, data_dir, window)[STAGED_TRIPS].read()


@windowed
def trips_report(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Write and validate the daily report by taxi type and payment method."""
    return _build_refreshed_warehouse(spark, data_dir, window, TRIPS_REPORT)[
        TRIPS_REPORT
    ].read()


@windowed
def borough_report(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Write and validate the daily report of trips between boroughs."""
    return _build_refreshed_warehouse(spark, data_dir, window, BOROUGH_REPORT)[
        BOROUGH_REPORT
    ].read()


@windowed
def rate_code_report(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Write and validate the daily report by taxi type and rate code."""
    return _build_refreshed_warehouse(spark, data_dir, window, RATE_CODE_REPORT)[
        RATE_CODE_REPORT
    ].read()


@windowed
def top_payment_types(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Return the top ten payment methods by trip count."""
    return reports.get_top_payment_types(
        open_dataset(spark, data_dir).report(TRIPS_REPORT, window)
    )


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    query: str = LAYER_OVERVIEW_SQL,
    window: RunWindow | None = None,
) -> DataFrame:
    """Run ``query`` against the standard tables. The default query counts trips per taxi type in each layer."""
    warehouse = get_or_build_warehouse(
        open_dataset(spark, data_dir),
        window,
        find_referenced_tables(query, STANDARD_TABLES),
    )
    return query_warehouse(warehouse, query)


def ingest_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and store trips delivered as text, replacing malformed values with null."""
    warehouse = Warehouse.scratch(spark)
    salvage_trips(
        warehouse, open_dataset(spark, data_dir).table("text_tripdata"), EXTRACTION_TIME
    )
    return warehouse[SALVAGED_TRIPS].read().drop("bad_columns")


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw row of each trip with its duplicate count, without any filtering."""
    return corrections.get_latest_with_duplicate_counts(
        open_dataset(spark, data_dir).raw_trips
    )


@windowed
def trip_version_history(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Return every version of each trip with its validity interval."""
    return corrections.build_version_history(
        open_dataset(spark, data_dir).raw_trips, window
    )


@windowed
def correction_impact(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Summarize how often and by how much corrections change each column."""
    return corrections.count_changes_per_column(
        trip_version_history(spark, data_dir, window)
    )


@windowed
def report_restatement(
    spark: SparkSession,
    data_dir: str,
    published_at: datetime = PUBLICATION_TIME,
    window: RunWindow | None = None,
) -> DataFrame:
    """Return the report rows added, removed or changed by records extracted since ``published_at``."""
    dataset = open_dataset(spark, data_dir)
    raw_at_publication = dataset.raw_trips.filter(extracted_before(published_at))
    published_report = reports.build_report_from_raw(
        TRIPS_REPORT, raw_at_publication, dataset.lookups, window
    )
    current_report = reports.build_report_from_raw(
        TRIPS_REPORT, dataset.raw_trips, dataset.lookups, window
    )
    return corrections.diff_trips_reports(published_report, current_report)


@windowed
def arrival_lag(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Compute the arrival lag of trip records in days, which determines the lookback needed by nightly runs."""
    return corrections.compute_arrival_lags(
        open_dataset(spark, data_dir).raw_trips, window
    )


@windowed
def refund_matching(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Compute daily fares net of matching refunds."""
    return corrections.compute_fares_net_of_refunds(
        open_dataset(spark, data_dir).raw_trips, window
    )


def compact_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a scratch copy of the raw table and compact it to remove duplicates."""
    warehouse = Warehouse.scratch(spark)
    warehouse[RAW_TRIPS].replace(open_dataset(spark, data_dir).raw_trips)
    compact_raw_table(warehouse)
    return warehouse[RAW_TRIPS].read()


def player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the profile counts per display name."""
    warehouse = Warehouse.scratch(spark)
    players.refresh_player_stats(warehouse, open_dataset(spark, data_dir).players)
    return warehouse[PLAYER_STATS].read()


def upsert_player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched profiles into a table with one current row per player."""
    dataset = open_dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    players.seed_current_players(warehouse, dataset.players)
    players.upsert_profiles(warehouse, parse_profiles(dataset.profile_feed))
    return players.classify_upsert_outcomes(
        dataset.players, warehouse[players.CURRENT_PLAYERS].read()
    )


def player_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player count and most common spelling per name, normalizing case, whitespace and Unicode form."""
    return players.summarize_name_variants(open_dataset(spark, data_dir).players)


def _build_refreshed_warehouse(
    spark: SparkSession, data_dir: str, window: RunWindow, *report_tables: TableSpec
) -> Warehouse:
    dataset = open_dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    refresh_from_raw(
        warehouse,
        dataset.raw_trips,
        dataset.lookups,
        window,
        reports=report_tables,
        checks=RECORD_ONLY,
    )
    return warehouse
