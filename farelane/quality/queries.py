"""Entry points for running the checks and audits against extracts or a warehouse."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farelane.dataset import Dataset, WarehouseDataset, open_dataset, windowed
from farelane.operators.combine import union_all
from farelane.periods import RunWindow
from farelane.plans.bootstrap import get_or_build_warehouse, import_dataset
from farelane.plans.players import count_names
from farelane.plans.reports import INPUTS_BY_REPORT, by_payment, trip_date
from farelane.plans.staging import extracted_before, stage_trips
from farelane.quality import audits, diff, drift, quarantine, reconcile, source_audits
from farelane.quality.checks import (
    Check,
    accepted_values,
    non_negative,
    not_null,
    count_violations_per_group,
    positive,
    run_checks,
    unique,
)
from farelane.quality.custom import QueryCheck, run_query_checks
from farelane.quality.declared import DECLARED_CHECKS
from farelane.quality.suite import (
    run_declared_checks,
    read_check_results,
    verify_tables,
)
from farelane.schemas import CHECK_RESULT, TRIP_KEY
from farelane.session import materialize, map_concurrently, create_small_dataframe
from farelane.settings import PUBLICATION_TIME, TAXI_TYPES
from farelane.storage.table import TableSpec
from farelane.storage.warehouse import (
    LOOKUP_TABLES,
    PLAYER_STATS,
    PLAYERS,
    RAW_TRIPS,
    REPORT_TABLES,
    STAGED_TRIPS,
    TRIPS_REPORT,
    Warehouse,
)

INPUT_CHECKS = {
    "raw_trips": (
        not_null("pickup_datetime"),
        positive("passenger_count"),
        non_negative("fare_amount"),
        accepted_values("taxi_type", TAXI_TYPES),
    ),
    "players": (
        not_null("name"),
        *map(unique, ["player_id", "username", "name"]),
        non_negative("followers"),
        accepted_values("status", ["free", "member", "closed"]),
    ),
}

INPUT_QUERY_CHECKS = (
    QueryCheck(
        "dropoff_after_pickup",
        "SELECT count_if(dropoff_datetime < pickup_datetime) = 0 FROM raw_trips",
        1,
    ),
    QueryCheck("more_than_one_player", "SELECT count(*) > 1 FROM players", 1),
    QueryCheck(
        "unmatched_payments",
        "SELECT count(payment_type) FROM raw_trips LEFT ANTI JOIN payment_lookup ON payment_type = payment_type_id",
        0,
    ),
    QueryCheck("fewest_passengers", "SELECT min(passenger_count) FROM raw_trips", 0),
)


def staging_checks(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Run the 15 declared checks on the stored staging table."""
    return _check_stored_tables(spark, data_dir, window, [STAGED_TRIPS])


def report_checks(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Run the 15 declared checks on the three stored reports."""
    return _check_stored_tables(spark, data_dir, window, REPORT_TABLES)


def check_suite(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Run all 47 checks on the eight stored tables that declare them."""
    return _check_stored_tables(spark, data_dir, window, list(DECLARED_CHECKS))


def raw_column_checks(
    spark: SparkSession,
    data_dir: str,
    checks: Mapping[str, Sequence[Check]] = INPUT_CHECKS,
) -> DataFrame:
    """Run column checks on the input tables, by default raw trips and players."""
    data = open_dataset(spark, data_dir)
    return union_all(
        run_checks(data.table(name), name, table_checks)
        for name, table_checks in checks.items()
    )


def custom_query_checks(
    spark: SparkSession,
    data_dir: str,
    checks: Sequence[QueryCheck] = INPUT_QUERY_CHECKS,
) -> DataFrame:
    """Run scalar SQL checks against raw trips, the lookup tables and players."""
    data = open_dataset(spark, data_dir)
    lookups = {spec.short_name: df for spec, df in zip(LOOKUP_TABLES, data.lookups)}
    return run_query_checks(
        spark, {"raw_trips": data.raw_trips, "players": data.players, **lookups}, checks
    )


def table_row_counts(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Count the rows in each of the ten standard tables."""
    data = open_dataset(spark, data_dir)
    if isinstance(data, WarehouseDataset):
        return reconcile.count_table_rows(
            get_or_build_warehouse(data, window).read_all()
        )
    staged_df, reports = data.staged_and_reports(window or data.default_window())
    tables = {
        RAW_TRIPS: data.raw_trips,
        **dict(zip(LOOKUP_TABLES, data.lookups)),
        STAGED_TRIPS: staged_df,
        **reports,
        PLAYERS: data.players,
        PLAYER_STATS: count_names(data.players),
    }
    return reconcile.count_table_rows({spec.name: df for spec, df in tables.items()})


def describe_tables(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Build a data dictionary of the stored tables: each column's type, description, key flag and null count."""
    return reconcile.build_data_dictionary(
        get_or_build_warehouse(open_dataset(spark, data_dir), window)
    )


@windowed
def row_reconciliation(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Reconcile daily row counts from raw trips through staging to the three reports."""
    data = open_dataset(spark, data_dir)
    staged_df, reports = data.staged_and_reports(window)
    return reconcile.reconcile_row_counts(data.raw_trips, staged_df, reports, window)


@windowed
def rejected_trips(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Quarantine and return the raw rows that staging drops, each with its rejection reason."""
    warehouse = Warehouse.scratch(spark)
    quarantine.quarantine_all_rejected_rows(
        warehouse, open_dataset(spark, data_dir).raw_trips, window
    )
    return warehouse[quarantine.REJECTED_TRIPS].read()


@windowed
def quarantine_failed_checks(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Publish the staged trips that pass every row check, and return the quarantined ones."""
    warehouse = Warehouse.scratch(spark)
    import_dataset(warehouse, open_dataset(spark, data_dir), window, [STAGED_TRIPS])
    quarantine.publish_passing_trips(warehouse, window)
    failed_df = warehouse[quarantine.FAILED_TRIPS].read()
    return failed_df.select(
        *TRIP_KEY, "taxi_type", "passenger_count", "tolls_amount", "failed_checks"
    )


def unmatched_lookup_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the payment, rate and zone codes in raw trips that have no match in their lookup table."""
    data = open_dataset(spark, data_dir)
    return audits.find_unmatched_codes(data.raw_trips, data.lookups)


@windowed
def primary_key_collisions(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Find staged trips that share the declared primary key because their trip keys differ only in dropoff time."""
    return audits.find_key_collisions(
        open_dataset(spark, data_dir).staged(window, "total_amount")
    )


@windowed
def fare_check_drilldown(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Return a per-vendor breakdown of the report rows that fail the plausible-fare check."""
    staged_df = open_dataset(spark, data_dir).staged(
        window, *INPUTS_BY_REPORT[TRIPS_REPORT], "vendor_id"
    )
    return audits.split_implausible_fares_by_vendor(by_payment(staged_df), staged_df)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric raw column by taxi type."""
    return audits.profile_numeric_columns(
        open_dataset(spark, data_dir).raw_trips, ["taxi_type"]
    )


@windowed
def vendor_quality(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Rank vendors within each month by their share of invalid or incomplete records."""
    return audits.rank_vendors_by_quality(
        open_dataset(spark, data_dir).raw_trips, window
    )


def misfiled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips delivered in another month's file, which a run for their own month may never read."""
    return source_audits.count_misfiled_pickups(
        _read_source_trip_keys(open_dataset(spark, data_dir), TAXI_TYPES)
    )


def source_file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, duplicate and redelivered trips in each monthly file."""
    return source_audits.compute_file_overlap(
        _read_source_trip_keys(open_dataset(spark, data_dir), [*TAXI_TYPES, "text"])
    )


@windowed
def failed_checks_by_day(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Count staging check violations per day, to identify the windows that need repair."""
    staged_df = open_dataset(spark, data_dir).staged(window, *STAGED_TRIPS.schema.names)
    return count_violations_per_group(
        staged_df, [trip_date()], quarantine.STAGING_ROW_CHECKS
    )


@windowed
def unexplained_totals(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Count the trips per day and vendor whose total doesn't reconcile with their fare, tip, tolls and surcharge."""
    staged_df = open_dataset(spark, data_dir).staged(
        window, "vendor_id", "total_amount", *audits.ITEMISED_CHARGES
    )
    return audits.find_total_amount_mismatches(staged_df)


@windowed
def daily_volume_anomalies(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Flag the days on which a taxi type has no trips, or a trip count far from its baseline."""
    return drift.detect_volume_anomalies(
        open_dataset(spark, data_dir).staged(window, "taxi_type"), window
    )


@windowed
def monthly_fare_drift(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Measure month-over-month distribution drift in fares, distances and durations."""
    return drift.compute_monthly_drift(
        open_dataset(spark, data_dir).staged(window, "taxi_type", *drift.DRIFT_COLUMNS)
    )


@windowed
def amount_unit_errors(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Find the days on which a vendor's amounts are off by a power of ten, and the impact on revenue."""
    return drift.detect_unit_errors(
        open_dataset(spark, data_dir).stored_staged(window, "vendor_id", "total_amount")
    )


@windowed
def staging_diff(
    spark: SparkSession,
    data_dir: str,
    published_at: datetime = PUBLICATION_TIME,
    window: RunWindow | None = None,
) -> DataFrame:
    """Return staged trips added or changed by records extracted since ``published_at``, with the changed columns."""
    data = open_dataset(spark, data_dir)
    old_df = materialize(
        stage_trips(
            data.raw_trips.filter(extracted_before(published_at)), data.lookups, window
        ),
        "published",
    )
    return diff.find_changed_trips(old_df, data.stored_staged(window, *old_df.columns))


def _read_source_trip_keys(data: Dataset, layouts: Sequence[str]) -> DataFrame:
    return union_all(
        source_audits.trip_keys_by_file(data.table(f"{name}_tripdata"))
        for name in layouts
    )


def _check_stored_tables(
    spark: SparkSession,
    data_dir: str,
    window: RunWindow | None,
    specs: Sequence[TableSpec],
) -> DataFrame:
    """Run the declared checks for ``specs``. Results are written to a scratch warehouse, never to an input one."""
    data = open_dataset(spark, data_dir)
    warehouse = get_or_build_warehouse(data, window, specs)
    if not isinstance(data, WarehouseDataset):
        verify_tables(warehouse, specs)
        return read_check_results(warehouse)
    existing_specs = [spec for spec in specs if warehouse[spec].exists()]
    outcomes = map_concurrently(
        spark,
        lambda spec: run_declared_checks(warehouse.existing(spec).read(), spec),
        existing_specs or specs,
    )
    return create_small_dataframe(
        spark, [check for outcome in outcomes for check in outcome.checks], CHECK_RESULT
    )
