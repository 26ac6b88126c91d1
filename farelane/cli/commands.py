"""CLI command handlers. Each takes the Spark session and parsed options, and returns True on success."""

from argparse import Namespace
from collections import defaultdict
from datetime import datetime
from functools import partial
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farelane.catalog import QUERIES, TABLES
from farelane.periods import RunWindow
from farelane.plans import backfill as backfills
from farelane.plans.ingest import (
    IngestResult,
    ingest_new_files,
    ingest_trips,
    load_lookups,
    read_lookups,
    read_stored_raw_trips,
)
from farelane.plans.maintenance import (
    compact_raw_table,
    refresh_stale_days,
    relabel_zones,
    retract_extraction,
)
from farelane.plans.players import refresh_player_tables
from farelane.plans.refresh import (
    publish_reports,
    refresh_trip_tables,
    run_tables,
    resolve_run_window,
)
from farelane.plans.staging import Lookups
from farelane.quality import suite
from farelane.quality.custom import QueryCheck
from farelane.quality.quarantine import publish_passing_trips, quarantine_rejected_rows
from farelane.quality.reconcile import build_data_dictionary, count_table_rows
from farelane.quality.suite import CheckPolicy, ChecksFailed, RunResult, verify_tables
from farelane.schemas import ZONE_LOOKUP
from farelane.settings import START_DATE
from farelane.sources.fetch import fetch_files
from farelane.sources.seeds import read_seed
from farelane.sources.transfer import is_web_address
from farelane.storage.files import FileSystem
from farelane.storage.sql import query_warehouse
from farelane.storage.warehouse import (
    LOOKUP_TABLES,
    REPORT_TABLES,
    STAGED_TRIPS,
    Warehouse,
    get_tables_by_name,
)
from farelane.streaming.alerts import start_quality_monitor, start_refund_alerts
from farelane.streaming.common import read_profile_record_stream, read_raw_trip_stream
from farelane.streaming.demand import start_borough_demand, start_busy_periods
from farelane.streaming.files import start_file_ingestion
from farelane.streaming.players import start_player_stats
from farelane.streaming.trips import (
    start_staging,
    start_trip_tables,
    start_trips_report,
)

TRIP_TABLE_STREAMS = {
    "tables": start_trip_tables,
    "staging": start_staging,
    "trips-report": start_trips_report,
}
STREAM_JOBS = (
    "files",
    *TRIP_TABLE_STREAMS,
    "borough-demand",
    "busy-periods",
    "quality",
    "refunds",
    "players",
)


def execute(spark: SparkSession, options: Namespace) -> bool:
    """Run the selected command, reporting blocking check failures the same way as non-blocking ones."""
    try:
        return options.command(spark, options)
    except ChecksFailed as error:
        return _report_result(error.result)


def run(spark: SparkSession, options: Namespace) -> bool:
    """Run the full pipeline for one window: load lookups and monthly files, then build raw, staging and reports."""
    result = refresh_trip_tables(
        Warehouse(spark, options.warehouse),
        _require_trips_source(spark, options),
        options.seeds,
        options.start,
        options.end,
        taxi_types=options.taxi_types,
        full_refresh=options.full_refresh,
        append_raw=options.append,
        checks=_build_check_policy(options),
    )
    return _report_result(result)


def fetch(spark: SparkSession, options: Namespace) -> bool:
    """Copy a window's monthly files to a landing directory and report the status of each file."""
    window = RunWindow.of(options.start, options.end)
    return _output_result(
        fetch_files(spark, options.trips, options.landing, options.taxi_types, window),
        options,
    )


def ingest(spark: SparkSession, options: Namespace) -> bool:
    """Load a window's monthly files into the raw table."""
    warehouse = Warehouse(spark, options.warehouse)
    source = _require_trips_source(spark, options)
    result = ingest_trips(
        warehouse,
        source,
        options.start,
        options.end,
        taxi_types=options.taxi_types,
        append=options.append,
    )
    return _report_file_result(result)


def ingest_new(spark: SparkSession, options: Namespace) -> bool:
    """Append a window's new or republished files from the landing directory to the raw table."""
    warehouse = Warehouse(spark, options.warehouse)
    window = RunWindow.of(options.start, options.end)
    return _report_file_result(
        ingest_new_files(
            warehouse, options.landing, window, taxi_types=options.taxi_types
        )
    )


def seed(spark: SparkSession, options: Namespace) -> bool:
    """Load and validate the three lookup tables."""
    return _report_result(
        load_lookups(Warehouse(spark, options.warehouse), options.seeds)
    )


def refresh(spark: SparkSession, options: Namespace) -> bool:
    """Rebuild a window in all or selected staging and report tables from their stored inputs."""
    warehouse = Warehouse(spark, options.warehouse)
    table_names = options.tables or [
        spec.name for spec in (STAGED_TRIPS, *REPORT_TABLES)
    ]
    window = resolve_run_window(options.start, options.end, options.full_refresh)
    if STAGED_TRIPS.name in table_names:
        _check_lookups(warehouse, options, window)
    refresh_kwargs = {
        "full_refresh": options.full_refresh,
        "checks": _build_check_policy(options),
    }
    return _report_result(
        run_tables(warehouse, table_names, window.start, window.end, **refresh_kwargs)
    )


def report(spark: SparkSession, options: Namespace) -> bool:
    """Validate the staging table, then overwrite a window's days in all or selected reports."""
    warehouse = Warehouse(spark, options.warehouse)
    window = resolve_run_window(options.start, options.end, options.full_refresh)
    reports = (
        get_tables_by_name(options.tables, REPORT_TABLES)
        if options.tables
        else REPORT_TABLES
    )
    refresh_kwargs = {
        "full_refresh": options.full_refresh,
        "checks": _build_check_policy(options),
    }
    return _report_result(
        publish_reports(warehouse, window, reports=reports, **refresh_kwargs)
    )


def refresh_stale(spark: SparkSession, options: Namespace) -> bool:
    """Reprocess only the days in a window that are affected by late-arriving or corrected rows."""
    window = RunWindow.of(options.start, options.end)
    inputs = _load_stored_inputs(spark, options, window)
    stale_refresh = refresh_stale_days(
        *inputs, window, options.since, checks=_build_check_policy(options)
    )
    _output_result(stale_refresh.days.orderBy("trip_date"), options)
    return _report_result(stale_refresh.result)


def backfill(spark: SparkSession, options: Namespace) -> bool:
    """Backfill a window month by month, or resume an interrupted backfill."""
    window = RunWindow.of(options.start or START_DATE, options.end)
    backfills.backfill(
        *_load_stored_inputs(spark, options, window),
        window,
        options.name,
        _build_check_policy(options),
    )
    return True


def compact(spark: SparkSession, options: Namespace) -> bool:
    """Compact the raw table, removing redundant duplicate rows."""
    result = compact_raw_table(Warehouse(spark, options.warehouse), options.months)
    print(
        f"rows: {result.before.rows} -> {result.after.rows}, files: {result.before.files} -> {result.after.files}"
    )
    return True


def retract(spark: SparkSession, options: Namespace) -> bool:
    """Roll back a bad extraction from the raw, staging and report tables."""
    warehouse = Warehouse(spark, options.warehouse)
    extraction_window = RunWindow.of(options.extracted_from, options.extracted_until)
    print(
        f"repaired days: {len(retract_extraction(warehouse, read_lookups(warehouse), extraction_window).days)}"
    )
    return True


def relabel(spark: SparkSession, options: Namespace) -> bool:
    """Apply a revised zone lookup to staging and the borough report."""
    zones_df = read_seed(spark, options.zones, ZONE_LOOKUP)
    return _report_result(relabel_zones(Warehouse(spark, options.warehouse), zones_df))


def quarantine(spark: SparkSession, options: Namespace) -> bool:
    """Quarantine raw rows rejected by staging and staged trips that fail checks, and publish the valid trips."""
    warehouse = Warehouse(spark, options.warehouse)
    window = RunWindow.of(options.start, options.end)
    quarantine_rejected_rows(warehouse, window)
    publish_passing_trips(warehouse, window)
    return True


def players(spark: SparkSession, options: Namespace) -> bool:
    """Load landed player profiles, then rebuild and validate the counts per name."""
    return _report_result(
        refresh_player_tables(
            Warehouse(spark, options.warehouse),
            options.profiles,
            _build_check_policy(options),
        )
    )


def check(spark: SparkSession, options: Namespace) -> bool:
    """Run declared and custom data quality checks on the stored tables without rebuilding them."""
    warehouse = Warehouse(spark, options.warehouse)
    specs = get_tables_by_name(options.tables) if options.tables else None
    passed = _report_result(
        verify_tables(warehouse, specs, checks=_build_check_policy(options))
    )
    for name, expected, sql_text in options.expect or ():
        observed = QueryCheck(name, sql_text, int(expected)).observe(
            partial(query_warehouse, warehouse, specs=TABLES)
        )
        print(
            f"{name}: {'ok' if observed == int(expected) else 'failed'} (observed {observed})"
        )
        passed = passed and observed == int(expected)
    return passed


def counts(spark: SparkSession, options: Namespace) -> bool:
    """Count the rows of the stored tables."""
    tables = Warehouse(spark, options.warehouse).read_all()
    if not tables:
        raise FileNotFoundError(f"no tables are stored under {options.warehouse}")
    return _output_result(count_table_rows(tables), options)


def describe(spark: SparkSession, options: Namespace) -> bool:
    """List the columns of the stored tables, with type, description, key flag and null count."""
    return _output_result(
        build_data_dictionary(Warehouse(spark, options.warehouse)), options
    )


def sql(spark: SparkSession, options: Namespace) -> bool:
    """Run a read-only SQL query against the stored tables."""
    return _output_result(
        query_warehouse(Warehouse(spark, options.warehouse), options.text, TABLES),
        options,
    )


def stream(spark: SparkSession, options: Namespace) -> bool:
    """Run a streaming job that updates a table from a landing directory. Restarts resume from the checkpoint."""
    window = RunWindow.of(options.start or START_DATE, options.end or datetime.max)
    warehouse = Warehouse(spark, options.warehouse)
    _start_stream(
        warehouse, options.job, options.landing, window, options.once
    ).awaitTermination()
    return True


def query(spark: SparkSession, options: Namespace) -> bool:
    """Run a built-in query on a warehouse or a directory of extracts."""
    query_fn = QUERIES[options.query]
    if options.start or options.end:
        if "window" not in signature(query_fn).parameters:
            raise ValueError(f"{options.query} reads whole tables and takes no window")
        query_fn = partial(query_fn, window=RunWindow.of(options.start, options.end))
    return _output_result(query_fn(spark, options.data), options)


def _require_trips_source(spark: SparkSession, options: Namespace) -> str:
    """Return the trips source, raising if it is neither a web URL nor an existing path.

    A mistyped path would otherwise be treated as months with no files and overwrite the window with empty data.
    """
    if not (
        is_web_address(options.trips)
        or FileSystem(spark, options.trips).exists(options.trips)
    ):
        raise FileNotFoundError(f"there is no folder {options.trips}")
    return options.trips


def _build_check_policy(options: Namespace) -> CheckPolicy:
    checks_by_table = defaultdict(list)
    for table, name, expected, sql_text in options.attach or ():
        checks_by_table[table].append(QueryCheck(name, sql_text, int(expected)))
    return CheckPolicy(
        options.blocking, options.check_window_only, dict(checks_by_table)
    )


def _check_lookups(warehouse: Warehouse, options: Namespace, window: RunWindow) -> None:
    """Validate the stored lookup tables, raising on failure if checks are blocking.

    A lookup remains stored even if its checks fail, and a duplicate join key would duplicate trips.
    """
    result = verify_tables(
        warehouse, LOOKUP_TABLES, window.label, _build_check_policy(options)
    )
    if options.blocking and not result.ok:
        raise ChecksFailed(result)


def _load_stored_inputs(
    spark: SparkSession, options: Namespace, window: RunWindow
) -> tuple[Warehouse, DataFrame, Lookups]:
    warehouse = Warehouse(spark, options.warehouse)
    _check_lookups(warehouse, options, window)
    return warehouse, read_stored_raw_trips(warehouse, window), read_lookups(warehouse)


def _start_stream(
    warehouse: Warehouse, job: str, landing_dir: str, window: RunWindow, once: bool
) -> StreamingQuery:
    if job == "files":
        return start_file_ingestion(warehouse, landing_dir, available_now=once)
    if job == "players":
        return start_player_stats(
            warehouse,
            read_profile_record_stream(warehouse.spark, landing_dir),
            available_now=once,
        )
    raw_df = read_raw_trip_stream(warehouse.spark, landing_dir)
    if job in TRIP_TABLE_STREAMS:
        return TRIP_TABLE_STREAMS[job](
            warehouse, raw_df, read_lookups(warehouse), window, available_now=once
        )
    match job:
        case "borough-demand":
            return start_borough_demand(
                warehouse,
                raw_df,
                read_lookups(warehouse).zones,
                window,
                available_now=once,
            )
        case "busy-periods":
            return start_busy_periods(warehouse, raw_df, window, available_now=once)
        case "refunds":
            return start_refund_alerts(warehouse, raw_df, window, available_now=once)
        case "quality":
            return start_quality_monitor(warehouse, raw_df, available_now=once)
    raise ValueError(f"there is no streaming job {job!r}")


def _report_result(result: RunResult) -> bool:
    for outcome in result.outcomes:
        print(f"{outcome.spec.name}: {outcome.status} ({len(outcome.checks)} checks)")
        for failure in outcome.failures:
            print(f"    {suite.describe(failure)}")
    return result.ok


def _report_file_result(result: IngestResult) -> bool:
    for name, status in sorted(
        (dict.fromkeys(result.loaded, "loaded") | result.skipped).items()
    ):
        print(f"{name}: {status}")
    return True


def _output_result(df: DataFrame, options: Namespace) -> bool:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)
    return True
