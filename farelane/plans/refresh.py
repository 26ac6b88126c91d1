"""Refresh staging and the reports for a period. All of these jobs are idempotent."""

from collections.abc import Collection, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from farelane.periods import DaySet, TimestampLike, Period, RunWindow
from farelane.plans.ingest import (
    ingest_trips,
    read_lookups,
    read_stored_raw_trips,
    write_lookups,
)
from farelane.plans.reports import REPORT_BUILDERS
from farelane.plans.staging import Lookups, stage_trips_by_day
from farelane.quality.suite import (
    BLOCKING,
    CheckPolicy,
    RunResult,
    TableOutcome,
    make_blocked_result,
    verify,
    verify_tables,
)
from farelane.session import map_concurrently, run_concurrently
from farelane.settings import START_DATE, TAXI_TYPES
from farelane.storage.table import TableSpec
from farelane.storage.warehouse import (
    LOOKUP_TABLES,
    RAW_TRIPS,
    REPORT_TABLES,
    STAGED_TRIPS,
    Warehouse,
    get_tables_by_name,
)


def resolve_run_window(
    start: TimestampLike | None, end: TimestampLike | None, full_refresh: bool
) -> RunWindow:
    """Return the run window. Only a full refresh may omit ``start``, which defaults to the configured start date."""
    return RunWindow.of(start or (START_DATE if full_refresh else None), end)


def write_staging(
    warehouse: Warehouse,
    raw: DataFrame,
    lookups: Lookups,
    period: Period,
    *,
    full_refresh: bool = False,
) -> None:
    """Overwrite only the staged trips in the period. A full refresh also deletes all trips outside it."""
    table = warehouse[STAGED_TRIPS].without_shuffle()
    staged = stage_trips_by_day(raw, lookups, period)
    if full_refresh:
        table.replace(staged)
    else:
        table.replace_period(staged, period)


def write_report(
    warehouse: Warehouse,
    spec: TableSpec,
    staged: DataFrame,
    period: Period,
    *,
    full_refresh: bool = False,
) -> None:
    """Overwrite a report for the period, which is expanded to whole days to avoid partial daily totals."""
    report = REPORT_BUILDERS[spec](
        staged.filter(DaySet(period.days).contains("pickup_datetime"))
    )
    warehouse[spec].replace(report, None if full_refresh else period.days)


def write_reports(
    warehouse: Warehouse, period: Period, reports: Sequence[TableSpec] = REPORT_TABLES
) -> None:
    """Overwrite the period's days in the reports from the staging table, without running checks."""
    staged = warehouse.existing(STAGED_TRIPS).read(period.days)
    map_concurrently(
        warehouse.spark,
        lambda spec: write_report(warehouse, spec, staged, period),
        reports,
    )


def publish_reports(
    warehouse: Warehouse,
    period: Period,
    *,
    reports: Sequence[TableSpec] = REPORT_TABLES,
    full_refresh: bool = False,
    checks: CheckPolicy = BLOCKING,
) -> RunResult:
    """Validate the staging table, and overwrite and validate the period's days in the reports.

    If checks are blocking, a failed staging check leaves the reports unchanged.
    """
    check_staging = partial(
        verify, warehouse, STAGED_TRIPS, period.label, checks, period.days
    )
    publish = partial(_run_reports, warehouse, period, reports, full_refresh, checks)
    if not checks.blocking:
        staging_result, reports_result = run_concurrently(
            warehouse.spark, check_staging, publish
        )
        return RunResult([staging_result]) + reports_result
    staging_result = RunResult([check_staging()])
    return staging_result + (
        publish() if staging_result.ok else make_blocked_result(reports)
    )


def refresh_from_raw(
    warehouse: Warehouse,
    raw: DataFrame,
    lookups: Lookups,
    period: Period,
    *,
    reports: Sequence[TableSpec] = REPORT_TABLES,
    full_refresh: bool = False,
    checks: CheckPolicy = BLOCKING,
) -> RunResult:
    """Overwrite the period in staging and then in the reports, validating each table after it is written."""
    write_staging(warehouse, raw, lookups, period, full_refresh=full_refresh)
    return publish_reports(
        warehouse, period, reports=reports, full_refresh=full_refresh, checks=checks
    )


def run_tables(
    warehouse: Warehouse,
    names: Collection[str],
    start: TimestampLike | None,
    end: TimestampLike | None,
    *,
    full_refresh: bool = False,
    checks: CheckPolicy = BLOCKING,
) -> RunResult:
    """Refresh and validate a window in only the named staging and report tables, using their stored inputs.

    An unknown name or a missing input raises before anything is written.
    """
    specs = get_tables_by_name(names, (STAGED_TRIPS, *REPORT_TABLES))
    window = resolve_run_window(start, end, full_refresh)
    if STAGED_TRIPS not in specs:
        return _run_reports(warehouse, window, specs, full_refresh, checks)
    inputs = read_stored_raw_trips(warehouse, window), read_lookups(warehouse)
    return refresh_from_raw(
        warehouse,
        *inputs,
        window,
        reports=specs[1:],
        full_refresh=full_refresh,
        checks=checks,
    )


def rebuild_from_raw(
    warehouse: Warehouse,
    raw: DataFrame,
    lookups: Lookups,
    end: TimestampLike,
    start: TimestampLike = START_DATE,
    *,
    checks: CheckPolicy = BLOCKING,
) -> RunResult:
    """Run a full refresh of staging and the reports, by default from the configured start date."""
    return refresh_from_raw(
        warehouse,
        raw,
        lookups,
        RunWindow.of(start, end),
        full_refresh=True,
        checks=checks,
    )


def refresh_trip_tables(
    warehouse: Warehouse,
    trips_source: str,
    seeds_source: str | None,
    start: TimestampLike | None,
    end: TimestampLike | None,
    *,
    taxi_types: Iterable[str] = TAXI_TYPES,
    full_refresh: bool = False,
    append_raw: bool = False,
    checks: CheckPolicy = BLOCKING,
    extracted_at: TimestampLike | None = None,
) -> RunResult:
    """Run the whole pipeline for one window: ingest lookups and monthly files, then refresh staging and the reports.

    Without ``seeds_source`` the stored lookups are used, unless they fail a blocking check. A full refresh may
    omit ``start``. The window is overwritten for all taxi types, even if only some are ingested.
    """
    window = resolve_run_window(start, end, full_refresh)
    options = {
        "taxi_types": taxi_types,
        "extracted_at": extracted_at,
        "append": append_raw and not full_refresh,
    }
    load_tasks = [
        partial(
            ingest_trips, warehouse, trips_source, window.start, window.end, **options
        )
    ]
    if seeds_source:
        load_tasks.append(partial(write_lookups, warehouse, seeds_source))
    run_concurrently(warehouse.spark, *load_tasks)

    lookup_tables = LOOKUP_TABLES if seeds_source or checks.blocking else ()
    load_result = verify_tables(
        warehouse, [RAW_TRIPS, *lookup_tables], window.label, checks
    )
    if checks.blocking and not load_result.ok:
        return load_result + make_blocked_result([STAGED_TRIPS, *REPORT_TABLES])
    raw = read_stored_raw_trips(warehouse, window)
    lookups = read_lookups(warehouse)
    return load_result + refresh_from_raw(
        warehouse, raw, lookups, window, full_refresh=full_refresh, checks=checks
    )


def _run_reports(
    warehouse: Warehouse,
    period: Period,
    reports: Sequence[TableSpec],
    full_refresh: bool,
    checks: CheckPolicy,
) -> RunResult:
    if not reports:
        return RunResult([])
    staged = warehouse.existing(STAGED_TRIPS).read(period.days)

    def write_and_verify(spec: TableSpec) -> TableOutcome:
        write_report(warehouse, spec, staged, period, full_refresh=full_refresh)
        return verify(warehouse, spec, period.label, checks, period.days)

    return RunResult(map_concurrently(warehouse.spark, write_and_verify, reports))
