"""Table maintenance: refresh stale days, compact raw trips, retract an extraction, and apply zone lookup updates."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    input_file_name,
    lit,
    struct,
    when,
)

from farelane.functions.nulls import replace_nans_with_null
from farelane.periods import DaySet, TimestampLike, Period, RunWindow
from farelane.plans.corrections import TRIP_COLUMNS
from farelane.plans.ingest import read_stored_raw_trips
from farelane.plans.refresh import (
    refresh_from_raw,
    write_report,
    write_reports,
    write_staging,
)
from farelane.plans.reports import compute_daily_totals, trip_date
from farelane.plans.staging import (
    ZONE_LABELS,
    Lookups,
    add_zone_labels,
    extracted_before,
    is_valid,
    filter_valid_trips,
)
from farelane.quality.suite import (
    BLOCKING,
    CheckPolicy,
    ChecksFailed,
    RunResult,
    run_declared_checks,
    verify_tables,
)
from farelane.session import materialize, materialize_with_metrics
from farelane.storage.table import Table
from farelane.storage.warehouse import (
    BOROUGH_REPORT,
    RAW_TRIPS,
    REPORT_TABLES,
    STAGED_TRIPS,
    ZONE_LOOKUP,
    Warehouse,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StaleRefreshResult:
    """``days`` has one row per stale day: its new raw row count, and its trips and revenue before and after refresh."""

    days: DataFrame
    result: RunResult


@dataclass(frozen=True)
class TableSize:
    rows: int
    files: int


@dataclass(frozen=True)
class CompactionResult:
    before: TableSize
    after: TableSize


def refresh_stale_days(
    warehouse: Warehouse,
    raw: DataFrame,
    lookups: Lookups,
    period: Period,
    since: TimestampLike,
    *,
    checks: CheckPolicy = BLOCKING,
) -> StaleRefreshResult:
    """Refresh only the days in the period that have a valid row extracted at or after ``since``."""
    new_row_counts, metrics = materialize_with_metrics(
        filter_valid_trips(raw.filter(~extracted_before(since)), period)
        .groupBy(trip_date())
        .agg(count("*").alias("new_rows")),
        "stale-days",
        days=collect_set("trip_date"),
    )
    stale = DaySet(metrics["days"])

    def with_stored_totals(days: DataFrame, suffix: str) -> DataFrame:
        totals = compute_daily_totals(warehouse[STAGED_TRIPS].read(stale.days))
        renamed = totals.withColumnsRenamed(
            {"trip_count": f"trips_{suffix}", "total_revenue": f"revenue_{suffix}"}
        )
        return materialize(
            days.join(renamed, "trip_date", "left").fillna(0), f"totals-{suffix}"
        )

    totals_before = with_stored_totals(new_row_counts, "before")
    result = (
        refresh_from_raw(warehouse, raw, lookups, stale, checks=checks)
        if stale.days
        else RunResult([])
    )
    return StaleRefreshResult(with_stored_totals(totals_before, "after"), result)


def deduplicate_raw_rows(raw: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns except ``extracted_at``, keeping the latest timestamp."""
    key_columns = [name for name in raw.columns if name != "extracted_at"]
    return (
        replace_nans_with_null(raw)
        .groupBy(*key_columns)
        .agg(F.max("extracted_at").alias("extracted_at"))
    )


def compact_raw_table(
    warehouse: Warehouse, months: Collection[date] | None = None
) -> CompactionResult:
    """Rewrite the raw table, or the given months, without duplicates. The staging output is unaffected.

    Each new file covers a narrow range of pickup times, which lets a nightly run skip most of a month. A trip that
    appears in several monthly source files keeps one row per file, since any of them may later retract it.
    """
    table = warehouse.existing(RAW_TRIPS)
    size_before = _get_table_size(table, months)
    deduplicated = deduplicate_raw_rows(table.read(months, RAW_TRIPS.stored_columns))
    table.rewrite(deduplicated.repartitionByRange(*TRIP_COLUMNS), months)
    compaction = CompactionResult(size_before, _get_table_size(table, months))
    log.info(
        "compacted %s from %s to %s",
        RAW_TRIPS.name,
        compaction.before,
        compaction.after,
    )
    return compaction


def retract_extraction(
    warehouse: Warehouse, lookups: Lookups, extraction_window: RunWindow
) -> DaySet:
    """Delete the raw rows extracted in ``extraction_window`` and return the staged days that were rebuilt.

    Each affected trip reverts to its latest remaining valid record, if any, or is removed. Other days are not written.
    """
    raw = warehouse.existing(RAW_TRIPS)
    is_retracted = coalesce(extraction_window.contains("extracted_at"), lit(False))
    retracted_rows = raw.read().filter(extraction_window.contains("extracted_at"))
    staged_day = when(is_valid(), trip_date())
    months, days = retracted_rows.agg(
        collect_set(raw.partition_name()), collect_set(staged_day)
    ).first()
    affected = DaySet(map(date.fromisoformat, warehouse[STAGED_TRIPS].partitions(days)))
    if affected.days:
        write_staging(
            warehouse,
            read_stored_raw_trips(warehouse, affected).filter(~is_retracted),
            lookups,
            affected,
        )
        write_reports(
            warehouse,
            affected,
            [spec for spec in REPORT_TABLES if warehouse[spec].exists()],
        )
    # Rewrite the raw table last: a restarted run needs the retracted rows to find the days left to rebuild.
    if months:
        raw.rewrite(
            raw.read(months, RAW_TRIPS.stored_columns).filter(~is_retracted), months
        )
    return affected


def relabel_zones(warehouse: Warehouse, zones: DataFrame) -> RunResult:
    """Store a revised zone lookup and update staging and the borough report to match.

    Raw trips are not read, and only days with a changed label are written. A lookup that fails its
    checks raises :class:`ChecksFailed` before anything is written.
    """
    check_result = RunResult([run_declared_checks(zones, ZONE_LOOKUP)])
    if not check_result.ok:
        raise ChecksFailed(check_result)
    staging = warehouse.existing(STAGED_TRIPS)
    lookup = warehouse[ZONE_LOOKUP]
    lookup.rewrite(zones)
    new_zones = lookup.read()

    def relabel_trips(staged: DataFrame) -> DataFrame:
        return add_zone_labels(
            staged.withColumn("old_labels", struct(*ZONE_LABELS)).drop(*ZONE_LABELS),
            new_zones,
        )

    outdated_trips = relabel_trips(staging.read()).filter(
        col("old_labels") != struct(*ZONE_LABELS)
    )
    affected = DaySet(
        row.trip_date for row in outdated_trips.select(trip_date()).distinct().collect()
    )
    if affected.days:
        # Rewrite staging last: a restarted run needs the old labels to find the days left to update.
        updated_trips = relabel_trips(staging.read(affected.days))
        write_report(warehouse, BOROUGH_REPORT, updated_trips, affected)
        staging.without_shuffle().rewrite(updated_trips, affected.days)
    return verify_tables(
        warehouse, [ZONE_LOOKUP, STAGED_TRIPS, BOROUGH_REPORT], "relabel-zones"
    )


def _get_table_size(table: Table, partitions: Collection | None) -> TableSize:
    rows_per_file = (
        table.read(partitions)
        .select(input_file_name().alias("file"))
        .groupBy("file")
        .count()
    )
    row_count, file_count = rows_per_file.agg(F.sum("count"), count("*")).first()
    return TableSize(row_count or 0, file_count)
