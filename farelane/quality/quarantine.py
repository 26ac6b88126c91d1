"""Quarantine rows that would otherwise be dropped or fail a run, recording the reason for each."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from farelane.periods import Period
from farelane.plans.ingest import read_stored_raw_trips
from farelane.plans.staging import validity_rules
from farelane.quality.checks import RowCheck, run_checks
from farelane.quality.declared import DECLARED_CHECKS
from farelane.quality.suite import ChecksFailed, RunResult, TableOutcome
from farelane.schemas import RAW_TRIP, STAGED_TRIP, TEXT, schema
from farelane.session import map_concurrently
from farelane.storage.table import WriteDistribution, TableSpec
from farelane.storage.warehouse import BY_PICKUP_DAY, RAW_TRIPS, STAGED_TRIPS, Warehouse

REJECTED_TRIPS = TableSpec(
    "quarantine.rejected_trips",
    schema(RAW_TRIP, reason=TEXT),
    BY_PICKUP_DAY,
    WriteDistribution.BY_SIZE,
)
FAILED_TRIPS = TableSpec(
    "quarantine.failed_trips",
    schema(STAGED_TRIP, failed_checks=TEXT),
    BY_PICKUP_DAY,
    WriteDistribution.BY_SIZE,
)
PUBLISHED_TRIPS = TableSpec(
    "staging.published_trips", STAGED_TRIP, BY_PICKUP_DAY, WriteDistribution.AS_READ
)

STAGING_ROW_CHECKS = tuple(
    check for check in DECLARED_CHECKS[STAGED_TRIPS] if isinstance(check, RowCheck)
)


def get_rejected_rows(raw_df: DataFrame, period: Period) -> DataFrame:
    """Return the raw rows that the staging filters drop, unchanged, with the first ``reason`` that applies."""
    rules = {
        "no_pickup": col("pickup_datetime").isNotNull(),
        "outside_window": period.contains("pickup_datetime"),
        **validity_rules(),
    }
    reason = coalesce(*(when(~is_valid, name) for name, is_valid in rules.items()))
    return raw_df.withColumn("reason", reason).filter(col("reason").isNotNull())


def quarantine_rejected_rows(warehouse: Warehouse, period: Period) -> None:
    """Overwrite only the period's partitions of ``quarantine.rejected_trips`` from the stored raw table.

    Rows with a null pickup time belong to no period, so every run refreshes them.
    """
    rejected_table = warehouse[REJECTED_TRIPS]
    null_pickup_df = warehouse.existing(RAW_TRIPS).read([None])
    rejected_table.replace_period(
        get_rejected_rows(read_stored_raw_trips(warehouse, period), period), period
    )
    rejected_table.replace(get_rejected_rows(null_pickup_df, period), [None])


def quarantine_all_rejected_rows(
    warehouse: Warehouse, raw_df: DataFrame, period: Period
) -> None:
    """Overwrite all of ``quarantine.rejected_trips``, rejecting pickups outside ``period``, the full staged range."""
    warehouse[REJECTED_TRIPS].replace(get_rejected_rows(raw_df, period))


def failed_checks(checks: Sequence[RowCheck] = STAGING_ROW_CHECKS) -> Column:
    """Return the sorted, comma-separated labels of the checks a row fails, or an empty string if it fails none."""
    sorted_checks = sorted(checks, key=lambda check: check.label)
    return concat_ws(
        ",", *(when(check.offends(), check.label) for check in sorted_checks)
    )


def fails_any_check(checks: Sequence[RowCheck] = STAGING_ROW_CHECKS) -> Column:
    return coalesce(reduce(or_, (check.offends() for check in checks)), lit(False))


def publish_passing_trips(warehouse: Warehouse, period: Period) -> None:
    """Split the period's stored staged trips between ``staging.published_trips`` and ``quarantine.failed_trips``.

    The published table is then read back and validated, and :class:`ChecksFailed` is raised if any row fails a check.
    """
    staged_df = warehouse.existing(STAGED_TRIPS).read(period.days)
    outputs = {
        PUBLISHED_TRIPS: staged_df.filter(~fails_any_check()),
        FAILED_TRIPS: staged_df.filter(fails_any_check()).withColumn(
            "failed_checks", failed_checks()
        ),
    }
    map_concurrently(
        warehouse.spark,
        lambda spec: warehouse[spec].replace_period(outputs[spec], period),
        outputs,
    )
    check_results = run_checks(
        warehouse[PUBLISHED_TRIPS].read(), PUBLISHED_TRIPS.name, STAGING_ROW_CHECKS
    ).collect()
    run_result = RunResult([TableOutcome(PUBLISHED_TRIPS, check_results)])
    if not run_result.ok:
        raise ChecksFailed(run_result)
