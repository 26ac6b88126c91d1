"""Resumable, month-by-month backfills of long windows."""

import logging
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farelane.functions.times import timestamp_lit
from farelane.periods import RunWindow
from farelane.plans.refresh import publish_reports, write_staging
from farelane.plans.staging import Lookups
from farelane.quality.suite import BLOCKING, CheckPolicy, ChecksFailed
from farelane.schemas import TEXT, TIMESTAMP, schema
from farelane.session import create_small_dataframe
from farelane.storage.table import Partitioning, TableSpec
from farelane.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

BACKFILL_PROGRESS = TableSpec(
    "operations.backfill_progress",
    schema(backfill=TEXT, window_start=TIMESTAMP, window_end=TIMESTAMP, step=TEXT),
    Partitioning("backfill", TEXT, lambda: col("backfill")),
)

STAGING_STEP = "staging"
REPORTS_STEP = "reports"


class BackfillStep(NamedTuple):
    window: RunWindow
    name: str


def run_backfill_steps(
    warehouse: Warehouse,
    raw_df: DataFrame,
    lookups: Lookups,
    window: RunWindow,
    name: str,
    checks: CheckPolicy = BLOCKING,
) -> Iterator[BackfillStep]:
    """Run the pending steps of backfill ``name``, yielding each after its completion is recorded.

    Writes are idempotent and progress is recorded after each one, so an interruption repeats at most
    one step. Use a new name to reprocess the same window. A failed blocking check raises
    :class:`ChecksFailed`, and the next call reprocesses that month from the raw data.
    """
    progress_table = warehouse[BACKFILL_PROGRESS]
    completed_steps = {
        BackfillStep(RunWindow(row.window_start, row.window_end), row.step)
        for row in progress_table.read([name]).collect()
    }
    steps = [
        BackfillStep(month, step_name)
        for month in window.split_by_month()
        for step_name in (STAGING_STEP, REPORTS_STEP)
    ]
    for month, step_name in (step for step in steps if step not in completed_steps):
        if step_name == STAGING_STEP:
            write_staging(warehouse, raw_df, lookups, month)
        else:
            result = publish_reports(warehouse, month, checks=checks)
            if checks.blocking and not result.ok:
                progress_table.rewrite(
                    progress_table.read([name]).filter(
                        col("window_start") != timestamp_lit(month.start)
                    ),
                    [name],
                )
                raise ChecksFailed(result)
        progress_table.append(
            create_small_dataframe(
                warehouse.spark,
                [(name, month.start, month.end, step_name)],
                BACKFILL_PROGRESS.schema,
            )
        )
        log.info("backfill %s finished %s for %s", name, step_name, month.label)
        yield BackfillStep(month, step_name)


def backfill(
    warehouse: Warehouse,
    raw_df: DataFrame,
    lookups: Lookups,
    window: RunWindow,
    name: str,
    checks: CheckPolicy = BLOCKING,
) -> list[BackfillStep]:
    """Run or resume a backfill to completion and return the steps executed by this call."""
    return list(run_backfill_steps(warehouse, raw_df, lookups, window, name, checks))
