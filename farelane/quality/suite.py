"""Run declared and custom data quality checks on stored tables, record the results, and report run status."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Row

from farelane.quality.checks import RowCheck, run_checks
from farelane.quality.custom import QueryCheck
from farelane.quality.declared import DECLARED_CHECKS
from farelane.schemas import CHECK_RESULT
from farelane.session import map_concurrently, create_small_dataframe
from farelane.storage.sql import query_warehouse
from farelane.storage.table import TableSpec
from farelane.storage.warehouse import CHECK_RESULTS, Warehouse, get_tables_by_name

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckPolicy:
    """Data quality check settings for the tables that a run writes.

    With ``blocking``, a failed check blocks all downstream tables. With ``window_only``, the declared
    row checks read only the days written, so their cost doesn't grow with history. ``attached`` maps
    table names to custom SQL checks, which run after that table is written and may read any stored table.
    """

    blocking: bool = True
    window_only: bool = False
    attached: Mapping[str, Sequence[QueryCheck]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        get_tables_by_name(self.attached)


BLOCKING = CheckPolicy()
RECORD_ONLY = CheckPolicy(blocking=False)


@dataclass(frozen=True)
class TableOutcome:
    """Write status and check results for one table in a run."""

    spec: TableSpec
    checks: Sequence[Row] = ()
    written: bool = True

    @property
    def failures(self) -> list[Row]:
        return [check for check in self.checks if not check.passed]

    @property
    def status(self) -> str:
        """``ok``, ``failed`` (written, but a check failed) or ``blocked`` (not written)."""
        if not self.written:
            return "blocked"
        return "failed" if self.failures else "ok"


@dataclass(frozen=True)
class RunResult:
    outcomes: Sequence[TableOutcome]

    @property
    def ok(self) -> bool:
        return all(outcome.status == "ok" for outcome in self.outcomes)

    @property
    def statuses(self) -> dict[str, str]:
        return {outcome.spec.name: outcome.status for outcome in self.outcomes}

    @property
    def failures(self) -> list[Row]:
        return [check for outcome in self.outcomes for check in outcome.failures]

    def __add__(self, later: RunResult) -> RunResult:
        return RunResult([*self.outcomes, *later.outcomes])


class ChecksFailed(RuntimeError):
    def __init__(self, result: RunResult):
        super().__init__("failed checks: " + "; ".join(map(describe, result.failures)))
        self.result = result


def describe(check: Row) -> str:
    qualified_name = ".".join(filter(None, [check.table_name, check.column_name]))
    return f"{check.check_name} on {qualified_name} observed {check.observed}"


def make_blocked_result(specs: Iterable[TableSpec]) -> RunResult:
    return RunResult([TableOutcome(spec, written=False) for spec in specs])


def run_declared_checks(
    df: DataFrame, spec: TableSpec, subset_df: DataFrame | None = None
) -> TableOutcome:
    """Run a table's declared checks on ``df`` without recording results. Row checks use ``subset_df`` if given."""
    declared_checks = DECLARED_CHECKS.get(spec, ())
    subset_checks = (
        []
        if subset_df is None
        else [check for check in declared_checks if isinstance(check, RowCheck)]
    )
    scopes = (subset_df, subset_checks), (
        df,
        [check for check in declared_checks if check not in subset_checks],
    )
    results = [
        run_checks(scope_df, spec.name, checks).collect()
        for scope_df, checks in scopes
        if checks
    ]
    return TableOutcome(
        spec, [result for scope_results in results for result in scope_results]
    )


def verify(
    warehouse: Warehouse,
    spec: TableSpec,
    run: str,
    checks: CheckPolicy = BLOCKING,
    written: Collection | None = None,
) -> TableOutcome:
    """Check a stored table and record the results in ``quality.check_results``. ``written`` lists new partitions."""

    def run_attached_check(check: QueryCheck) -> Row:
        observed = check.observe(partial(query_warehouse, warehouse))
        return Row(*CHECK_RESULT.names)(
            spec.name, None, check.name, observed, observed == check.expected
        )

    table = warehouse.existing(spec)
    declared_results = run_declared_checks(
        table.read(), spec, table.read(written) if checks.window_only else None
    ).checks
    attached_results = map_concurrently(
        warehouse.spark, run_attached_check, checks.attached.get(spec.name, ())
    )
    outcome = TableOutcome(spec, [*declared_results, *attached_results])
    if not outcome.checks:
        return outcome
    for check in outcome.failures:
        log.warning("check failed: %s", describe(check))
    results_df = create_small_dataframe(
        warehouse.spark,
        [(*check, run) for check in outcome.checks],
        CHECK_RESULTS.schema,
    )
    warehouse[CHECK_RESULTS].replace(results_df.coalesce(1), [f"{spec.name}@{run}"])
    return outcome


def verify_tables(
    warehouse: Warehouse,
    specs: Iterable[TableSpec] | None = None,
    run: str = "checks-only",
    checks: CheckPolicy = BLOCKING,
) -> RunResult:
    """Check the given tables concurrently without modifying them. Defaults to all stored tables that have checks."""
    if specs is None:
        specs_with_checks = dict.fromkeys(
            [*DECLARED_CHECKS, *get_tables_by_name(checks.attached)]
        )
        specs = [spec for spec in specs_with_checks if warehouse[spec].exists()]
        if not specs:
            raise FileNotFoundError(
                f"no checked table is stored under {warehouse.root}"
            )
    return RunResult(
        map_concurrently(
            warehouse.spark, lambda spec: verify(warehouse, spec, run, checks), specs
        )
    )


def read_check_results(warehouse: Warehouse) -> DataFrame:
    """Read the stored check results of all runs, excluding the run name column."""
    return warehouse[CHECK_RESULTS].read().select(*CHECK_RESULT.names)
