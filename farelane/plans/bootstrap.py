"""Bootstrap a warehouse from a folder of extracts instead of from source files."""

from collections.abc import Collection
from functools import partial

from farelane.dataset import Dataset, WarehouseDataset
from farelane.periods import RunWindow
from farelane.plans.players import count_names
from farelane.plans.refresh import write_reports, write_staging
from farelane.session import run_concurrently
from farelane.storage.table import TableSpec
from farelane.storage.warehouse import (
    LOOKUP_TABLES,
    PLAYER_STATS,
    PLAYERS,
    RAW_TRIPS,
    REPORT_TABLES,
    STAGED_TRIPS,
    STANDARD_TABLES,
    Warehouse,
)


def import_dataset(
    warehouse: Warehouse,
    dataset: Dataset,
    window: RunWindow,
    tables: Collection[TableSpec] = STANDARD_TABLES,
) -> None:
    """Write the selected standard tables without running quality checks. Selecting a report also builds staging."""
    report_specs = [spec for spec in REPORT_TABLES if spec in tables]

    def build_trip_tables() -> None:
        if report_specs or STAGED_TRIPS in tables:
            write_staging(warehouse, dataset.raw_trips, dataset.lookups, window)
        if report_specs:
            write_reports(warehouse, window, report_specs)

    dfs_by_spec = {
        RAW_TRIPS: dataset.raw_trips,
        **dict(zip(LOOKUP_TABLES, dataset.lookups)),
    }
    if PLAYERS in tables or PLAYER_STATS in tables:
        dfs_by_spec |= {
            PLAYERS: dataset.players.to(PLAYERS.schema),
            PLAYER_STATS: count_names(dataset.players),
        }
    write_tasks = [
        partial(warehouse[spec].replace, df)
        for spec, df in dfs_by_spec.items()
        if spec in tables
    ]
    run_concurrently(warehouse.spark, build_trip_tables, *write_tasks)


def get_or_build_warehouse(
    dataset: Dataset,
    window: RunWindow | None,
    tables: Collection[TableSpec] = STANDARD_TABLES,
) -> Warehouse:
    """Return the dataset's existing warehouse as is, or build the selected tables from extracts in a scratch one."""
    if isinstance(dataset, WarehouseDataset):
        if window:
            raise ValueError(
                "on a warehouse this query reads whole tables and takes no window"
            )
        return dataset.warehouse
    warehouse = Warehouse.scratch(dataset.spark)
    import_dataset(warehouse, dataset, window or dataset.default_window(), tables)
    return warehouse
