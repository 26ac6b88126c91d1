"""The input of the ready-made ``(spark, data_dir)`` queries: a folder of extracts, or a warehouse."""

import logging
from collections.abc import Callable
from datetime import date
from functools import cached_property, wraps
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelane import schemas
from farelane.periods import ONE_DAY, RunWindow
from farelane.plans.reports import REPORT_BUILDERS, REPORT_INPUTS, build_report_from_raw
from farelane.plans.staging import Lookups, stage_trips
from farelane.session import materialize
from farelane.settings import REPORTING_WINDOW
from farelane.storage.table import NULL_PARTITION, TableSpec
from farelane.storage.warehouse import (
    LOOKUP_TABLES,
    PLAYERS,
    RAW_TRIPS,
    STAGED_TRIPS,
    STANDARD_TABLES,
    Warehouse,
)

log = logging.getLogger(__name__)

# The table of a warehouse that stands in for each extract.
TABLE_SPECS = {
    "raw_trips": RAW_TRIPS,
    **{spec.short_name: spec for spec in (*LOOKUP_TABLES, PLAYERS)},
}


class Dataset:
    """A folder of ``<table>.parquet`` extracts, in which trips are staged on the fly."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def default_window(self) -> RunWindow:
        return REPORTING_WINDOW

    @cached_property
    def raw_trips(self) -> DataFrame:
        return self.table("raw_trips", schemas.RAW_TRIP)

    @cached_property
    def players(self) -> DataFrame:
        return self.table("players", schemas.PLAYER)

    @cached_property
    def profile_feed(self) -> DataFrame:
        return self.table("profile_feed", schemas.PROFILE_RECORD)

    @cached_property
    def lookups(self) -> Lookups:
        return Lookups(
            payments=self.table("payment_lookup", schemas.PAYMENT_LOOKUP),
            rate_codes=self.table("rate_code_lookup", schemas.RATE_CODE_LOOKUP),
            zones=self.table("zone_lookup", schemas.ZONE_LOOKUP),
        )

    def staged(self, window: RunWindow, *columns: str) -> DataFrame:
        """The trip key and ``columns`` of the window's staged trips."""
        return stage_trips(
            self.raw_trips, self.lookups, window, [*schemas.TRIP_KEY, *columns]
        )

    def stored_staged(self, window: RunWindow, *columns: str) -> DataFrame:
        """Like :meth:`staged`, but from files, for a job that reads the trips several times."""
        return materialize(self.staged(window, *columns), "staged-trips")

    def report(self, spec: TableSpec, window: RunWindow) -> DataFrame:
        return build_report_from_raw(spec, self.raw_trips, self.lookups, window)

    def staged_and_reports(
        self, window: RunWindow
    ) -> tuple[DataFrame, dict[TableSpec, DataFrame]]:
        """The window's staged trips and all three reports, for which the trips are staged only once."""
        staged = self.stored_staged(window, *REPORT_INPUTS)
        return staged, {spec: build(staged) for spec, build in REPORT_BUILDERS.items()}


class WarehouseDataset(Dataset):
    """The tables that the jobs have stored. Staged trips are read as they are, without any shuffle."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.root)
        self.warehouse = warehouse

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        if name not in TABLE_SPECS:
            raise FileNotFoundError(
                f"a warehouse has no counterpart of the extract {name}"
            )
        rows = self.warehouse.existing(TABLE_SPECS[name]).read()
        return rows if schema is None else rows.select(*schema.names)

    def default_window(self) -> RunWindow:
        """From the first to the last day of stored staging, or without one, over all months of the raw table."""
        for spec, length in ((STAGED_TRIPS, ONE_DAY), (RAW_TRIPS, 31 * ONE_DAY)):
            if days := [
                date.fromisoformat(name)
                for name in self.warehouse[spec].versions()
                if name != NULL_PARTITION
            ]:
                return RunWindow.of(
                    min(days), min(max(days), date.max - length) + length
                )
        return REPORTING_WINDOW

    def staged(self, window: RunWindow, *columns: str) -> DataFrame:
        days = self.warehouse.existing(STAGED_TRIPS).read(window.days)
        return days.filter(window.contains("pickup_datetime")).select(
            *dict.fromkeys([*schemas.TRIP_KEY, *columns])
        )

    stored_staged = staged

    def report(self, spec: TableSpec, window: RunWindow) -> DataFrame:
        return self.warehouse.existing(spec).read(window.days)

    def staged_and_reports(
        self, window: RunWindow
    ) -> tuple[DataFrame, dict[TableSpec, DataFrame]]:
        return self.staged(window), {
            spec: self.report(spec, window) for spec in REPORT_BUILDERS
        }


def open_dataset(spark: SparkSession, folder: str) -> Dataset:
    """The folder as a warehouse if it holds any of the standard tables, and as extracts otherwise."""
    warehouse = Warehouse(spark, str(folder))
    if any(warehouse[spec].exists() for spec in STANDARD_TABLES):
        return WarehouseDataset(warehouse)
    return Dataset(spark, folder)


def windowed(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Fill in a query's missing ``window``: all of a warehouse, or the configured one for extracts."""

    @wraps(query)
    def run(spark: SparkSession, data_dir: str, *arguments, **options) -> DataFrame:
        call = signature(query).bind(spark, data_dir, *arguments, **options)
        if call.arguments.get("window") is None:
            call.arguments["window"] = open_dataset(spark, data_dir).default_window()
            log.info(
                "%s covers the window %s",
                query.__name__,
                call.arguments["window"].label,
            )
        return query(**call.arguments)

    return run
