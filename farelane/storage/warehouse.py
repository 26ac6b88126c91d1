"""Standard table definitions and the warehouse that stores them."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws
from pyspark.sql.types import StructType

from farelane import schemas
from farelane.dictionary import get_column_descriptions
from farelane.functions.times import month_start
from farelane.schemas import DATE, TEXT, schema
from farelane.session import new_scratch_path, apply_tuning_settings
from farelane.storage.table import Partitioning, WriteDistribution, Table, TableSpec

BY_PICKUP_MONTH = Partitioning(
    "pickup_month", DATE, lambda: month_start("pickup_datetime")
)
BY_PICKUP_DAY = Partitioning.by_day("pickup_date", "pickup_datetime")
BY_TRIP_DATE = Partitioning.by_day("trip_date", "trip_date")


def _lookup_spec(name: str, table_schema: StructType) -> TableSpec:
    return TableSpec(
        name,
        table_schema,
        descriptions=get_column_descriptions(table_schema),
        primary_key=table_schema.names[:1],
    )


def _report_spec(name: str, table_schema: StructType) -> TableSpec:
    group_keys = table_schema.names[: table_schema.names.index("trip_count")]
    return TableSpec(
        name,
        table_schema,
        BY_TRIP_DATE,
        WriteDistribution.BY_PARTITION,
        get_column_descriptions(table_schema),
        group_keys,
    )


RAW_TRIPS = TableSpec(
    "ingestion.trips",
    schemas.RAW_TRIP,
    BY_PICKUP_MONTH,
    descriptions=get_column_descriptions(schemas.RAW_TRIP),
    bookkeeping=schema(source_file=TEXT),
)
PAYMENT_LOOKUP = _lookup_spec("ingestion.payment_lookup", schemas.PAYMENT_LOOKUP)
RATE_CODE_LOOKUP = _lookup_spec("ingestion.rate_code_lookup", schemas.RATE_CODE_LOOKUP)
ZONE_LOOKUP = _lookup_spec("ingestion.zone_lookup", schemas.ZONE_LOOKUP)
STAGED_TRIPS = TableSpec(
    "staging.trips",
    schemas.STAGED_TRIP,
    BY_PICKUP_DAY,
    WriteDistribution.BY_SIZE,
    get_column_descriptions(schemas.STAGED_TRIP),
    primary_key=("pickup_datetime", "pu_location_id", "do_location_id", "fare_amount"),
)
TRIPS_REPORT = _report_spec("reports.trips_report", schemas.TRIPS_REPORT)
BOROUGH_REPORT = _report_spec("reports.borough_report", schemas.BOROUGH_REPORT)
RATE_CODE_REPORT = _report_spec("reports.rate_code_report", schemas.RATE_CODE_REPORT)
PLAYERS = TableSpec(
    "dataset.players",
    schemas.FETCHED_PROFILE,
    descriptions=get_column_descriptions(schemas.PLAYER),
)
PLAYER_STATS = TableSpec(
    "dataset.player_stats",
    schemas.PLAYER_STATS,
    descriptions=get_column_descriptions(schemas.PLAYER_STATS),
)

LOOKUP_TABLES = (PAYMENT_LOOKUP, RATE_CODE_LOOKUP, ZONE_LOOKUP)
REPORT_TABLES = (TRIPS_REPORT, BOROUGH_REPORT, RATE_CODE_REPORT)
STANDARD_TABLES = (
    RAW_TRIPS,
    *LOOKUP_TABLES,
    STAGED_TRIPS,
    *REPORT_TABLES,
    PLAYERS,
    PLAYER_STATS,
)

# One partition per table and run, so a rerun overwrites only its own results.
CHECK_RESULTS = TableSpec(
    "quality.check_results",
    schema(schemas.CHECK_RESULT, run=TEXT),
    Partitioning("table_run", TEXT, lambda: concat_ws("@", "table_name", "run")),
)


def get_tables_by_name(
    names: Collection[str], specs: Sequence[TableSpec] = STANDARD_TABLES
) -> list[TableSpec]:
    """Return the table specs with the given names, in build order."""
    known_names = [spec.name for spec in specs]
    if unknown_names := sorted(set(names).difference(known_names)):
        raise ValueError(
            f"{', '.join(unknown_names)} is not one of {', '.join(known_names)}"
        )
    return [spec for spec in specs if spec.name in names]


class Warehouse:
    """A root directory that stores table ``layer.name`` at ``<root>/layer/name``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        apply_tuning_settings(spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.path(*spec.name.split(".")), spec)

    def existing(self, spec: TableSpec) -> Table:
        """Return an input table, raising if it is missing. Treating it as empty would wipe the job's output."""
        table = self[spec]
        if not table.exists():
            raise FileNotFoundError(
                f"{spec.name} has not been written under {self.root}"
            )
        return table

    def read_all(
        self, specs: Iterable[TableSpec] = STANDARD_TABLES
    ) -> dict[str, DataFrame]:
        """Read the given tables into DataFrames keyed by table name, skipping those that don't exist."""
        return {
            spec.name: table.read() for spec in specs if (table := self[spec]).exists()
        }

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])
