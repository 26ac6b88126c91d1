"""Load the ingestion layer: monthly files into the raw table and CSV files into the lookup tables."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, explode, lit, split

from farelane.functions.times import timestamp_lit
from farelane.operators.combine import union_all
from farelane.periods import TimestampLike, Period, RunWindow, as_utc
from farelane.plans.staging import Lookups
from farelane.quality.suite import RunResult, verify_tables
from farelane.schemas import INTEGER, RAW_TRIP, TEXT, TIMESTAMP, schema
from farelane.session import (
    materialized_briefly,
    map_concurrently,
    create_small_dataframe,
    temporary_folder,
)
from farelane.settings import TAXI_TYPES
from farelane.sources.fetch import fetch_files
from farelane.sources.layouts import conform_leniently
from farelane.sources.manifest import extract_taxi_type, list_required_files
from farelane.sources.monthly_files import JOB_ERRORS, MonthlyFiles, is_read_failure
from farelane.sources.seeds import read_seed
from farelane.sources.transfer import is_web_address
from farelane.storage.files import FileSystem
from farelane.storage.table import Table, TableSpec
from farelane.storage.warehouse import (
    BY_PICKUP_MONTH,
    LOOKUP_TABLES,
    RAW_TRIPS,
    Warehouse,
)

SALVAGED_TRIPS = TableSpec(
    "ingestion.salvaged_trips",
    schema(schema(file_name=TEXT), RAW_TRIP, bad_values=INTEGER, bad_columns=TEXT),
    BY_PICKUP_MONTH,
)
BAD_VALUES = TableSpec(
    "quality.bad_values", schema(file_name=TEXT, column_name=TEXT, bad_values=INTEGER)
)
INGESTED_FILES = TableSpec(
    "operations.ingested_files",
    schema(file_name=TEXT, version=TEXT, extracted_at=TIMESTAMP),
)


@dataclass(frozen=True)
class IngestResult:
    """Names of the loaded files, and a mapping from each skipped file to the reason it was skipped."""

    loaded: list[str]
    skipped: dict[str, str]


def ingest_trips(
    warehouse: Warehouse,
    source: str,
    start: TimestampLike | None,
    end: TimestampLike | None,
    *,
    taxi_types: Iterable[str] = TAXI_TYPES,
    extracted_at: TimestampLike | None = None,
    append: bool = False,
) -> IngestResult:
    """Overwrite or append to the raw table with the monthly files from the ``start`` month through the ``end`` month.

    ``source`` is a folder that Spark can read, or a URL whose files are downloaded first. All rows are
    loaded regardless of pickup time and share one timestamp: ``extracted_at``, which defaults to now.
    Files that are missing, unreadable or contain an unparsable timestamp are logged and skipped
    entirely. A failed run changes nothing.
    """
    spark = warehouse.spark
    window = RunWindow.of(start, end)
    taxi_types = list(taxi_types)
    extraction_time = as_utc(extracted_at or datetime.now(UTC))
    required_files = list_required_files(taxi_types, window)
    write = (
        warehouse[RAW_TRIPS].append
        if append
        else partial(_replace_raw_trips, warehouse)
    )
    if not is_web_address(source):
        return _load_files(
            MonthlyFiles(spark, source, required_files), extraction_time, write
        )
    with temporary_folder(spark, "landing") as landing_dir:
        fetch_results = fetch_files(
            spark, source, landing_dir, taxi_types, window
        ).collect()
        result = _load_files(
            MonthlyFiles(spark, landing_dir, required_files), extraction_time, write
        )
    unreachable_files = {
        row.file_name: row.status
        for row in fetch_results
        if row.status == "unreachable"
    }
    return IngestResult(result.loaded, result.skipped | unreachable_files)


def ingest_new_files(
    warehouse: Warehouse,
    folder: str,
    window: RunWindow,
    *,
    taxi_types: Iterable[str] = TAXI_TYPES,
    extracted_at: TimestampLike | None = None,
) -> IngestResult:
    """Incrementally load the window's files that are new or were republished since this job last loaded them.

    This keeps nightly runs from rereading unchanged months. Reloading a file replaces all of its earlier rows, so rows
    deleted at the source are removed, and an interruption before the file is recorded causes no duplicates on retry.
    """
    spark = warehouse.spark
    ingestion_log = warehouse[INGESTED_FILES]
    fs = FileSystem(spark, folder)
    required_files = list_required_files(taxi_types, window)
    available_names = set(fs.names(folder)) & {file.name for file in required_files}
    source_versions = {name: fs.version(f"{folder}/{name}") for name in available_names}
    log_rows = (
        ingestion_log.read()
        .filter(col("file_name").isin(list(available_names)))
        .collect()
    )
    loaded_versions = {
        row.file_name: row.version
        for row in sorted(log_rows, key=lambda row: row.extracted_at)
    }
    unchanged_names = {
        name
        for name, version in loaded_versions.items()
        if version == source_versions[name]
    }

    extraction_time = as_utc(extracted_at or datetime.now(UTC))
    files = MonthlyFiles(
        spark,
        folder,
        [file for file in required_files if file.name not in unchanged_names],
    )
    result = _load_files(
        files, extraction_time, partial(_replace_file_rows, warehouse[RAW_TRIPS], files)
    )
    ingestion_log.append(
        create_small_dataframe(
            spark,
            [(name, source_versions[name], extraction_time) for name in result.loaded],
            INGESTED_FILES.schema,
        )
    )
    return IngestResult(
        result.loaded, result.skipped | dict.fromkeys(unchanged_names, "already loaded")
    )


def salvage_trips(
    warehouse: Warehouse, rows: DataFrame, extracted_at: TimestampLike
) -> None:
    """Load rows that :func:`ingest_trips` would reject, discarding malformed values instead of whole files.

    ``rows`` must have ``file_name`` and the columns of any one source layout. Counts of discarded values
    per file and column are written to ``quality.bad_values``.
    """
    salvaged_table = warehouse[SALVAGED_TRIPS]
    salvaged_table.replace(
        conform_leniently(
            rows,
            extract_taxi_type("file_name"),
            timestamp_lit(as_utc(extracted_at)),
            ["file_name"],
        )
    )
    bad_values_df = (
        salvaged_table.read()
        .filter(col("bad_values") > 0)
        .select("file_name", explode(split("bad_columns", ",")).alias("column_name"))
    )
    warehouse[BAD_VALUES].replace(
        bad_values_df.groupBy("file_name", "column_name").agg(
            count("*").alias("bad_values")
        )
    )


def write_lookups(warehouse: Warehouse, source: str) -> None:
    """Replace the three lookups, from ``payment_lookup.csv`` and so on under ``source``."""

    def write_lookup(spec: TableSpec) -> None:
        warehouse[spec].replace(
            read_seed(warehouse.spark, seed_path(source, spec), spec.schema)
        )

    map_concurrently(warehouse.spark, write_lookup, LOOKUP_TABLES)


def load_lookups(warehouse: Warehouse, source: str) -> RunResult:
    """Overwrite the three lookup tables and run their quality checks."""
    write_lookups(warehouse, source)
    return verify_tables(warehouse, LOOKUP_TABLES, "seeds")


def seed_path(source: str, spec: TableSpec) -> str:
    return f"{source.rstrip('/')}/{spec.short_name}.csv"


def read_lookups(warehouse: Warehouse) -> Lookups:
    return Lookups(*(warehouse.existing(spec).read() for spec in LOOKUP_TABLES))


def union_lookups(lookups: Lookups) -> DataFrame:
    """Union the three lookups into one DataFrame of codes and labels. Only zones have a borough and a service zone."""
    payments_df, rate_codes_df = (
        df.toDF("code", "label") for df in (lookups.payments, lookups.rate_codes)
    )
    zones_df = lookups.zones.withColumnsRenamed(
        {"location_id": "code", "zone": "label"}
    )
    specs_and_dfs = zip(LOOKUP_TABLES, (payments_df, rate_codes_df, zones_df))
    return union_all(
        df.select(lit(spec.name).alias("table_name"), "*") for spec, df in specs_and_dfs
    )


def read_stored_raw_trips(warehouse: Warehouse, period: Period) -> DataFrame:
    """Read the raw table's pickup month partitions that overlap ``period``."""
    return warehouse.existing(RAW_TRIPS).read(
        {day.replace(day=1) for day in period.days}
    )


def _replace_raw_trips(warehouse: Warehouse, rows: DataFrame) -> None:
    """Overwrite the raw table and clear the ingestion log.

    The log is cleared first so it never lists files whose rows are gone. It is restored if the write
    fails without changing the raw table.
    """
    ingestion_log = warehouse[INGESTED_FILES]
    if not ingestion_log.exists():
        return warehouse[RAW_TRIPS].replace(rows)
    versions_before = warehouse[RAW_TRIPS].versions()
    with materialized_briefly(ingestion_log.read(), "ingested-files") as (
        log_backup_df,
        _,
    ):
        ingestion_log.replace(log_backup_df.limit(0))
        try:
            warehouse[RAW_TRIPS].replace(rows)
        except JOB_ERRORS:
            if warehouse[RAW_TRIPS].versions() == versions_before:
                ingestion_log.replace(log_backup_df)
            raise


def _replace_file_rows(raw: Table, files: MonthlyFiles, rows: DataFrame) -> None:
    is_superseded = coalesce(
        col("source_file").isin([file.name for file in files.layouts]), lit(False)
    )
    existing_df = raw.read(None if files.layouts else [], RAW_TRIPS.stored_columns)
    affected_months = {
        row[0]
        for row in existing_df.filter(is_superseded)
        .select(raw.partition_name())
        .distinct()
        .collect()
    }
    if not affected_months:
        return raw.append(rows)
    affected_months.update(
        row[0] for row in rows.select(raw.partition_name()).distinct().collect()
    )
    raw.rewrite(
        raw.read(affected_months, RAW_TRIPS.stored_columns)
        .filter(~is_superseded)
        .unionByName(rows),
        affected_months,
    )


def _load_files(
    files: MonthlyFiles, extraction_time: datetime, write: Callable[[DataFrame], object]
) -> IngestResult:
    files.skip_files_with_bad_times()
    try:
        write(files.trips(extraction_time))
    except JOB_ERRORS as error:
        # Corrupt files are rare, so only run the extra scan to find them after a read has failed.
        if not (is_read_failure(error) and files.skip_damaged_files()):
            raise
        write(files.trips(extraction_time))
    return IngestResult([file.name for file in files.layouts], files.skipped)
