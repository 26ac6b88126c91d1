"""Fetch a run's monthly files to a landing directory. Multi-part files are copied by parallel tasks."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, min_by, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelane.periods import RunWindow
from farelane.schemas import INTEGER, TEXT, schema
from farelane.session import materialize
from farelane.sources import transfer
from farelane.sources.manifest import (
    MANIFEST_SCHEMA,
    build_manifest,
    list_required_files,
)
from farelane.storage.files import FileSystem

# Seconds to wait for a response before a file fetch times out.
FETCH_TIMEOUT = 30.0

# In order of precedence: a file takes the first status that any of its parts has.
STATUSES = ("missing", "unreachable", "unreadable", "ok", "empty")
_NOT_COPIED = STATUSES[:2]
_READABLE = STATUSES[3:]

_PART_SCHEMA = schema(MANIFEST_SCHEMA, part=TEXT)
_PART_STATUS_SCHEMA = schema(_PART_SCHEMA, status=TEXT, row_count=INTEGER)

# Pickle the transfer module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(transfer)


def fetch_files(
    spark: SparkSession,
    source: str,
    landing: str,
    taxi_types: Iterable[str],
    window: RunWindow,
    *,
    timeout: float = FETCH_TIMEOUT,
    opener: transfer.Opener = transfer.open_source,
) -> DataFrame:
    """Copy the files from ``source``, a directory or URL, and return each file's ``status`` and ``row_count``.

    A failed file does not block the others. Readable files already in ``landing`` are skipped, so reruns
    resume where they left off, and republished files need a new landing directory. ``opener`` overrides
    how a source is opened, for example to add authentication.
    """
    fs = FileSystem(spark, landing)
    files = list_required_files(taxi_types, window)
    source = (
        source.rstrip("/")
        if transfer.is_web_address(source)
        else FileSystem(spark, source).qualified(source)
    )
    landing = fs.qualified(landing)
    landed_files = set(fs.names(landing))
    # Stage part files here so a directory only moves to its final path once it is complete.
    staging_dir = f"{landing}/_incomplete"

    def list_parts(file: dict) -> list[tuple]:
        return [
            (part,)
            for part in transfer.list_part_suffixes(
                f"{source}/{file['file_name']}", timeout
            )
        ]

    def copy_part(file: dict) -> list[tuple]:
        path = file["file_name"] + file["part"]
        target_dir = (
            staging_dir
            if file["part"] and file["file_name"] not in landed_files
            else landing
        )
        return [
            transfer.land_parquet(
                f"{source}/{path}", f"{target_dir}/{path}", timeout, opener
            )
        ]

    parts_df = _flat_map_rows(
        build_manifest(spark, files), list_parts, _PART_SCHEMA
    ).repartition(spark.sparkContext.defaultParallelism)
    report_df = materialize(
        _aggregate_by_file(_flat_map_rows(parts_df, copy_part, _PART_STATUS_SCHEMA)),
        "fetch-report",
    )
    copied_files = {
        row.file_name for row in report_df.collect() if row.status not in _NOT_COPIED
    }
    for name in copied_files.intersection(fs.names(staging_dir)) - landed_files:
        fs.rename(f"{staging_dir}/{name}", f"{landing}/{name}")
    return report_df


def _flat_map_rows(
    df: DataFrame, func: Callable[[dict], list[tuple]], output_schema: StructType
) -> DataFrame:
    """Apply ``func`` to each row on the executors, emitting the input row extended with each returned tuple."""
    arrow_schema = to_arrow_schema(output_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output_rows = [
                (*row.values(), *extra_values)
                for row in batch.to_pylist()
                for extra_values in func(row)
            ]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(arrow_schema.names, row)) for row in output_rows],
                arrow_schema,
            )

    return df.mapInArrow(map_batches, output_schema)


def _aggregate_by_file(parts_df: DataFrame) -> DataFrame:
    status = min_by("status", array_position(lit(list(STATUSES)), col("status")))
    row_count = when(status.isin(*_READABLE), F.sum("row_count"))
    return parts_df.groupBy(*MANIFEST_SCHEMA.names).agg(
        status.alias("status"), row_count.alias("row_count")
    )
