"""Shared streaming helpers: readers, query startup and incrementally updated summary tables.

Trips can arrive weeks late and none may be dropped, so no watermark can bound Spark's state store. Day-partitioned
tables hold that state instead. Each batch looks up its keys in them and appends only new rows, so replaying a batch
after a failure is idempotent.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from farelane.functions import isin_large_list
from farelane.functions.times import to_date
from farelane.schemas import RAW_TRIP, TEXT, schema
from farelane.session import create_small_dataframe
from farelane.sources.profiles import LANDED_READ_OPTIONS, LANDED_RECORD_SCHEMA
from farelane.storage.merge import MergeResult
from farelane.storage.table import Partitioning, WriteDistribution, Table, TableSpec
from farelane.storage.warehouse import Warehouse

# Every batch adds files to the day partitions it writes. At this interval, a batch's partitions are compacted.
BATCHES_PER_COMPACTION = 100

Transform = Callable[[DataFrame], DataFrame]


def read_raw_trip_stream(
    spark: SparkSession, folder: str, **options: str | int
) -> DataFrame:
    """Stream raw trips from Parquet files anywhere under ``folder``, which may be another stream's output table.

    Options such as ``maxBytesPerTrigger`` are passed to Spark's file source.
    """
    return (
        spark.readStream.schema(RAW_TRIP)
        .options(recursiveFileLookup=True, **options)
        .parquet(folder)
    )


def read_profile_record_stream(
    spark: SparkSession, folder: str, **options: str | int
) -> DataFrame:
    """Stream profile records from JSON Lines files anywhere under ``folder``."""
    reader = spark.readStream.schema(LANDED_RECORD_SCHEMA)
    return reader.options(
        recursiveFileLookup=True, **LANDED_READ_OPTIONS, **options
    ).json(folder)


def start(
    writer: DataStreamWriter, warehouse: Warehouse, job: str, available_now: bool
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", warehouse.path("_checkpoints", job))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def append_to(
    rows: DataFrame, warehouse: Warehouse, spec: TableSpec
) -> DataStreamWriter:
    """Build a file sink writer, whose commit log gives exactly-once appends. It must be the table's only writer."""
    partitioning = spec.partitioning
    writer = rows.withColumn(
        partitioning.column, partitioning.value()
    ).writeStream.partitionBy(partitioning.column)
    return writer.format("parquet").option("path", warehouse[spec].path)


def mark_for_compaction_if_due(merge_result: MergeResult, batch_id: int) -> MergeResult:
    if (batch_id + 1) % BATCHES_PER_COMPACTION or not merge_result.partitions:
        return merge_result
    merge_result.table.rewrite(
        merge_result.table.read(merge_result.partitions), merge_result.partitions
    )
    return replace(merge_result, rewritten=set(map(str, merge_result.partitions)))


def update_summary(
    warehouse: Warehouse,
    name: str,
    merge_result: MergeResult,
    time_column: str,
    aggregate: Transform,
    combine: Transform,
) -> Table:
    """Update and return the daily summary of a trips table after a merge into that table.

    ``aggregate`` summarises trips, and ``combine`` merges partial aggregates. Each day's summary records the version of
    its source partition. If that matches the pre-merge version and the merge only appended to that day, the update is
    incremental. Other days are recomputed from the table, which also recovers from an interruption or another job's write.
    """
    days = merge_result.partitions
    added_df = merge_result.changes.drop("replaced")
    summary_schema = aggregate(added_df).schema
    by_day = Partitioning.by_day("summary_date", time_column)
    spec = TableSpec(
        f"stream_state.{name}",
        schema(summary_schema.toNullable(), version=TEXT),
        by_day,
        WriteDistribution.BY_PARTITION,
    )
    summary_table = warehouse[spec]
    day = to_date(time_column).cast("string")

    existing_df = summary_table.read(days)
    source_versions = set(existing_df.select(day, "version").distinct().collect())
    incremental_days = {
        name
        for name, _ in source_versions.intersection(
            merge_result.versions_before.items()
        )
    } - merge_result.rewritten
    trips_df = added_df.filter(
        isin_large_list("date(pickup_datetime)", incremental_days)
    )
    trips_df = trips_df.unionByName(
        merge_result.table.read(set(map(str, days)) - incremental_days)
    )
    reusable_df = existing_df.filter(
        isin_large_list(f"date({time_column})", incremental_days)
    ).drop("version")
    versions_df = create_small_dataframe(
        warehouse.spark,
        merge_result.table.versions(days).items(),
        schema(day=TEXT, version=TEXT),
    )
    summary_table.replace(
        combine(reusable_df.unionByName(aggregate(trips_df))).join(
            versions_df, day == versions_df.day
        ),
        days,
    )
    return summary_table
