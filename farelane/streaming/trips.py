"""Incrementally update the raw, staging and report tables from a stream of raw trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, collect_set, lit
from pyspark.sql.streaming import StreamingQuery

from farelane.functions.times import to_date
from farelane.operators.combine import join_null_safe
from farelane.periods import DaySet, RunWindow
from farelane.plans.reports import REPORT_BUILDERS
from farelane.plans.staging import (
    Lookups,
    enrich_trips_by_day,
    latest_records,
    filter_valid_trips,
)
from farelane.schemas import TRIP_KEY
from farelane.session import Scratch, map_concurrently
from farelane.sketches.membership import BroadcastBloomFilter
from farelane.storage.merge import MergeResult, merging
from farelane.storage.table import Table, TableSpec
from farelane.storage.warehouse import (
    RAW_TRIPS,
    REPORT_TABLES,
    STAGED_TRIPS,
    TRIPS_REPORT,
    Warehouse,
)
from farelane.streaming.common import mark_for_compaction_if_due, start, update_summary


def start_trip_tables(
    warehouse: Warehouse,
    raw: DataFrame,
    lookups: Lookups,
    window: RunWindow,
    *,
    reports: Sequence[TableSpec] = REPORT_TABLES,
    available_now: bool = False,
) -> StreamingQuery:
    """Start a streaming query that creates the trip tables or updates those written by the batch jobs.

    Existing data is preserved. Valid records in the window are appended to the raw table, so later batch runs see
    them too. They are deduplicated against the raw history by trip key, and the latest record is upserted into staging.
    A staged trip that is no longer in the raw table is overwritten by any streamed record with the same key.
    While the stream runs, it must be the only writer to these tables.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        pickup_dates = batch.agg(collect_set(to_date("pickup_datetime"))).first()[0]
        if not pickup_dates:
            return
        with Scratch(warehouse.spark, "streamed-trips") as scratch:
            staged_df = enrich_trips_by_day(
                _add_to_raw(warehouse[RAW_TRIPS], batch, DaySet(pickup_dates), scratch),
                lookups,
            )
            with merging(
                warehouse[STAGED_TRIPS], staged_df, TRIP_KEY, grouped=True
            ) as merge_result:
                merge_result = mark_for_compaction_if_due(merge_result, batch_id)
                map_concurrently(
                    warehouse.spark,
                    lambda spec: _update_report(warehouse, spec, merge_result),
                    reports,
                )

    job_name = "+".join(["staging", *(spec.short_name for spec in reports)])
    return start(
        filter_valid_trips(raw, window).writeStream.foreachBatch(process_batch),
        warehouse,
        job_name,
        available_now,
    )


def start_staging(
    warehouse: Warehouse, raw: DataFrame, lookups: Lookups, window: RunWindow, **options
) -> StreamingQuery:
    """Run :func:`start_trip_tables` without updating any reports."""
    return start_trip_tables(warehouse, raw, lookups, window, reports=(), **options)


def start_trips_report(
    warehouse: Warehouse, raw: DataFrame, lookups: Lookups, window: RunWindow, **options
) -> StreamingQuery:
    """Run :func:`start_trip_tables` with only the payment report. Corrections can move trips between groups."""
    return start_trip_tables(
        warehouse, raw, lookups, window, reports=[TRIPS_REPORT], **options
    )


def _add_to_raw(
    raw_table: Table, batch: DataFrame, period: DaySet, scratch: Scratch
) -> DataFrame:
    """Append new records to the raw table and return the latest record for each trip in the batch.

    A record with a unique trip key is both new and the latest, so only candidate duplicates are shuffled. A single
    aggregation both removes exact duplicates and identifies the new records.
    """
    history_df = filter_valid_trips(
        raw_table.read({day.replace(day=1) for day in period.days}), period
    )
    duplicate_filter = BroadcastBloomFilter.of_repeats(
        batch, TRIP_KEY, scratch, history_df
    )
    candidates_df, unique_df = duplicate_filter.split(batch)
    tagged_df = candidates_df.withColumn("in_batch", lit(True))
    tagged_df = tagged_df.unionByName(
        duplicate_filter.split(history_df)[0].withColumn("in_batch", lit(False))
    )
    source_flags = bool_or("in_batch").alias("streamed"), bool_and("in_batch").alias(
        "new"
    )
    distinct_df = scratch.store(tagged_df.groupBy(*batch.columns).agg(*source_flags))
    raw_table.append(unique_df.union(distinct_df.filter("new").select(*batch.columns)))
    streamed_df = distinct_df.filter("streamed")
    existing_df = join_null_safe(
        distinct_df.filter(~col("streamed")),
        streamed_df.select(*TRIP_KEY),
        TRIP_KEY,
        "left_semi",
    )
    return unique_df.union(
        latest_records(streamed_df.union(existing_df).select(*batch.columns))
    )


def _update_report(
    warehouse: Warehouse, spec: TableSpec, merge_result: MergeResult
) -> None:
    builder = REPORT_BUILDERS[spec]
    totals = update_summary(
        warehouse,
        f"{spec.short_name}_totals",
        merge_result,
        "trip_date",
        builder.totals,
        builder.add_up,
    )
    warehouse[spec].replace(
        builder.finish(totals.read(merge_result.partitions)), merge_result.partitions
    )
