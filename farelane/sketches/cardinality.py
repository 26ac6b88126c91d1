"""Approximate distinct trip counts, with a standard error of about 0.8%."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)
from pyspark.sql.types import BinaryType

from farelane.functions.nulls import key_hash, replace_nans_with_null
from farelane.functions.times import to_date, month_start
from farelane.operators.combine import union_all
from farelane.plans.reports import pickup_month
from farelane.schemas import DATE, INTEGER, RAW_TRIP, TEXT, TRIP_KEY, schema
from farelane.session import materialized_briefly
from farelane.sketches.merging import build_partial_sketches
from farelane.storage.merge import merge
from farelane.storage.table import Partitioning, WriteDistribution, TableSpec
from farelane.storage.warehouse import Warehouse

# Each sketch keeps 2 ** 14 entries.
LOG_SKETCH_SIZE = 14
TRAILING_DAYS = 7

_TABLE_LAYOUT = (
    Partitioning("extraction_month", DATE, lambda: month_start("extraction_date")),
    WriteDistribution.BY_PARTITION,
)
DAILY_SKETCHES = TableSpec(
    "summaries.daily_trip_sketches",
    schema(extraction_date=DATE, row_count=INTEGER, sketch=BinaryType()),
    *_TABLE_LAYOUT
)
SKETCHED_BATCHES = TableSpec(
    "summaries.sketched_batches",
    schema(extraction_date=DATE, batch=TEXT, row_count=INTEGER),
    *_TABLE_LAYOUT
)


def distinct_trips_per_month(raw_df: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct trip count per taxi type and pickup month.

    A theta sketch keeps the smallest hashes, so duplicates and row order don't affect the estimate.
    """
    sketch = theta_sketch_agg(key_hash(TRIP_KEY), LOG_SKETCH_SIZE)
    partial_sketches = build_partial_sketches(
        replace_nans_with_null(raw_df),
        ["taxi_type", pickup_month()],
        rows=count("*"),
        sketch=sketch,
    )
    estimate = theta_sketch_estimate(theta_union_agg("sketch", LOG_SKETCH_SIZE))
    return partial_sketches.agg(
        F.sum("rows").alias("row_count"), estimate.alias("distinct_trips")
    )


def update_daily_sketches(
    warehouse: Warehouse, raw_df: DataFrame, batch_id: str | None = None
) -> None:
    """Merge ``raw_df`` into the stored HyperLogLog sketches, which use at most 17 KB per extraction date.

    A day may arrive in any number of batches. Row counts are upserted by batch, so replays are idempotent.
    If ``batch_id`` is omitted, the batch is identified by a hash of its rows.
    """
    extraction_date = to_date("extracted_at").alias("extraction_date")
    sketch = hll_sketch_agg(key_hash(TRIP_KEY), LOG_SKETCH_SIZE)
    content_hash = F.sum(key_hash(RAW_TRIP.names).cast("decimal(20)"))
    daily_sketches = build_partial_sketches(
        replace_nans_with_null(raw_df),
        [extraction_date],
        rows=count("*"),
        sketch=sketch,
        content=content_hash,
    )
    batch_key = lit(batch_id) if batch_id else F.sum("content").cast("string")
    daily_sketches = daily_sketches.agg(
        batch_key.alias("batch"),
        F.sum("rows").alias("row_count"),
        hll_union_agg("sketch").alias("sketch"),
    )
    sketch_table = warehouse[DAILY_SKETCHES]
    batch_table = warehouse[SKETCHED_BATCHES]
    with materialized_briefly(
        daily_sketches,
        "daily-sketches",
        months=collect_set(sketch_table.partition_name()),
    ) as (updates_df, metrics):
        merge(batch_table, updates_df, ["extraction_date", "batch"])
        months = metrics["months"]
        combined_df = union_all(
            [
                batch_table.read(months),
                sketch_table.read(months).drop("row_count"),
                updates_df.drop("row_count"),
            ]
        )
        agg_exprs = F.sum("row_count").alias("row_count"), hll_union_agg(
            "sketch"
        ).alias("sketch")
        sketch_table.rewrite(
            combined_df.groupBy("extraction_date").agg(*agg_exprs), months
        )


def rolling_distinct_trips(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct trips by extraction date from the daily sketches alone."""
    extraction_date = col("extraction_date")
    sketch_union = hll_union_agg("sketch")
    trailing_week_df = (
        sketches_df.select(
            explode(
                sequence(extraction_date, extraction_date + (TRAILING_DAYS - 1))
            ).alias("extraction_date"),
            "sketch",
        )
        .groupBy(extraction_date)
        .agg(hll_sketch_estimate(sketch_union).alias("trips_7d"))
    )
    daily_df = sketches_df.withColumn("month", month_start(extraction_date))
    cumulative_sketch = hll_union(
        sketch_union.over(Window.partitionBy("month").orderBy(extraction_date)),
        coalesce("earlier", "sketch"),
    )
    return (
        daily_df.join(trailing_week_df, "extraction_date")
        .join(_prior_month_sketches(daily_df), "month", "left")
        .select(
            extraction_date,
            "row_count",
            hll_sketch_estimate("sketch").alias("trips_day"),
            "trips_7d",
            hll_sketch_estimate(cumulative_sketch).alias("trips_to_date"),
        )
    )


def _prior_month_sketches(daily_df: DataFrame) -> DataFrame:
    """For each month, merge the sketches of all prior months so that no task processes the full daily history."""
    sketch_union = hll_union_agg("sketch")
    return (
        daily_df.groupBy("month")
        .agg(sketch_union.alias("sketch"))
        .withColumn("last_month", daily_df.agg(F.max("month")).scalar())
        .select(
            "sketch",
            explode(sequence("month", "last_month", expr("INTERVAL 1 MONTH"))).alias(
                "through"
            ),
        )
        .groupBy(add_months("through", 1).alias("month"))
        .agg(sketch_union.alias("earlier"))
    )
