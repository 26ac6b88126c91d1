"""Live demand metrics over a stream of raw trips. Each trip is counted once, even if duplicated or late."""

from collections.abc import Callable, Iterable
from datetime import date, timedelta
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_set,
    explode,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from farelane.functions import ColumnOrName
from farelane.functions.amounts import exact_sum
from farelane.functions.times import (
    to_date,
    epoch_micros,
    from_epoch_micros,
    to_micros,
    time_bucket,
)
from farelane.operators.timeline import assign_session_ids
from farelane.periods import ONE_DAY, RunWindow
from farelane.plans.reports import borough_or_unknown
from farelane.plans.staging import add_zone_labels, filter_valid_trips
from farelane.schemas import (
    INTEGER,
    RAW_TRIP,
    DOUBLE,
    TEXT,
    TIMESTAMP,
    TRIP_DETAILS,
    TRIP_KEY,
    schema,
    drop_fields,
)
from farelane.session import materialized_briefly
from farelane.storage.merge import MergeResult, merging
from farelane.storage.table import Partitioning, WriteDistribution, Table, TableSpec
from farelane.storage.warehouse import BY_PICKUP_DAY, Warehouse
from farelane.streaming.common import mark_for_compaction_if_due, start, update_summary

DEMAND_WINDOW = timedelta(hours=1)
DEMAND_SLIDE = timedelta(minutes=15)
# The maximum gap between consecutive pickups in the same busy period.
BUSY_SESSION_GAP = timedelta(minutes=15)

BOROUGH_DEMAND = TableSpec(
    "reports.borough_demand",
    schema(
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        pickup_borough=TEXT,
        trip_count=INTEGER,
        total_fare=DOUBLE,
    ),
    Partitioning.by_day("window_date", "window_start"),
    WriteDistribution.BY_PARTITION,
)
_SPAN_SCHEMA = schema(
    pu_location_id=INTEGER,
    first_pickup=TIMESTAMP,
    last_pickup=TIMESTAMP,
    trip_count=INTEGER,
    total_fare=DOUBLE,
)
_BY_FIRST_PICKUP = Partitioning.by_day("first_date", "first_pickup")
BUSY_PERIODS = TableSpec(
    "reports.zone_busy_periods",
    _SPAN_SCHEMA,
    _BY_FIRST_PICKUP,
    WriteDistribution.BY_PARTITION,
)
_TRIP_KEY_SCHEMA = drop_fields(RAW_TRIP, *TRIP_DETAILS, "extracted_at")


def slot_totals(trips: DataFrame, width: timedelta) -> DataFrame:
    """Compute the first and last pickup, trip count and total fare per zone and time slot."""
    pickup = col("pickup_datetime")
    spans = trips.select("pu_location_id", pickup, pickup, lit(1), "fare_amount").toDF(
        *_SPAN_SCHEMA.names
    )
    return join_slots(spans, width)


def join_slots(spans: DataFrame, width: timedelta) -> DataFrame:
    day = to_date("first_pickup").alias("day")
    slot = time_bucket(epoch_micros("first_pickup"), width).alias("slot")
    return _merge_spans(spans, "pu_location_id", day, slot)


def compute_sliding_demand(slots_df: DataFrame, zones: DataFrame) -> DataFrame:
    """Sum trips and fares per pickup borough and sliding window, pre-aggregating by slide before the explode."""
    slide_totals_df = (
        add_zone_labels(slots_df, zones, ["pickup_borough"])
        .groupBy(
            borough_or_unknown("pickup"),
            time_bucket(epoch_micros("first_pickup"), DEMAND_SLIDE).alias("slide"),
        )
        .agg(
            F.sum("trip_count").alias("trip_count"),
            exact_sum("total_fare").alias("total_fare"),
        )
    )
    first_slides = sequence(
        col("slide") - DEMAND_WINDOW // DEMAND_SLIDE + 1, col("slide")
    )
    return (
        slide_totals_df.withColumn("first_slide", explode(first_slides))
        .groupBy(
            from_epoch_micros(col("first_slide") * to_micros(DEMAND_SLIDE)).alias(
                "window_start"
            ),
            "pickup_borough",
        )
        .agg(
            F.sum("trip_count").alias("trip_count"),
            exact_sum("total_fare").alias("total_fare"),
        )
        .withColumn("window_end", col("window_start") + lit(DEMAND_WINDOW))
    )


def start_borough_demand(
    warehouse: Warehouse,
    raw: DataFrame,
    zones: DataFrame,
    window: RunWindow,
    *,
    available_now: bool = False,
) -> StreamingQuery:
    """Incrementally update ``reports.borough_demand`` with one-hour windows that slide every 15 minutes."""

    def update_demand(merge_result: MergeResult) -> None:
        slots_table = _update_slots(
            warehouse, "borough_demand_slots", merge_result, DEMAND_SLIDE
        )
        # A pickup just after midnight falls in windows that start the day before.
        start_days = _expand_days(merge_result.partitions, -1, 0)
        warehouse[BOROUGH_DEMAND].replace(
            compute_sliding_demand(
                slots_table.read(_expand_days(start_days, 0, 1)), zones
            ),
            start_days,
        )

    writer = _build_trip_key_writer(
        raw, warehouse, "borough_demand", window, update_demand
    )
    return start(writer, warehouse, "borough_demand", available_now)


def sessionize_slots(slots_df: DataFrame) -> DataFrame:
    """Merge a zone's slots that are at most the session gap apart. Assumes that no slot is wider than the gap."""
    sessions_df = assign_session_ids(
        slots_df, ["pu_location_id"], "first_pickup", "last_pickup", BUSY_SESSION_GAP
    )
    return _merge_spans(sessions_df, "pu_location_id", "session")


def start_busy_periods(
    warehouse: Warehouse,
    raw: DataFrame,
    window: RunWindow,
    *,
    available_now: bool = False,
) -> StreamingQuery:
    """Incrementally update ``reports.zone_busy_periods``, merging periods when a late trip closes the gap.

    Periods are sessionized from time slots, at most 96 per zone per day. Only days near the affected ones are read,
    and that range is widened only while a period on an affected day reaches its boundary.
    """

    def update_busy_periods(merge_result: MergeResult) -> None:
        slots_table = _update_slots(
            warehouse, "busy_period_slots", merge_result, BUSY_SESSION_GAP
        )
        affected_days = merge_result.partitions
        first_day = to_date("first_pickup")
        last_day = to_date("last_pickup")
        is_affected = arrays_overlap(sequence(first_day, last_day), lit(affected_days))
        affected_start_days = collect_set(when(is_affected, first_day))
        for padding_days in (4**exponent for exponent in count(1)):
            periods_df = sessionize_slots(
                slots_table.read(
                    _expand_days(affected_days, -padding_days, padding_days)
                )
            )
            with materialized_briefly(
                periods_df, "busy-periods", days=affected_start_days
            ) as (periods_df, metrics):
                # A period that was merged into another started on an affected day or just after its end.
                start_days = _expand_days(affected_days, 0, 1).union(metrics["days"])
                end_days = {
                    row[0]
                    for row in periods_df.filter(first_day.isin(start_days))
                    .select(last_day)
                    .distinct()
                    .collect()
                }
                if start_days | end_days <= _expand_days(
                    affected_days, 1 - padding_days, padding_days - 1
                ):
                    return warehouse[BUSY_PERIODS].replace(periods_df, start_days)

    with_zone_df = raw.filter(col("pu_location_id").isNotNull())
    writer = _build_trip_key_writer(
        with_zone_df, warehouse, "busy_periods", window, update_busy_periods
    )
    return start(writer, warehouse, "busy_periods", available_now)


def _build_trip_key_writer(
    raw: DataFrame,
    warehouse: Warehouse,
    job: str,
    window: RunWindow,
    on_merge: Callable[[MergeResult], None],
) -> DataStreamWriter:
    state_table = warehouse[
        TableSpec(
            f"stream_state.{job}",
            _TRIP_KEY_SCHEMA,
            BY_PICKUP_DAY,
            WriteDistribution.BY_SIZE,
        )
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with merging(state_table, batch_df.distinct(), TRIP_KEY) as merge_result:
            if merge_result.partitions:
                on_merge(mark_for_compaction_if_due(merge_result, batch_id))

    return (
        filter_valid_trips(raw, window)
        .select(*TRIP_KEY)
        .writeStream.foreachBatch(process_batch)
    )


def _update_slots(
    warehouse: Warehouse, name: str, merge_result: MergeResult, width: timedelta
) -> Table:
    transforms = partial(slot_totals, width=width), partial(join_slots, width=width)
    return update_summary(warehouse, name, merge_result, "first_pickup", *transforms)


def _merge_spans(spans: DataFrame, *group_keys: ColumnOrName) -> DataFrame:
    totals_df = spans.groupBy(*group_keys).agg(
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
        F.sum("trip_count").alias("trip_count"),
        exact_sum("total_fare").alias("total_fare"),
    )
    return totals_df.select(*_SPAN_SCHEMA.names)


def _expand_days(days: Iterable[date], min_offset: int, max_offset: int) -> set[date]:
    return {
        day + offset * ONE_DAY
        for day in days
        for offset in range(min_offset, max_offset + 1)
    }
