"""Time series operators: as-of joins, peak concurrency and sessionization.

These avoid sorting all of a key's events in one task. Events with the same timestamp are aggregated before
the shuffle, each key is split into fixed time buckets, and only one summary row per bucket crosses a boundary.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
    stack,
    struct,
    transform,
    when,
)

from farelane.functions.times import (
    MICROS_PER_SECOND,
    to_date,
    epoch_micros,
    from_epoch_micros,
    timestamp_lit,
    to_micros,
    time_bucket,
)
from farelane.periods import ONE_DAY, RunWindow

PEAK_BUCKET_DURATION = timedelta(minutes=15)


def compute_time_to_next_event(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    is_target_col: str,
    horizon: timedelta,
) -> DataFrame:
    """Compute the time from each non-target event to the next target event (a forward as-of self-join).

    Returns one row per key and timestamp with non-target events, counted in ``waiting``. ``wait_seconds``
    is the time to the first strictly later target, or null if there is none within ``horizon``.
    """
    event_time = col("_at")
    bucket = col("_slot")
    is_target = col(is_target_col)
    bucketed_df = events_df.withColumn("_at", epoch_micros(time_col)).withColumn(
        "_slot", time_bucket(event_time, horizon)
    )
    # Bucket width equals the horizon, so a match is either in the same bucket or the next bucket's first target.
    # Copy each target to the very end of the previous bucket, where the copies aggregate into one row.
    event_row = (
        bucket,
        event_time,
        when(is_target, event_time),
        (~is_target).cast("long"),
    )
    lookahead_row = (
        when(is_target, bucket - 1),
        bucket * to_micros(horizon),
        event_time,
        lit(0).cast("long"),
    )
    aggregated_df = (
        bucketed_df.select(
            *keys,
            stack(lit(2), *event_row, *lookahead_row).alias(
                "slot", "at", "target_at", "waiting"
            )
        )
        .filter(col("slot").isNotNull())
        .groupBy(*keys, "slot", "at")
        .agg(F.min("target_at").alias("target_at"), F.sum("waiting").alias("waiting"))
    )
    lookahead_window = (
        Window.partitionBy("slot", *keys)
        .orderBy(desc("at"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    wait_seconds = when(
        col("wait") <= to_micros(horizon), col("wait") / MICROS_PER_SECOND
    )
    return (
        aggregated_df.withColumn(
            "wait", F.min("target_at").over(lookahead_window) - col("at")
        )
        .filter(col("waiting") > 0)
        .select(
            *keys,
            from_epoch_micros("at").alias(time_col),
            "waiting",
            wait_seconds.alias("wait_seconds")
        )
    )


def compute_daily_peak_concurrency(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    window: RunWindow,
) -> DataFrame:
    """Compute the peak number of concurrent half-open intervals, and when it first occurs, per key and ``day``.

    Only days in the window with at least one active interval are returned.
    """
    clipped_start = greatest(start_col, timestamp_lit(window.start))
    clipped_end = least(end_col, timestamp_lit(window.end))
    boundary_events = stack(
        lit(2), epoch_micros(clipped_start), lit(1), epoch_micros(clipped_end), lit(-1)
    )
    buckets_df = (
        intervals_df.filter(
            (col(start_col) < col(end_col)) & (clipped_start < clipped_end)
        )
        .select(*keys, boundary_events.alias("at", "change"))
        .groupBy(*keys, "at")
        .agg(F.sum("change").alias("change"))
        .withColumn("slot", time_bucket("at", PEAK_BUCKET_DURATION))
        .withColumn(
            "rise",
            F.sum("change").over(Window.partitionBy("slot", *keys).orderBy("at")),
        )
        .groupBy(*keys, "slot")
        .agg(
            F.sum("change").alias("net"),
            F.min("at").alias("first_at"),
            *_max_with_earliest_time("rise", "at")
        )
    )
    key_window = Window.partitionBy(*keys).orderBy("slot")
    running_totals_df = buckets_df.withColumns(
        {
            "closing": F.sum("net").over(key_window),
            "first_midnight": time_bucket("first_at", ONE_DAY) + 1,
            "last_midnight": time_bucket(
                lead("first_at").over(key_window) - 1, ONE_DAY
            ),
        }
    )
    # The daily peak is either the peak of one of the day's buckets or the concurrency carried over at midnight.
    bucket_peak = struct(
        (col("closing") - col("net") + col("rise")).alias("level"), "at"
    )
    midnights = when(
        col("first_midnight") <= col("last_midnight"),
        sequence("first_midnight", "last_midnight"),
    )
    carryover_levels = transform(
        coalesce(midnights, array()),
        lambda day: struct(
            col("closing").alias("level"), (day * to_micros(ONE_DAY)).alias("at")
        ),
    )
    return (
        running_totals_df.select(
            *keys, inline(array_append(carryover_levels, bucket_peak))
        )
        .filter(col("level") > 0)
        .groupBy(*keys, to_date(from_epoch_micros("at")).alias("day"))
        .agg(*_max_with_earliest_time("level", "at"))
        .select(
            *keys,
            "day",
            col("level").alias("peak"),
            from_epoch_micros("at").alias("peak_at")
        )
    )


def assign_session_ids(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Add a ``session`` ID shared by consecutive non-overlapping intervals at most ``max_gap`` apart.

    Pre-aggregate the input to one interval per time bucket of width ``max_gap``, so the row count per key
    is bounded by the time range rather than the number of events.
    """
    key_window = Window.partitionBy(*keys).orderBy(start_col)
    is_new_session = coalesce(
        col(start_col) > lag(end_col).over(key_window) + lit(max_gap), lit(True)
    )
    sessions_df = intervals_df.withColumn("_breaks", is_new_session).withColumn(
        "session", count_if("_breaks").over(key_window)
    )
    return sessions_df.drop("_breaks")


def _max_with_earliest_time(value_col: str, time_col: str) -> tuple[Column, Column]:
    return F.max(value_col).alias(value_col), max_by(
        time_col, struct(value_col, -col(time_col))
    ).alias(time_col)
