"""Find trips that a meter resent with slightly shifted timestamps, which exact deduplication misses.

Pairwise comparison would be quadratic for a stuck meter. Instead, trips are bucketed into a grid by
pickup and dropoff time, with a cell width equal to the tolerance. Trips in the same cell are all
linked, so only cells need to be connected, and each cell has at most eight neighbours.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    shiftright,
    stack,
    struct,
    xxhash64,
)

from farelane.functions.times import epoch_micros, to_micros, time_bucket
from farelane.graph.components import connected_components
from farelane.schemas import ROUTE_KEY, TRIP_KEY
from farelane.session import materialize

CLOCK_TOLERANCE = timedelta(seconds=10)

_MATCH_COLUMNS = (*ROUTE_KEY, "fare_amount")
# (pickup, dropoff) offsets to four of a cell's eight neighbours. The other four are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))
# Row stride that gives nearby cells distinct IDs.
_CELLS_PER_ROW = 1021


def find_resend_clusters(
    staged_df: DataFrame, tolerance: timedelta = CLOCK_TOLERANCE
) -> DataFrame:
    """Return one row per trip in a cluster of two or more, with the cluster's size and first trip.

    Two trips are linked if their zones and fare match and their pickup and dropoff times each differ
    by at most ``tolerance``. A cluster is a connected component of linked trips.
    """
    trips = staged_df.filter(
        col("pu_location_id").isNotNull() & col("do_location_id").isNotNull()
    ).select(
        *TRIP_KEY,
        time_bucket(epoch_micros("pickup_datetime"), tolerance).alias("x"),
        time_bucket(epoch_micros("dropoff_datetime"), tolerance).alias("y"),
    )
    candidates = materialize(_drop_isolated_trips(trips), "resend-suspects")
    components = connected_components(
        _link_adjacent_cells(candidates, to_micros(tolerance))
    )
    members = (
        candidates.withColumn("node", _cell_key(col("x"), col("y")))
        .join(components, "node", "left")
        .select(*TRIP_KEY, coalesce("component", "node").alias("cluster"))
    )
    timestamps = struct("pickup_datetime", "dropoff_datetime")
    clusters = members.groupBy("cluster").agg(
        F.min(timestamps).alias("first"), count("*").alias("cluster_size")
    )
    # Spark only splits a huge cluster's skewed join partition if the other side is a table, not an aggregation.
    resend_clusters = materialize(
        clusters.filter(col("cluster_size") > 1), "resend-clusters"
    )
    return members.join(resend_clusters, "cluster").select(
        *TRIP_KEY,
        col("first.pickup_datetime").alias("first_pickup"),
        col("first.dropoff_datetime").alias("first_dropoff"),
        (col("first") == timestamps).alias("is_first"),
        "cluster_size",
    )


def _drop_isolated_trips(trips: DataFrame) -> DataFrame:
    """Drop trips with no other trip in their cell or the eight adjacent cells. This removes most of the input.

    Each trip emits the four corners of its cell, so a repeated corner indicates a nearby trip. Only one
    integer per corner is shuffled, and hash collisions only cause harmless false positives.
    """
    cell_id = (
        shiftright(xxhash64(*_MATCH_COLUMNS), 2) + col("x") * _CELLS_PER_ROW + col("y")
    )
    offsets = (0, 1, _CELLS_PER_ROW, _CELLS_PER_ROW + 1)
    corners = trips.select(
        explode(array(*(cell_id + offset for offset in offsets))).alias("mark")
    )
    shared_corners = corners.groupBy("mark").count().filter(col("count") > 1)
    candidate_cells = shared_corners.select(
        explode(array(*(col("mark") - offset for offset in offsets))).alias("cell")
    )
    return trips.join(candidate_cells, cell_id == col("cell"), "left_semi")


def _link_adjacent_cells(trips: DataFrame, tolerance_micros: int) -> DataFrame:
    """Return edges between adjacent cells that contain a linked pair of trips.

    Measured in the direction of the cell offset, a trip in the target cell must be within the tolerance
    of a trip in the source cell on both axes. This is checked in a single pass over distinct pickup
    times, using a running minimum of dropoff times.
    """
    x, y, step_x, step_y = map(col, ["x", "y", "step_x", "step_y"])
    offsets = array(*(struct(lit(dx), lit(dy)) for dx, dy in _NEIGHBOUR_OFFSETS))
    pickup = epoch_micros("pickup_datetime") * step_x
    dropoff = epoch_micros("dropoff_datetime") * step_y
    null_long = lit(None).cast("long")
    source_row = x, y, pickup + tolerance_micros, dropoff + tolerance_micros, null_long
    target_row = x - step_x, y - step_y, pickup, null_long, dropoff
    pair_key = ["x", "y", "step_x", "step_y", *_MATCH_COLUMNS]
    stacked_rows = stack(lit(2), *source_row, *target_row).alias(
        "x", "y", "position", "reach", "nearest"
    )
    return (
        trips.select("*", inline(offsets).alias("step_x", "step_y"))
        .select(*_MATCH_COLUMNS, step_x, step_y, stacked_rows)
        .groupBy(*pair_key, "position")
        .agg(F.max("reach").alias("reach"), F.min("nearest").alias("nearest"))
        .withColumn(
            "linked",
            F.min("nearest").over(Window.partitionBy(*pair_key).orderBy("position"))
            <= col("reach"),
        )
        .filter("linked")
        .select(*pair_key)
        .distinct()
        .select(
            _cell_key(x, y).alias("source"),
            _cell_key(x + step_x, y + step_y).alias("target"),
        )
    )


def _cell_key(x: Column, y: Column) -> Column:
    return struct(x.alias("x"), y.alias("y"), *_MATCH_COLUMNS)
