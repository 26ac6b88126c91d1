"""Unsupervised anomaly scoring for trips."""

from functools import reduce
from operator import add, and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    nanvl,
    percentile,
    sqrt,
    struct,
    when,
)

from farelane.functions.amounts import log_bucket
from farelane.operators.combine import join_null_safe
from farelane.schemas import ROUTE_KEY, TRIP_KEY
from farelane.session import materialize

MEASURES = ("fare_amount", "trip_distance", "trip_duration_minutes")
BOROUGH_COLUMNS = ("pickup_borough", "dropoff_borough")

# Histogram resolution; medians are accurate to about 3%.
BINS_PER_LOG_UNIT = 16
# Routes with fewer trips fall back to the baseline for their borough pair.
MIN_PEER_GROUP_SIZE = 8
# Trips with a larger absolute residual (natural log scale) are excluded from the covariance estimate.
MAX_INLIER_RESIDUAL = 2.0
# Keeps the covariance matrix invertible when a measure is constant, e.g. on a flat-fare route.
MIN_VARIANCE = 1e-3


def score_trips(staged: DataFrame) -> DataFrame:
    """Return each trip's ``anomaly_score``, in standard deviations, along with its components.

    ``deviation`` is the Mahalanobis distance of the trip's log fare, distance and duration from the
    medians of its ``peer_group``. The measures are correlated, so a long, expensive trip scores lower than
    a short, expensive one. ``route_rarity`` is the negative log of the route's share of its pickup zone's
    trips, and ``main_cause`` is the measure with the largest absolute residual.
    """
    joined_df = join_null_safe(
        staged, materialize(_compute_route_baselines(staged), "route-norms"), ROUTE_KEY
    )
    residuals = [
        log1p(name) - col("medians")[index] for index, name in enumerate(MEASURES)
    ]
    causes = [
        struct(F.abs(residual).alias("gap"), lit(name).alias("name"))
        for name, residual in zip(MEASURES, residuals)
    ]
    return joined_df.withColumn("deviation", _mahalanobis(joined_df, residuals)).select(
        *dict.fromkeys([*TRIP_KEY, *MEASURES]),
        "peer_group",
        "deviation",
        "route_rarity",
        greatest(*causes)["name"].alias("main_cause"),
        sqrt(col("deviation") ** 2 + 2 * col("route_rarity")).alias("anomaly_score"),
    )


def _compute_route_baselines(trips: DataFrame) -> DataFrame:
    """Compute each route's rarity and its peer group's median log measures from a single trip histogram."""
    buckets = [log_bucket(name, BINS_PER_LOG_UNIT).alias(name) for name in MEASURES]
    histogram = materialize(
        trips.groupBy(*ROUTE_KEY, *BOROUGH_COLUMNS, *buckets).agg(
            count("*").alias("trips")
        ),
        "histogram",
    )
    medians = array(
        *(percentile(name, 0.5, col("trips")) / BINS_PER_LOG_UNIT for name in MEASURES)
    )
    route_stats = histogram.groupBy(*ROUTE_KEY, *BOROUGH_COLUMNS).agg(
        F.sum("trips").alias("trips"), medians.alias("own")
    )
    borough_stats = histogram.groupBy(*BOROUGH_COLUMNS).agg(medians.alias("regional"))
    pickup_counts = histogram.groupBy("pu_location_id").agg(
        F.sum("trips").alias("departures")
    )
    has_enough_trips = col("trips") >= MIN_PEER_GROUP_SIZE
    return join_null_safe(
        join_null_safe(route_stats, borough_stats, BOROUGH_COLUMNS),
        pickup_counts,
        ["pu_location_id"],
    ).select(
        *ROUTE_KEY,
        when(has_enough_trips, "route").otherwise("boroughs").alias("peer_group"),
        when(has_enough_trips, col("own")).otherwise(col("regional")).alias("medians"),
        log(col("departures") / col("trips")).alias("route_rarity"),
    )


def _mahalanobis(df: DataFrame, residuals: list[Column]) -> Column:
    """Return the Mahalanobis distance using one covariance matrix per peer group type.

    Collects two 3 x 3 matrices to the driver.
    """
    is_inlier = reduce(
        and_, (F.abs(residual) <= MAX_INLIER_RESIDUAL for residual in residuals)
    )
    moments = array(
        *(avg(when(is_inlier, x * y)) for x in residuals for y in residuals)
    )
    distance = lit(None).cast("double")
    for peer_group, values in df.groupBy("peer_group").agg(moments).collect():
        covariance = np.reshape(
            [value or 0.0 for value in values], (len(residuals), len(residuals))
        )
        whitening = np.linalg.inv(
            np.linalg.cholesky(covariance + MIN_VARIANCE * np.eye(len(residuals)))
        )
        whitened = (
            reduce(
                add,
                (float(weight) * residual for weight, residual in zip(row, residuals)),
            )
            for row in whitening
        )
        norm = nanvl(
            sqrt(reduce(add, (component**2 for component in whitened))),
            lit(float("inf")),
        )
        distance = when(col("peer_group") == peer_group, norm).otherwise(distance)
    return distance
