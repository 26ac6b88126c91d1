"""Forecast each zone's daily pickups as its share of a citywide forecast."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    inline,
    lit,
    try_divide,
    when,
)

from farelane.periods import RunWindow
from farelane.plans.reports import trip_date
from farelane.session import materialize

# A day is an outlier if it is more than this many median absolute deviations from its weekday baseline.
OUTLIER_DEVIATION_THRESHOLD = 5
# Shrinkage strength: a zone's own weekly seasonality gets 50% weight at this many expected trips for a weekday.
WEEKDAY_PRIOR_WEIGHT = 100


def forecast_pickups(
    staged: DataFrame, zones: DataFrame, training: RunWindow, horizon: RunWindow
) -> DataFrame:
    """Return ``predicted_trips`` and ``actual_trips`` to date for each zone in ``zones`` and day in ``horizon``.

    The forecast uses only trips in ``training`` and excludes outlier days such as outages and festivals.
    """
    zone_ids = zones.select("location_id")
    counts = staged.groupBy(
        col("pu_location_id").alias("location_id"), trip_date()
    ).agg(count("*").alias("trips"))
    daily_counts = materialize(counts.join(zone_ids, "location_id"), "zone-days")
    # Only one total per calendar day is collected to the driver.
    city_totals = dict(
        daily_counts.filter(col("trip_date").isin(training.days))
        .groupBy("trip_date")
        .agg(F.sum("trips"))
        .collect()
    )
    inlier_days, city_forecast = _forecast_city(
        city_totals, training.days, horizon.days
    )

    weekday = F.weekday("trip_date")
    weekday_totals = [
        F.sum(when(weekday == day_of_week, col("trips")).otherwise(0))
        for day_of_week in range(7)
    ]
    history_by_zone = daily_counts.filter(col("trip_date").isin(inlier_days)).groupBy(
        "location_id"
    )
    zone_stats = history_by_zone.agg(
        F.sum("trips").alias("zone_trips"), array(*weekday_totals).alias("by_weekday")
    )
    city_by_weekday = [
        sum(
            city_totals.get(day, 0)
            for day in inlier_days
            if day.weekday() == day_of_week
        )
        for day_of_week in range(7)
    ]

    forecast_days = inline(arrays_zip(lit(horizon.days), lit(city_forecast))).alias(
        "trip_date", "city_trips"
    )
    predicted = col("city_trips") * _estimate_zone_share(city_by_weekday, weekday)
    return (
        zone_ids.join(zone_stats, "location_id", "left")
        .select("*", forecast_days)
        .join(daily_counts, ["location_id", "trip_date"], "left")
        .select(
            "location_id",
            "trip_date",
            col("trips").alias("actual_trips"),
            predicted.alias("predicted_trips"),
        )
        .fillna(0)
    )


def _estimate_zone_share(city_by_weekday: Sequence[int], weekday: Column) -> Column:
    """Estimate a zone's share of trips for a weekday, shrinking towards its overall share when data is sparse."""
    overall_share = try_divide("zone_trips", lit(sum(city_by_weekday)))
    expected_trips = (
        overall_share * lit([float(trips) for trips in city_by_weekday])[weekday]
    )
    return (
        overall_share
        * (col("by_weekday")[weekday] + WEEKDAY_PRIOR_WEIGHT)
        / (expected_trips + WEEKDAY_PRIOR_WEIGHT)
    )


def _forecast_city(
    totals: Mapping[date, int], training_days: list[date], forecast_days: list[date]
) -> tuple[list[date], list[float]]:
    """Return the inlier training days and the citywide daily forecast: a weekday level times an exponential trend."""
    trip_counts = np.array([totals.get(day, 0) for day in training_days], dtype=float)
    weekdays = np.array([day.weekday() for day in training_days])
    day_offsets = np.array([(day - training_days[-1]).days for day in training_days])

    def aggregate_by_weekday(
        values: np.ndarray, mask: np.ndarray, agg_func: Callable
    ) -> np.ndarray:
        groups = (values[mask & (weekdays == day_of_week)] for day_of_week in range(7))
        return np.array(
            [agg_func(group if group.size else values[mask]) for group in groups]
        )

    ratios = (trip_counts + 1) / (
        aggregate_by_weekday(trip_counts, np.full(len(training_days), True), np.median)[
            weekdays
        ]
        + 1
    )
    deviations = np.abs(ratios - np.median(ratios))
    inlier_mask = deviations <= OUTLIER_DEVIATION_THRESHOLD * np.median(deviations)
    trend = (
        np.polynomial.Polynomial.fit(
            day_offsets[inlier_mask], np.log(ratios[inlier_mask]), 1
        )
        if inlier_mask.sum() > 1
        else np.zeros_like
    )
    levels = aggregate_by_weekday(
        trip_counts / np.exp(trend(day_offsets)), inlier_mask, np.mean
    )
    forecast = [
        float(levels[day.weekday()] * np.exp(trend((day - training_days[-1]).days)))
        for day in forecast_days
    ]
    return [
        day for day, is_inlier in zip(training_days, inlier_mask) if is_inlier
    ], forecast
