"""Estimate final daily trip counts, accounting for late-arriving records.

Uses the Bornhuetter-Ferguson loss reserving method: the known count plus a baseline count multiplied by the fraction
typically still missing at that age. Unlike scaling up the known count, this also works when no records have arrived yet.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lit

from farelane.functions.times import to_date
from farelane.periods import ONE_DAY, Period, RunWindow
from farelane.plans.corrections import count_first_arrivals
from farelane.schemas import DATE, INTEGER, DOUBLE, schema
from farelane.session import materialized_briefly, create_small_dataframe

FORECAST_SCHEMA = schema(
    trip_date=DATE,
    known_trips=INTEGER,
    actual_trips=INTEGER,
    completeness=DOUBLE,
    expected_trips=DOUBLE,
)


def estimate_final_trip_counts(
    raw: DataFrame, period: Period, as_of: date
) -> DataFrame:
    """Return known and expected final trip counts for each day of the period, using the end of ``as_of`` as the cutoff.

    ``completeness`` is the fraction of trips typically received by the day's age. It is estimated from all days starting
    one day before the first extraction, even if they precede the period; arrival lag was not observed for earlier pickups.
    Extractions after ``as_of`` affect only ``actual_trips``, which is included for backtesting.
    """
    days = [day for day in period.days if day <= as_of]
    first_extraction = raw.agg(to_date(F.min("extracted_at"))).first()[0]
    observation_start = min(first_extraction or as_of, as_of) - ONE_DAY
    history = RunWindow.of(min([observation_start, *days]), as_of + ONE_DAY)
    known_counts, actual_counts, counts_by_lag = _totals(
        count_first_arrivals(raw, history), len(history.days), observation_start, as_of
    )

    # Adjust for right censoring: each additional day of lag is observable for one fewer trip date.
    num_observed_days = (as_of - observation_start).days + 1
    cumulative_arrivals = np.cumsum(
        counts_by_lag / np.maximum(num_observed_days - np.arange(len(counts_by_lag)), 1)
    )
    completeness = cumulative_arrivals / (cumulative_arrivals[-1] or 1)

    def estimate_baseline_trips(age: int) -> float:
        for reference_days in (
            slice(age % 7, num_observed_days, 7),
            slice(num_observed_days),
        ):
            if (exposure := completeness[reference_days].sum()) >= 0.5:
                return known_counts[reference_days].sum() / exposure
        return 0.0

    def build_forecast_row(day: date) -> tuple:
        age = (as_of - day).days
        expected = known_counts[age] + (
            1 - completeness[age]
        ) * estimate_baseline_trips(age)
        return (
            day,
            int(known_counts[age]),
            int(actual_counts[age]),
            float(completeness[age]),
            float(expected),
        )

    return create_small_dataframe(
        raw.sparkSession, map(build_forecast_row, days), FORECAST_SCHEMA
    )


def _totals(
    arrivals: DataFrame, num_days: int, observation_start: date, as_of: date
) -> np.ndarray:
    """Return a 3 x ``num_days`` array: known trips by age, actual trips by age, and known trips by lag.

    Counts by lag include only trip dates on or after ``observation_start``.
    """
    age = datediff(lit(as_of), "trip_date")
    lag = greatest("lag_days", lit(0))
    trip_count = col("trip_count")
    totals = np.zeros((3, num_days), np.int64)
    with materialized_briefly(arrivals, "arrivals") as (arrivals, _):
        for days, *sums in (
            arrivals.groupBy(age)
            .agg(F.sum(trip_count * (lag <= age).cast("int")), F.sum(trip_count))
            .collect()
        ):
            totals[:2, days] = sums
        observed_df = arrivals.filter(
            (col("trip_date") >= observation_start) & (lag <= age)
        )
        for days, count in observed_df.groupBy(lag).agg(F.sum(trip_count)).collect():
            totals[2, days] = count
    return totals
