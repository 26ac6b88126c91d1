"""The three daily reports built from staged trips. Trips are grouped by pickup date."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull

from farelane.functions import ColumnOrName
from farelane.functions.amounts import (
    exact_sum,
    rounded_mean_from_parts,
    sum_parts,
    total_from_parts,
)
from farelane.functions.nulls import fill_null
from farelane.functions.times import to_date, month_start
from farelane.operators.ranking import top_n_rows
from farelane.periods import Period
from farelane.plans.staging import Lookups, stage_trips
from farelane.schemas import TRIP_KEY
from farelane.storage.table import TableSpec
from farelane.storage.warehouse import BOROUGH_REPORT, RATE_CODE_REPORT, TRIPS_REPORT

# Defaults for null labels. They are intentionally grouped with the lookup entries of the same name.
UNKNOWN_BOROUGH = "Unknown"
UNKNOWN_RATE = "unknown"

# The staged columns each report reads in addition to the trip key, and their union across all reports.
_COMMON_INPUTS = ("taxi_type", "trip_distance", "trip_duration_minutes", "total_amount")
INPUTS_BY_REPORT = {
    TRIPS_REPORT: (
        *_COMMON_INPUTS,
        "payment_type_name",
        "passenger_count",
        "tip_amount",
        "tolls_amount",
    ),
    BOROUGH_REPORT: (*_COMMON_INPUTS, "pickup_borough", "dropoff_borough"),
    RATE_CODE_REPORT: (*_COMMON_INPUTS, "rate_code_name", "tip_amount"),
}
REPORT_INPUTS = tuple(
    dict.fromkeys(name for inputs in INPUTS_BY_REPORT.values() for name in inputs)
)

# The staged source column for each sum and average in the reports.
_SUM_SOURCE_COLUMNS = {
    "total_fare": "fare_amount",
    "total_tip": "tip_amount",
    "total_tolls": "tolls_amount",
    "total_revenue": "total_amount",
}
_AVG_SOURCE_COLUMNS = {
    "avg_fare": "fare_amount",
    "avg_tip": "tip_amount",
    "avg_distance": "trip_distance",
    "avg_duration_minutes": "trip_duration_minutes",
    "avg_passengers": "passenger_count",
}


def trip_date() -> Column:
    return to_date("pickup_datetime").alias("trip_date")


def pickup_month() -> Column:
    return month_start("pickup_datetime").alias("pickup_month")


def borough_or_unknown(prefix: str) -> Column:
    """Return the ``pickup`` or ``dropoff`` borough, replacing null with ``UNKNOWN_BOROUGH``."""
    return fill_null(f"{prefix}_borough", UNKNOWN_BOROUGH)


@dataclass(frozen=True)
class ReportBuilder:
    """Builds a report in two steps: mergeable partial aggregates (sums and counts) per group, then final columns."""

    spec: TableSpec
    groups: Callable[[], list[ColumnOrName]]

    def __call__(self, staged: DataFrame) -> DataFrame:
        return self.finish(self.totals(staged))

    def totals(self, staged: DataFrame) -> DataFrame:
        aggregates = {"trip_count": count("*")}
        for name in self.spec.schema.names:
            if source := (_SUM_SOURCE_COLUMNS | _AVG_SOURCE_COLUMNS).get(name):
                aggregates |= zip(
                    _partial_aggregate_columns(source),
                    [*sum_parts(source), count(source)],
                )
            elif name == "total_passengers":
                aggregates[name] = F.sum("passenger_count")
        return staged.groupBy(trip_date(), *self.groups()).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )

    def add_up(self, totals: DataFrame) -> DataFrame:
        num_keys = totals.columns.index("trip_count")
        return totals.groupBy(*totals.columns[:num_keys]).agg(
            *(F.sum(name).alias(name) for name in totals.columns[num_keys:])
        )

    def finish(self, totals: DataFrame) -> DataFrame:
        def finalize_column(name: str) -> Column:
            if name in _SUM_SOURCE_COLUMNS:
                return total_from_parts(
                    *map(col, _partial_aggregate_columns(_SUM_SOURCE_COLUMNS[name])[:2])
                )
            return (
                rounded_mean_from_parts(
                    *map(col, _partial_aggregate_columns(_AVG_SOURCE_COLUMNS[name]))
                )
                if name in _AVG_SOURCE_COLUMNS
                else col(name)
            )

        return totals.select(
            *(finalize_column(name).alias(name) for name in self.spec.schema.names)
        )


# A null payment method is its own group. Boroughs are grouped as ordered (pickup, dropoff) pairs.
by_payment = ReportBuilder(TRIPS_REPORT, lambda: ["taxi_type", "payment_type_name"])
by_borough = ReportBuilder(
    BOROUGH_REPORT,
    lambda: [borough_or_unknown("pickup"), borough_or_unknown("dropoff"), "taxi_type"],
)
by_rate_code = ReportBuilder(
    RATE_CODE_REPORT, lambda: ["taxi_type", fill_null("rate_code_name", UNKNOWN_RATE)]
)

REPORT_BUILDERS = {
    builder.spec: builder for builder in (by_payment, by_borough, by_rate_code)
}


def build_report_from_raw(
    spec: TableSpec, raw: DataFrame, lookups: Lookups, period: Period
) -> DataFrame:
    """Build a report without writing the staging table. Only the required columns are shuffled."""
    return REPORT_BUILDERS[spec](
        stage_trips(raw, lookups, period, [*TRIP_KEY, *INPUTS_BY_REPORT[spec]])
    )


def compute_daily_totals(staged: DataFrame, *keys: str) -> DataFrame:
    """Aggregate trip count and revenue by day and any extra ``keys``. Every report reconciles to these totals."""
    grouped = staged.groupBy(trip_date(), *keys)
    return grouped.agg(
        count("*").alias("trip_count"), exact_sum("total_amount").alias("total_revenue")
    )


def get_top_payment_types(trips_report: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top payment methods by trip count. Ties are broken by name, with nulls last."""
    totals = trips_report.groupBy("payment_type_name").agg(
        F.sum("trip_count").alias("trip_count")
    )
    return top_n_rows(
        totals,
        [-col("trip_count"), isnull("payment_type_name"), "payment_type_name"],
        limit,
    )


def _partial_aggregate_columns(source: str) -> list[str]:
    return [f"{source}_{suffix}" for suffix in ("cents", "remainder", "count")]
