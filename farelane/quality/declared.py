"""The 47 checks declared on the stored tables. Raw trips and players are ingested without checks."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from farelane import schemas
from farelane.quality.checks import (
    Check,
    RowCheck,
    accepted_values,
    in_order,
    row_count_greater_than,
    non_negative,
    not_null,
    positive,
    unique,
)
from farelane.settings import TAXI_TYPES
from farelane.storage import warehouse
from farelane.storage.table import TableSpec

# Plausible-fare check settings: the size up to which a group is too small to evaluate, the maximum
# average fare, and the payment types that are exempt because unusual fares are expected for them.
SMALL_GROUP_THRESHOLD = 10
MAX_PLAUSIBLE_FARE = 500
EXEMPT_PAYMENT_TYPES = ("dispute", "unknown", "voided_trip")


def has_implausible_fare() -> Column:
    """Return whether a trips report row fails the plausible-fare check. A null payment type name is exempt."""
    is_applicable = (col("trip_count") > SMALL_GROUP_THRESHOLD) & ~col(
        "payment_type_name"
    ).isin(*EXEMPT_PAYMENT_TYPES)
    return is_applicable & ~col("avg_fare").between(0, MAX_PLAUSIBLE_FARE)


_COMMON_REPORT_CHECKS = (
    not_null("trip_date"),
    positive("trip_count"),
    non_negative("total_revenue"),
)

DECLARED_CHECKS: dict[TableSpec, tuple[Check, ...]] = {
    warehouse.PAYMENT_LOOKUP: (
        *map(not_null, schemas.PAYMENT_LOOKUP.names),
        unique("payment_type_id"),
    ),
    warehouse.RATE_CODE_LOOKUP: (
        *map(not_null, schemas.RATE_CODE_LOOKUP.names),
        unique("rate_code_id"),
    ),
    warehouse.ZONE_LOOKUP: (
        *map(not_null, schemas.ZONE_LOOKUP.names),
        unique("location_id"),
        positive("location_id"),
    ),
    warehouse.STAGED_TRIPS: (
        *map(not_null, [*schemas.TRIP_KEY, "taxi_type", "total_amount"]),
        *map(
            non_negative,
            [
                "passenger_count",
                "trip_distance",
                "tip_amount",
                "tolls_amount",
                "trip_duration_minutes",
            ],
        ),
        accepted_values("taxi_type", TAXI_TYPES),
        in_order("dropoff_after_pickup", "pickup_datetime", "dropoff_datetime"),
        row_count_greater_than("row_count_greater_than_zero", 0),
    ),
    warehouse.TRIPS_REPORT: (
        *_COMMON_REPORT_CHECKS,
        not_null("taxi_type"),
        *map(
            non_negative, ["total_passengers", "total_fare", "total_tip", "total_tolls"]
        ),
        RowCheck("avg_fare_reasonable", None, has_implausible_fare),
    ),
    warehouse.BOROUGH_REPORT: _COMMON_REPORT_CHECKS,
    warehouse.RATE_CODE_REPORT: _COMMON_REPORT_CHECKS,
    warehouse.PLAYER_STATS: (
        *map(not_null, schemas.PLAYER_STATS.names),
        unique("name"),
        positive("player_count"),
        # Despite its name, this check requires at least two rows.
        row_count_greater_than("row count is greater than zero", 1),
    ),
}
