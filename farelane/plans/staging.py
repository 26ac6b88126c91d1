"""Transform raw trip records into staged trips: filter, deduplicate to the latest record, and join lookup labels."""

from collections.abc import Collection
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from farelane.functions.nulls import is_non_negative, replace_nans_with_null
from farelane.functions.times import to_date, duration_minutes, timestamp_lit
from farelane.operators.ranking import deduplicate_by_key, latest_first_order
from farelane.periods import TimestampLike, Period, as_utc
from farelane.schemas import STAGED_TRIP, TRIP_DETAILS, TRIP_KEY


class Lookups(NamedTuple):
    """The three lookup tables. Their ids must be unique, which their checks enforce."""

    payments: DataFrame
    rate_codes: DataFrame
    zones: DataFrame


class LookupJoin(NamedTuple):
    """A lookup join: the join key on each side, the lookup name, and a staged column -> lookup column mapping."""

    code: str
    lookup: str
    lookup_id: str
    labels: dict[str, str]


def _zone_label_mapping(prefix: str) -> dict[str, str]:
    return {f"{prefix}_{name}": name for name in ("borough", "zone", "service_zone")}


LOOKUP_JOINS = (
    LookupJoin(
        "payment_type",
        "payments",
        "payment_type_id",
        {"payment_type_name": "payment_type_name"},
    ),
    LookupJoin(
        "rate_code_id",
        "rate_codes",
        "rate_code_id",
        {"rate_code_name": "rate_code_name"},
    ),
    LookupJoin("pu_location_id", "zones", "location_id", _zone_label_mapping("pickup")),
    LookupJoin(
        "do_location_id", "zones", "location_id", _zone_label_mapping("dropoff")
    ),
)
ZONE_LABELS = (*_zone_label_mapping("pickup"), *_zone_label_mapping("dropoff"))


def validity_rules() -> dict[str, Column]:
    """Return the conditions a raw row must satisfy, keyed by rejection reason. No condition evaluates to null."""
    has_timestamps = (
        col("pickup_datetime").isNotNull() & col("dropoff_datetime").isNotNull()
    )
    return {
        "bad_fare": is_non_negative("fare_amount"),
        "bad_distance": is_non_negative("trip_distance"),
        "bad_total": is_non_negative("total_amount"),
        "bad_dropoff": has_timestamps
        & (col("dropoff_datetime") >= col("pickup_datetime")),
        "negative_tip": col("tip_amount").isNull() | (col("tip_amount") >= 0),
    }


def is_valid() -> Column:
    return reduce(and_, validity_rules().values())


def extracted_before(cutoff: TimestampLike) -> Column:
    """Return a predicate matching raw rows extracted before ``cutoff``."""
    return col("extracted_at") < timestamp_lit(as_utc(cutoff))


def filter_valid_trips(raw: DataFrame, period: Period) -> DataFrame:
    """Return the valid raw rows with a pickup time in the period, including duplicates."""
    return replace_nans_with_null(
        raw.filter(period.contains("pickup_datetime") & is_valid())
    )


def latest_records(raw: DataFrame) -> DataFrame:
    """Return each trip's most recently extracted row. Ties go to the smallest detail values, for determinism."""
    return deduplicate_by_key(
        raw, TRIP_KEY, latest_first_order("extracted_at", TRIP_DETAILS)
    )


def get_latest_valid_trips(
    raw: DataFrame, period: Period, detail_columns: Collection[str] = ()
) -> DataFrame:
    """Return the trip key and the requested detail columns of each trip's latest valid row.

    Filtering runs first, so an invalid correction never supersedes a valid record. Detail columns after the last
    requested one cannot affect the result as tiebreakers, so they are neither read nor shuffled.
    """
    valid = filter_valid_trips(raw, period)
    requested = [name for name in TRIP_DETAILS if name in detail_columns]
    if not requested:
        return valid.select(*TRIP_KEY).distinct()
    tiebreakers = TRIP_DETAILS[: TRIP_DETAILS.index(requested[-1]) + 1]
    return deduplicate_by_key(
        valid, TRIP_KEY, latest_first_order("extracted_at", tiebreakers)
    ).select(*TRIP_KEY, *requested)


def add_labels(
    trips: DataFrame, lookups: Lookups, labels: Collection[str]
) -> DataFrame:
    """Add the requested lookup columns, which are null where the join key is null or unmatched.

    There are no broadcast hints: Spark broadcasts a lookup if it is small enough, and otherwise
    shuffles and splits skewed partitions.
    """
    for join in _get_required_joins(labels):
        trips = _join_lookup(trips, getattr(lookups, join.lookup), join, labels)
    return trips


def add_zone_labels(
    trips: DataFrame, zones: DataFrame, labels: Collection[str] = ZONE_LABELS
) -> DataFrame:
    """Like :func:`add_labels`, for labels that all come from the zone lookup."""
    for join in _get_required_joins(labels):
        trips = _join_lookup(trips, zones, join, labels)
    return trips


def stage_trips(
    raw: DataFrame,
    lookups: Lookups,
    period: Period,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Return the staged trips for the period, with all 23 columns or only the requested ones.

    The plan has one shuffle, on the trip key. Labels are joined after it to keep shuffled rows narrow.
    """
    columns = list(dict.fromkeys(columns or STAGED_TRIP.names))
    trips = get_latest_valid_trips(
        raw, period, {*columns, *(join.code for join in _get_required_joins(columns))}
    )
    return _enrich(trips, lookups, columns)


def stage_trips_by_day(raw: DataFrame, lookups: Lookups, period: Period) -> DataFrame:
    """Like :func:`stage_trips`, but rebalanced by pickup date for writing. Skewed days are split across tasks.

    Labels are joined after this second shuffle, since they would double its size.
    """
    return enrich_trips_by_day(
        get_latest_valid_trips(raw, period, TRIP_DETAILS), lookups
    )


def enrich_trips_by_day(trips: DataFrame, lookups: Lookups) -> DataFrame:
    """Like :func:`stage_trips_by_day`, for trips that are already filtered and deduplicated."""
    rebalanced = trips.withColumn("_day", to_date("pickup_datetime")).hint(
        "rebalance", "_day"
    )
    return _enrich(rebalanced, lookups, STAGED_TRIP.names)


def filter_known_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the trips whose pickup and dropoff zones are both in the lookup."""
    for join_key in ("pu_location_id", "do_location_id"):
        trips = trips.join(
            zones.select(col("location_id").alias(join_key)), join_key, "left_semi"
        )
    return trips


def _enrich(trips: DataFrame, lookups: Lookups, columns: Collection[str]) -> DataFrame:
    with_duration = trips.withColumn(
        "trip_duration_minutes", duration_minutes("pickup_datetime", "dropoff_datetime")
    )
    return add_labels(with_duration, lookups, columns).select(*columns)


def _get_required_joins(labels: Collection[str]) -> list[LookupJoin]:
    return [
        join for join in LOOKUP_JOINS if any(name in labels for name in join.labels)
    ]


def _join_lookup(
    trips: DataFrame, lookup: DataFrame, join: LookupJoin, labels: Collection[str]
) -> DataFrame:
    label_columns = [
        col(source).alias(name)
        for name, source in join.labels.items()
        if name in labels
    ]
    return trips.join(
        lookup.select(col(join.lookup_id).alias(join.code), *label_columns),
        join.code,
        "left",
    )
