from datetime import date
from random import Random

import pytest

from farelane import schemas
from farelane.plans.reports import (
    get_top_payment_types,
    by_borough,
    by_payment,
    by_rate_code,
)
from farelane.plans.staging import stage_trips, stage_trips_by_day
from farelane.quality.quarantine import get_rejected_rows
from tests.builders import (
    JANUARY,
    NAN,
    at,
    make_conflicting_trips,
    raw_frame,
    staged_frame,
    make_trip,
)
from tests.compare import assert_same_rows, values

# Overrides for a valid trip, paired with the expected rejection reason (None if the row is staged).
FILTER_CASES = [
    ({"pickup": "2022-01-01"}, None),
    ({"pickup": "2022-02-01"}, "outside_window"),
    ({"pickup": "2021-12-31 23:59:59.999999"}, "outside_window"),
    ({"pickup": None}, "no_pickup"),
    (
        {
            "fare_amount": 0.0,
            "trip_distance": 0.0,
            "total_amount": 0.0,
            "tip_amount": 0.0,
            "seconds": 0,
        },
        None,
    ),
    *(({"fare_amount": value}, "bad_fare") for value in (-0.01, None, NAN)),
    *(({"trip_distance": value}, "bad_distance") for value in (-0.01, None, NAN)),
    *(({"total_amount": value}, "bad_total") for value in (-0.01, None, NAN)),
    *(({"seconds": value}, "bad_dropoff") for value in (-0.001, None)),
    *(({"tip_amount": value}, None) for value in (None, NAN)),
    ({"tip_amount": -0.01}, "negative_tip"),
    ({"tip_amount": -1.0, "fare_amount": -1.0}, "bad_fare"),
    (
        {
            "tolls_amount": -1.0,
            "passenger_count": -1,
            "do_location_id": None,
            "taxi_type": "shuttle",
        },
        None,
    ),
]


def test_every_raw_row_is_staged_or_rejected_with_reason(spark, lookups):
    raw_df = raw_frame(
        spark,
        [
            make_trip(pu_location_id=index, **overrides)
            for index, (overrides, _) in enumerate(FILTER_CASES)
        ],
    )
    staged_rows = [
        (index, None)
        for index in values(stage_trips(raw_df, lookups, JANUARY), "pu_location_id")
    ]
    rejected_rows = values(
        get_rejected_rows(raw_df, JANUARY), "pu_location_id", "reason"
    )
    assert [reason for _, reason in sorted(staged_rows + rejected_rows)] == [
        reason for _, reason in FILTER_CASES
    ]


@pytest.mark.parametrize(
    ("winner", "loser"),
    [
        pytest.param(
            {"tip_amount": 9.0, "extracted_at": "2022-02-02"},
            {},
            id="the later extraction",
        ),
        pytest.param(
            {},
            {"tip_amount": -1.0, "extracted_at": "2022-02-02"},
            id="valid over newer",
        ),
        pytest.param(
            {"taxi_type": "green", "tip_amount": 9.0},
            {},
            id="earlier columns decide a tie",
        ),
        pytest.param(
            {"taxi_type": "Yellow"}, {"taxi_type": "green"}, id="text by code point"
        ),
        pytest.param({"tip_amount": 9.0}, {"tip_amount": None}, id="nulls last"),
        pytest.param(
            {"tip_amount": None},
            {"tip_amount": NAN, "tolls_amount": 5.0},
            id="NaN is null",
        ),
    ],
)
def test_deduplication_precedence(spark, winner, loser):
    records = [
        make_trip(pu_location_id=None, vendor_id=1, **loser),
        make_trip(pu_location_id=None, vendor_id=2, **winner),
    ]
    assert values(staged_frame(spark, records), "vendor_id") == [2]


def test_trips_with_different_dropoff_times_are_not_deduplicated(spark):
    assert values(
        staged_frame(spark, [make_trip(seconds=60), make_trip(seconds=100)]),
        "trip_duration_minutes",
    ) == [1.0, 1.67]


def test_labels_are_null_for_null_and_unmatched_codes(spark):
    staged_df = staged_frame(
        spark,
        [
            make_trip(
                payment_type=None, rate_code_id=7, pu_location_id=5, do_location_id=999
            )
        ],
    )
    columns = (
        "payment_type_name",
        "rate_code_id",
        "rate_code_name",
        "pickup_borough",
        "pickup_zone",
        "dropoff_zone",
    )
    assert values(staged_df, *columns) == [(None, 7, None, "N/A", "Beyond", None)]
    assert staged_df.schema.simpleString() == schemas.STAGED_TRIP.simpleString()


def test_staging_is_independent_of_row_order_and_projection(spark, lookups):
    records = make_conflicting_trips(Random(1), 400)
    expected_df = stage_trips(raw_frame(spark, records), lookups, JANUARY)
    shuffled_df = raw_frame(spark, records[::-1]).repartition(5)
    assert_same_rows(stage_trips_by_day(shuffled_df, lookups, JANUARY), expected_df)
    for columns in (
        schemas.TRIP_KEY,
        ["tip_amount"],
        ["pickup_datetime", "payment_type_name"],
    ):
        assert_same_rows(
            stage_trips(shuffled_df, lookups, JANUARY, columns),
            expected_df.select(*columns),
        )


def test_averages_round_half_up_and_all_null_columns_aggregate_to_null(spark):
    staged_df = staged_frame(
        spark, [make_trip(fare_amount=fare, tip_amount=None) for fare in (1.00, 1.01)]
    )
    assert values(
        by_payment(staged_df), "total_fare", "avg_fare", "total_tip", "avg_tip"
    ) == [(2.01, 1.01, None, None)]


def test_trip_spanning_midnight_is_reported_on_pickup_date(spark):
    staged_df = staged_frame(spark, [make_trip(at("2022-01-11", seconds=-1), 3600)])
    assert values(by_rate_code(staged_df), "trip_date") == [date(2022, 1, 10)]


def test_nulls_are_grouped_as_unknown_for_boroughs_and_rate_codes_but_not_payment_types(
    spark,
):
    staged_df = staged_frame(
        spark,
        [
            make_trip(pu_location_id=4, rate_code_id=99, payment_type=5),
            make_trip(pu_location_id=999, rate_code_id=None, payment_type=None),
            make_trip(pu_location_id=5),
        ],
    )
    assert values(by_borough(staged_df), "pickup_borough", "trip_count") == [
        ("N/A", 1),
        ("Unknown", 2),
    ]
    assert values(by_rate_code(staged_df), "rate_code_name", "trip_count") == [
        ("meter", 1),
        ("unknown", 2),
    ]
    assert values(by_payment(staged_df), "payment_type_name") == [
        "card",
        "unknown",
        None,
    ]


def test_top_payment_types_break_ties_by_name_with_nulls_last(spark):
    trips = [
        make_trip(seconds=index, payment_type=code)
        for index, code in enumerate([None, None, 5, 5, 2, 1])
    ]
    ranking_df = get_top_payment_types(by_payment(staged_frame(spark, trips)), 3)
    assert values(ranking_df) == [(1, "unknown", 2), (2, None, 2), (3, "card", 1)]
