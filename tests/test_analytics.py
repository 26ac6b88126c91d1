"""Edge-case tests for analytics and audits that the sample tables may not cover."""

from datetime import date

from farelane.analytics import fleet, revenue, routes
from farelane.periods import RunWindow
from farelane.plans.reports import REPORT_BUILDERS, by_borough
from farelane.quality import audits, diff, drift, reconcile, source_audits
from farelane.schemas import RAW_TRIP, TEXT, schema
from farelane.session import create_small_dataframe
from tests.builders import JANUARY, NAN, raw_frame, staged_frame, make_trip
from tests.compare import values


def test_fare_exactly_at_threshold_is_not_an_outlier(spark):
    fares = [10.1] * 8 + [7.1, 13.1, 7.09, 13.11]
    large_group = [
        make_trip(seconds=index, fare_amount=fare, rate_code_id=None)
        for index, fare in enumerate(fares)
    ]
    small_group = [
        make_trip(seconds=index, fare_amount=fare)
        for index, fare in enumerate([5.0] * 6 + [500.0])
    ]
    outliers = routes.find_fare_outliers(staged_frame(spark, large_group + small_group))
    assert values(outliers, "fare_amount", "group_trips", "side") == [
        (7.09, 12, "low"),
        (13.11, 12, "high"),
    ]


def test_trend_fills_missing_days_and_resets_cumulative_revenue_monthly(spark):
    window = RunWindow.of("2022-01-25", "2022-02-03")
    staged = staged_frame(
        spark,
        [
            make_trip("2022-01-25"),
            make_trip("2022-01-25 09:00"),
            make_trip("2022-02-01"),
            make_trip("2022-02-02"),
        ],
    )
    trend = [
        row[2:]
        for row in values(revenue.compute_borough_trend(by_borough(staged), window))
    ]
    assert trend == [
        (2, 24.0, None, None, 24.0),
        *[(0, 0.0, None, None, 24.0)] * 5,
        (0, 0.0, 2 / 7, None, 24.0),
        (1, 12.0, 1 / 7, 0.5, 12.0),
        (1, 12.0, 2 / 7, None, 24.0),
    ]


def test_net_flows_use_dropoff_date_even_after_window_end(spark, lookups):
    staged = staged_frame(
        spark,
        [
            make_trip("2022-01-31 23:55", do_location_id=1),
            make_trip(do_location_id=999),
        ],
        JANUARY,
    )
    assert values(fleet.compute_net_flows(staged, lookups.zones)) == [
        (1, date(2022, 1, 31), "North", 1, 0, -1, -1),
        (1, date(2022, 2, 1), "North", 0, 1, 1, 0),
    ]


def test_half_and_double_baseline_volume_are_not_anomalies(spark):
    monday_counts = {3: 1, 10: 2, 17: 4, 24: 8, 31: 9}
    trips = [
        make_trip(date(2022, 1, day), seconds)
        for day, count in monday_counts.items()
        for seconds in range(count)
    ]
    days = values(
        drift.detect_volume_anomalies(staged_frame(spark, trips), JANUARY),
        "trip_count",
        "verdict",
    )
    assert days == [(0, "missing")] * 57 + [
        (1, "low"),
        (2, "normal"),
        (4, "normal"),
        (8, "normal"),
        (9, "high"),
    ]


def test_profile_treats_nan_as_null_and_distinguishes_large_integers(spark):
    rows = [
        make_trip(tip_amount=tip, vendor_id=2**62 + index)
        for index, tip in enumerate([NAN, None, 0.0, -0.0, -3.0])
    ]
    profile = {
        row[1]: row[2:]
        for row in values(
            audits.profile_numeric_columns(raw_frame(spark, rows), ["taxi_type"])
        )
    }
    assert profile["tip_amount"] == (5, 2, 2, 1, 2, -3.0, 0.0, -1.0)
    assert profile["vendor_id"][4] == 5


def test_detects_totals_that_do_not_match_line_items(spark):
    totals = [0.3, 0.29, 10.3, 10.31]
    line_items = {"fare_amount": 0.1, "tolls_amount": 0.2, "tip_amount": None}
    staged = staged_frame(
        spark,
        [
            make_trip(seconds=index, total_amount=total, **line_items)
            for index, total in enumerate(totals)
        ],
    )
    assert values(audits.find_total_amount_mismatches(staged)) == [
        (date(2022, 1, 10), 11, 4, 1, 1, 10.0)
    ]


def test_file_overlap_counts_trip_as_new_only_in_earliest_file(spark):
    january = "yellow_tripdata_2022-01.parquet"
    february = "green_tripdata_2022-02.parquet"
    trip_files = [
        (make_trip(None), january),
        (make_trip(None), january),
        (make_trip(None), february),
        (make_trip(), february),
    ]
    df = create_small_dataframe(
        spark,
        [(*record.values(), name) for record, name in trip_files],
        schema(RAW_TRIP, file_name=TEXT),
    )
    assert values(source_audits.compute_file_overlap(df)) == [
        (february, 2, 0, 1, 1),
        (january, 2, 1, 0, 1),
    ]


def test_reconciliation_detects_trip_missing_from_staging(spark):
    raw = raw_frame(
        spark,
        [
            make_trip(),
            make_trip(),
            make_trip(seconds=1),
            make_trip(seconds=-1),
            make_trip(None),
        ],
    )
    staged = staged_frame(spark, [make_trip()])
    reports = {spec: build(staged) for spec, build in REPORT_BUILDERS.items()}
    assert values(reconcile.reconcile_row_counts(raw, staged, reports, JANUARY)) == [
        (date(2022, 1, 10), 4, 0, 1, 1, 1, 1, 1, 1),
        (None, 1, 1, 0, 0, 0, 0, 0, 0),
    ]


def test_diff_lists_changed_columns_and_skips_unchanged_days(spark):
    unchanged = [
        make_trip("2022-01-05", tip_amount=None),
        make_trip(seconds=1, tip_amount=None),
    ]
    old = staged_frame(
        spark,
        [
            *unchanged,
            make_trip(pu_location_id=None, tip_amount=None, tolls_amount=2.0),
            make_trip("2022-01-20"),
        ],
    )
    new = staged_frame(
        spark,
        [
            *unchanged,
            make_trip(pu_location_id=None, tip_amount=2.0, tolls_amount=None),
            make_trip("2022-01-21"),
        ],
    )
    assert [day.day for day in diff.find_changed_days(old, new).days] == [10, 20, 21]
    changes = values(diff.find_changed_trips(old, new), "difference", "changed_columns")
    assert changes == [
        ("added", None),
        ("changed", "tip_amount,tolls_amount"),
        ("removed", None),
    ]
    assert diff.find_changed_trips(old, old).isEmpty()


def test_unit_error_requires_power_of_ten_factor_and_minimum_trip_count(spark):
    days = [(5, 10.0)] * 5 + [(5, 1100.0), (5, 0.1), (5, 40.0), (4, 1000.0)]
    trips = [
        make_trip(
            date(2022, 1, day),
            seconds,
            fare_amount=fare,
            total_amount=fare,
            vendor_id=None,
        )
        for day, (count, fare) in enumerate(days, 1)
        for seconds in range(count)
    ]
    unit_errors = values(
        drift.detect_unit_errors(staged_frame(spark, trips)),
        "trip_date",
        "factor",
        "excess_revenue",
    )
    assert unit_errors == [
        (date(2022, 1, 6), 100.0, 5445.0),
        (date(2022, 1, 7), 0.01, -49.5),
    ]
