from datetime import date

from farelane.plans.reports import by_payment
from farelane.quality import checks, quarantine
from farelane.quality.custom import QueryCheck, run_query_checks
from farelane.quality.declared import DECLARED_CHECKS, has_implausible_fare
from farelane.quality.suite import run_declared_checks
from farelane.schemas import INTEGER, DOUBLE, TEXT
from farelane.storage.warehouse import PLAYER_STATS, STAGED_TRIPS
from tests.builders import JANUARY, NAN, make_frame, raw_frame, staged_frame, make_trip
from tests.compare import values


def test_there_are_47_declared_checks():
    assert sum(map(len, DECLARED_CHECKS.values())) == 47


def test_null_and_nan_violate_only_not_null_check(spark):
    df = make_frame(spark, zip([-1.0, 0.0, 0.0, 2.0, None, NAN, NAN]), amount=DOUBLE)
    check_factories = [
        checks.not_null,
        checks.unique,
        checks.positive,
        checks.non_negative,
    ]
    amount_checks = [
        *(factory("amount") for factory in check_factories),
        checks.accepted_values("amount", [-1, 0, 2]),
    ]
    assert values(
        checks.run_checks(df, "t", amount_checks), "check_name", "observed", "passed"
    ) == [
        ("accepted_values", 0, True),
        ("non_negative", 1, False),
        ("not_null", 3, False),
        ("positive", 3, False),
        ("unique", 1, False),
    ]


def test_empty_staging_table_fails_only_row_count_check(spark):
    result = run_declared_checks(staged_frame(spark, []), STAGED_TRIPS)
    assert len(result.checks) == 15
    assert [check.check_name for check in result.failures] == [
        "row_count_greater_than_zero"
    ]


def test_player_stats_require_at_least_two_rows(spark):
    counts = make_frame(spark, [("Ann", 1), ("Bo", 1)], name=TEXT, player_count=INTEGER)
    assert run_declared_checks(counts, PLAYER_STATS).status == "ok"
    assert (
        run_declared_checks(counts.filter("name = 'Ann'"), PLAYER_STATS).status
        == "failed"
    )


def test_fare_check_skips_small_groups_and_exempt_or_null_payment_types(spark):
    groups = {
        10: (11, 2, 501.0),
        11: (10, 2, 501.0),
        12: (11, 4, 501.0),
        13: (11, None, 501.0),
        14: (11, 2, 500.0),
    }
    trips = [
        make_trip(f"2022-01-{day}", index, payment_type=payment, fare_amount=fare)
        for day, (size, payment, fare) in groups.items()
        for index in range(size)
    ]
    violations = by_payment(staged_frame(spark, trips)).filter(has_implausible_fare())
    assert values(violations, "trip_date") == [date(2022, 1, 10)]


def test_query_check_failures_are_isolated(spark):
    passing = {
        "counts": "SELECT count(*) - 1 FROM t;",
        "is true": "WITH big AS (SELECT * FROM t WHERE n > 1) SELECT count(*) > 0 FROM big -- a comment",
        "has braces": "SELECT '{a}' LIKE '{%}'",
    }
    failing = {
        "differs": "SELECT 2",
        "is null": "SELECT max(n) FROM t WHERE n > 5",
        "has two rows": "SELECT 1 FROM t",
        "has two columns": "SELECT 1, 1",
        "has no row": "SELECT 1 FROM t WHERE n > 5",
        "is a fraction": "SELECT 1.5",
        "is text": "SELECT '1'",
        "does not parse": "SELEKT 1",
        "fails while running": "SELECT max(raise_error(CAST(n AS STRING)) IS NULL) FROM t",
        "would write": "DROP TABLE t",
    }
    query_checks = [
        QueryCheck(name, query, 1) for name, query in (passing | failing).items()
    ]
    results = run_query_checks(
        spark, {"t": make_frame(spark, [(1,), (2,)], n=INTEGER)}, query_checks
    )
    assert dict(values(results, "check_name", "passed")) == dict.fromkeys(
        passing, True
    ) | dict.fromkeys(failing, False)


def test_every_staged_trip_is_published_or_quarantined_once(spark, warehouse):
    invalid_trip = make_trip(
        seconds=60, taxi_type="Yellow", do_location_id=None, tolls_amount=-1.0
    )
    warehouse[STAGED_TRIPS].replace(
        staged_frame(spark, [make_trip(passenger_count=None), invalid_trip])
    )
    quarantine.publish_passing_trips(warehouse, JANUARY)
    assert values(
        warehouse[quarantine.PUBLISHED_TRIPS].read(), "trip_duration_minutes"
    ) == [10.0]
    assert values(warehouse[quarantine.FAILED_TRIPS].read(), "failed_checks") == [
        "do_location_id.not_null,taxi_type.accepted_values,tolls_amount.non_negative"
    ]

    warehouse[STAGED_TRIPS].replace(
        staged_frame(spark, [make_trip(), make_trip(seconds=60)])
    )
    quarantine.publish_passing_trips(warehouse, JANUARY)
    assert values(
        warehouse[quarantine.PUBLISHED_TRIPS].read(), "trip_duration_minutes"
    ) == [1.0, 10.0]
    assert warehouse[quarantine.FAILED_TRIPS].read().isEmpty()


def test_quarantining_rejected_rows_is_idempotent(spark, warehouse):
    raw = raw_frame(spark, [make_trip(), make_trip(None), make_trip(None)])
    for _ in range(2):
        quarantine.quarantine_all_rejected_rows(warehouse, raw, JANUARY)
    assert values(warehouse[quarantine.REJECTED_TRIPS].read(), "reason") == [
        "no_pickup",
        "no_pickup",
    ]
