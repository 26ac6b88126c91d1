from collections import defaultdict
from datetime import date
from random import Random

import pytest

from farelane.plans import corrections
from farelane.plans.maintenance import compact_raw_table
from farelane.plans.reports import by_payment
from farelane.plans.staging import latest_records, stage_trips, filter_valid_trips
from farelane.schemas import TRIP_KEY
from farelane.storage.warehouse import RAW_TRIPS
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

RECORDS = make_conflicting_trips(Random(2), 600)


@pytest.fixture(scope="module")
def raw(spark):
    return raw_frame(spark, RECORDS)


def test_latest_records_and_duplicate_counts_match_brute_force(raw):
    times_by_key = defaultdict(list)
    for record in RECORDS:
        times_by_key[
            tuple(None if record[name] is NAN else record[name] for name in TRIP_KEY)
        ].append(record["extracted_at"])
    latest = corrections.get_latest_with_duplicate_counts(raw)
    actual = {
        row[:5]: row[5:]
        for row in values(latest, *TRIP_KEY, "extracted_at", "copies", "extractions")
    }
    assert actual == {
        key: (max(times), len(times), len(set(times)))
        for key, times in times_by_key.items()
    }
    assert_same_rows(
        latest.drop("copies", "extractions"), latest_records(raw.replace(NAN, None))
    )


def test_merge_is_order_independent_and_idempotent(spark, warehouse, raw):
    for batch in (RECORDS[400:], RECORDS[:200], [], RECORDS[200:400], RECORDS[:200]):
        corrections.merge_corrections(warehouse, raw_frame(spark, batch), JANUARY)
    assert_same_rows(
        warehouse[corrections.CURRENT_TRIPS].read(),
        latest_records(filter_valid_trips(raw, JANUARY)),
    )


def test_newer_timestamp_alone_is_not_an_update(spark):
    before = [
        make_trip(seconds=seconds, pu_location_id=None, tip_amount=None)
        for seconds in (1, 2)
    ]
    after = [
        before[0] | {"extracted_at": at("2022-03-01")},
        before[1] | {"tip_amount": 0.0},
        make_trip(seconds=3),
    ]
    outcomes = corrections.classify_merge_outcomes(
        raw_frame(spark, before), raw_frame(spark, after)
    )
    assert [row[1] for row in values(outcomes, "dropoff_datetime", "outcome")] == [
        "unchanged",
        "updated",
        "inserted",
    ]


def test_compaction_preserves_staging_output_and_is_idempotent(warehouse, raw, lookups):
    warehouse[RAW_TRIPS].append(raw)
    warehouse[RAW_TRIPS].append(raw)
    first_run = compact_raw_table(warehouse)
    second_run = compact_raw_table(warehouse)
    assert first_run.before.rows == 2 * len(RECORDS) > 2 * first_run.after.rows
    assert second_run.before.rows == second_run.after.rows == first_run.after.rows
    assert not warehouse[RAW_TRIPS].read([None]).isEmpty()
    assert_same_rows(
        stage_trips(warehouse[RAW_TRIPS].read(), lookups, JANUARY),
        stage_trips(raw, lookups, JANUARY),
    )


def test_version_history_keeps_reverts_and_skips_consecutive_duplicates(spark):
    tips = [(1, None), (2, None), (3, 5.0), (3, 7.0), (4, -1.0), (5, None)]
    raw = raw_frame(
        spark,
        [
            make_trip(tip_amount=tip, extracted_at=f"2022-02-0{day}")
            for day, tip in tips
        ],
    )
    versions = corrections.build_version_history(raw, JANUARY)
    assert values(
        versions, "version_number", "tip_amount", "valid_from", "valid_to"
    ) == [
        (1, None, at("2022-02-01"), at("2022-02-03")),
        (2, 5.0, at("2022-02-03"), at("2022-02-05")),
        (3, None, at("2022-02-05"), None),
    ]
    assert values(corrections.count_changes_per_column(versions)) == [
        (date(2022, 1, 1), "tip_amount", 2, 1, 1, 0.0)
    ]


def test_grouping_key_correction_removes_one_report_group_and_adds_another(spark):
    old = [
        make_trip(payment_type=None),
        make_trip("2022-01-11"),
        make_trip("2022-01-12", payment_type=None),
    ]
    new = [
        make_trip(payment_type=2),
        make_trip("2022-01-11", total_amount=12.01),
        old[2],
    ]
    changes = corrections.diff_trips_reports(
        *(by_payment(staged_frame(spark, trips)) for trips in (old, new))
    )
    differences = values(changes, "difference", "payment_type_name")
    assert differences == [("added", "cash"), ("changed", "card"), ("removed", None)]


def test_refunds_match_only_exactly_negated_fares(spark):
    fares = [10.0, -10.0, -10.0, 8.0, -4.0, 0.0]
    raw = raw_frame(
        spark, [make_trip(fare_amount=fare, do_location_id=None) for fare in fares]
    )
    assert values(corrections.compute_fares_net_of_refunds(raw, JANUARY)) == [
        (date(2022, 1, 10), 3, 18.0, 2, 1, 10.0, 8.0)
    ]
