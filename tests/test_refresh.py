"""Tests for the jobs that refresh the staging and report tables."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from farelane.periods import RunWindow
from farelane.plans import backfill, maintenance, refresh
from farelane.plans.reports import REPORT_BUILDERS
from farelane.plans.staging import stage_trips
from farelane.quality.custom import QueryCheck
from farelane.quality.quarantine import REJECTED_TRIPS, quarantine_rejected_rows
from farelane.quality.reconcile import build_data_dictionary, summarize_run
from farelane.quality.suite import (
    RECORD_ONLY,
    CheckPolicy,
    ChecksFailed,
    read_check_results,
    verify_tables,
)
from farelane.storage.table import Table
from farelane.storage.warehouse import (
    BOROUGH_REPORT,
    LOOKUP_TABLES,
    RAW_TRIPS,
    REPORT_TABLES,
    STAGED_TRIPS,
    TRIPS_REPORT,
    ZONE_LOOKUP,
    Warehouse,
)
from tests.builders import (
    FIRST_QUARTER,
    JANUARY,
    NAN,
    ZONES,
    SimulatedCrash,
    raw_frame,
    stop,
    make_trip,
    write_seeds,
    write_trips,
)
from tests.compare import assert_same_rows, data_files, values

HISTORY = [
    make_trip("2022-01-10 06:00"),
    make_trip("2022-01-10 14:00", pu_location_id=3),
    make_trip("2022-01-11 09:00", taxi_type="green"),
    make_trip("2022-02-05 09:00", do_location_id=5),
    make_trip("2022-03-13 02:30"),
]


@pytest.fixture
def history(spark):
    return raw_frame(spark, HISTORY)


@pytest.fixture
def built(warehouse, history, lookups):
    refresh.write_staging(warehouse, history, lookups, FIRST_QUARTER)
    refresh.write_reports(warehouse, FIRST_QUARTER)
    return warehouse


def assert_equals_fresh_run(warehouse, raw_df, lookups, window=FIRST_QUARTER):
    staged_df = warehouse[STAGED_TRIPS].read()
    assert_same_rows(staged_df, stage_trips(raw_df, lookups, window))
    for spec, build_report in REPORT_BUILDERS.items():
        assert_same_rows(warehouse[spec].read(), build_report(staged_df))


def list_table_files(warehouse, specs=(STAGED_TRIPS, *REPORT_TABLES)):
    return {path for spec in specs for path in data_files(warehouse[spec].path)}


def get_partition_dates(files):
    return {path.parent.name.partition("=")[2] for path in files}


def test_partial_day_rerun_preserves_other_hours_and_reports_full_day(
    spark, built, lookups
):
    corrected_trip = make_trip(
        "2022-01-10 14:00", pu_location_id=3, payment_type=2, extracted_at="2022-04-01"
    )
    afternoon = RunWindow.of("2022-01-10 12:00", "2022-01-10 18:00")
    files_before = list_table_files(built)
    for _ in range(2):
        assert refresh.refresh_from_raw(
            built, raw_frame(spark, [corrected_trip]), lookups, afternoon
        ).ok
    assert_equals_fresh_run(
        built, raw_frame(spark, [*HISTORY, corrected_trip]), lookups
    )
    assert get_partition_dates(list_table_files(built) ^ files_before) == {"2022-01-10"}
    assert read_check_results(built).count() == 30


def test_failed_staging_check_blocks_reports_unless_record_only(spark, built, lookups):
    raw_df = raw_frame(spark, [*HISTORY, make_trip(taxi_type="shuttle")])
    files_before = list_table_files(built, REPORT_TABLES)
    result = refresh.refresh_from_raw(built, raw_df, lookups, JANUARY)
    assert list(result.statuses.values()) == ["failed", "blocked", "blocked", "blocked"]
    assert list_table_files(built, REPORT_TABLES) == files_before
    assert values(summarize_run(built, result), "status", "trips") == [
        ("blocked", 5)
    ] * 3 + [("failed", 6)]

    assert not refresh.publish_reports(built, JANUARY, checks=RECORD_ONLY).ok
    assert_equals_fresh_run(built, raw_df, lookups)


def test_window_only_policy_limits_checks_to_run_window(spark, warehouse, lookups):
    refresh.write_staging(
        warehouse,
        raw_frame(spark, [*HISTORY, make_trip(taxi_type="shuttle")]),
        lookups,
        FIRST_QUARTER,
    )
    policy = CheckPolicy(window_only=True)
    failing_day = RunWindow.of_day("2022-01-10")
    passing_day = RunWindow.of_day("2022-01-11")
    assert not refresh.publish_reports(warehouse, passing_day).ok
    result = refresh.publish_reports(warehouse, passing_day, checks=policy)
    assert result.ok and len(result.outcomes[0].checks) == 15
    assert not refresh.publish_reports(warehouse, failing_day, checks=policy).ok


def test_full_refresh_drops_partitions_outside_window(built, history, lookups):
    refresh.rebuild_from_raw(built, history, lookups, end="2022-02-01")
    assert_equals_fresh_run(built, history, lookups, JANUARY)


def test_verify_tables_does_not_rewrite_data_files(built):
    files_before = list_table_files(built)
    assert verify_tables(built).ok
    assert list_table_files(built) == files_before


def test_incremental_refresh_writes_only_stale_partitions(spark, built, lookups):
    late_trips = [
        make_trip("2022-01-10 20:00", extracted_at="2022-04-01"),
        make_trip("2022-03-01 20:00", extracted_at="2022-04-02"),
        make_trip("2022-02-05 20:00", extracted_at="2022-04-02", fare_amount=-1.0),
    ]
    raw_df = raw_frame(spark, HISTORY + late_trips)
    files_before = list_table_files(built)
    result = maintenance.refresh_stale_days(
        built, raw_df, lookups, FIRST_QUARTER, "2022-04-01"
    )
    assert values(result.days) == [
        (date(2022, 1, 10), 1, 2, 24.0, 3, 36.0),
        (date(2022, 3, 1), 1, 0, 0.0, 1, 12.0),
    ]
    assert get_partition_dates(list_table_files(built) ^ files_before) == {
        "2022-01-10",
        "2022-03-01",
    }
    assert_equals_fresh_run(built, raw_df, lookups)
    assert maintenance.refresh_stale_days(
        built, raw_df, lookups, FIRST_QUARTER, "2022-05-01"
    ).days.isEmpty()


def test_backfill_resumes_from_interrupted_step(
    spark, warehouse, history, lookups, monkeypatch
):
    window = RunWindow.of("2022-01-01", "2022-03-01")
    steps = backfill.run_backfill_steps(warehouse, history, lookups, window, "winter")
    for _ in range(3):
        next(steps)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(refresh, "write_report", stop)
        next(steps)

    reopened_warehouse = Warehouse(spark, warehouse.root)
    files_before = list_table_files(warehouse)
    executed_steps = backfill.backfill(
        reopened_warehouse, history, lookups, window, "winter"
    )
    assert [(step.window.start.month, step.name) for step in executed_steps] == [
        (2, "reports")
    ]
    assert files_before < list_table_files(reopened_warehouse)
    assert_equals_fresh_run(reopened_warehouse, history, lookups, window)
    assert (
        backfill.backfill(reopened_warehouse, history, lookups, window, "winter") == []
    )
    assert (
        read_check_results(reopened_warehouse)
        .filter("table_name = 'staging.trips'")
        .count()
        == 2 * 15
    )


def test_backfill_restages_month_with_corrected_input_after_check_failure(
    spark, warehouse, history, lookups
):
    with pytest.raises(
        ChecksFailed, match="non_negative on staging.trips.tolls_amount"
    ):
        backfill.backfill(
            warehouse,
            raw_frame(spark, [make_trip(tolls_amount=-1.0)]),
            lookups,
            JANUARY,
            "january",
        )
    backfill.backfill(warehouse, history, lookups, JANUARY, "january")
    assert_equals_fresh_run(warehouse, history, lookups, JANUARY)


def test_relabel_zones_matches_fresh_run_after_crash(
    built, history, lookups, monkeypatch
):
    updated_zones_df = lookups.zones.filter("borough != 'N/A'").replace(
        "South", "Airfields", "borough"
    )
    files_before = list_table_files(built)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "without_shuffle", stop)
        maintenance.relabel_zones(built, updated_zones_df)
    assert maintenance.relabel_zones(built, updated_zones_df).ok
    assert_equals_fresh_run(built, history, lookups._replace(zones=updated_zones_df))
    assert get_partition_dates(list_table_files(built) ^ files_before) == {
        "2022-01-10",
        "2022-02-05",
    }


def test_relabel_zones_rejects_duplicate_lookup_keys(warehouse, lookups):
    with pytest.raises(ChecksFailed, match="unique"):
        maintenance.relabel_zones(
            warehouse, lookups.zones.withColumn("location_id", lit(1))
        )
    assert not warehouse[ZONE_LOOKUP].exists()


def test_single_taxi_type_refresh_overwrites_window_for_all_types(warehouse, tmp_path):
    for taxi_type, hour in (("yellow", 8), ("green", 9)):
        trips = [make_trip(f"2022-01-{day} 0{hour}:00") for day in (10, 20)]
        write_trips(tmp_path / f"{taxi_type}_tripdata_2022-01.parquet", trips)
    input_dir = write_seeds(tmp_path)
    first_result = refresh.refresh_trip_tables(
        warehouse, input_dir, input_dir, "2022-01-01", "2022-02-01"
    )
    assert list(first_result.statuses.values()) == ["ok"] * 8
    refresh.refresh_trip_tables(
        warehouse, input_dir, None, "2022-01-15", "2022-02-01", taxi_types=["yellow"]
    )
    report_rows = values(
        warehouse[TRIPS_REPORT].read().select(F.day("trip_date"), "taxi_type")
    )
    assert report_rows == [(10, "green"), (10, "yellow"), (20, "yellow")]


def test_failed_lookup_check_blocks_downstream_tables_across_runs(warehouse, tmp_path):
    input_dir = write_seeds(tmp_path, ZONES + ZONES)
    for seeds_dir in (input_dir, None):
        result = refresh.refresh_trip_tables(
            warehouse, input_dir, seeds_dir, "2022-01-01", "2022-02-01"
        )
        assert (
            list(result.statuses.values()) == ["ok"] * 3 + ["failed"] + ["blocked"] * 4
        )
    assert not warehouse[STAGED_TRIPS].exists()


def test_custom_checks_are_recorded_and_block_downstream_tables(
    built, history, lookups
):
    custom_checks = [
        QueryCheck(
            "few_green",
            "SELECT count(*) FROM staging.trips WHERE taxi_type = 'green'",
            0,
        ),
        QueryCheck("broken", "SELECT nothing FROM nowhere", 0),
        QueryCheck(
            "text_is_left_alone",
            "SELECT first('staging.trips' LIKE '%.%') FROM staging_trips",
            1,
        ),
    ]
    files_before = list_table_files(built, REPORT_TABLES)
    policy = CheckPolicy(attached={"staging.trips": custom_checks})
    result = refresh.refresh_from_raw(built, history, lookups, JANUARY, checks=policy)
    assert list(result.statuses.values()) == ["failed", "blocked", "blocked", "blocked"]
    assert list_table_files(built, REPORT_TABLES) == files_before
    assert read_check_results(built).count() == 15 + 3
    failed_checks = values(
        read_check_results(built).filter("NOT passed"), "check_name", "observed"
    )
    assert failed_checks == [("broken", None), ("few_green", 1)]
    with pytest.raises(ValueError, match="staging.trip is not one of"):
        CheckPolicy(attached={"staging.trip": custom_checks})


def test_failed_custom_check_on_raw_table_blocks_staging(warehouse, tmp_path):
    non_empty_check = QueryCheck(
        "loaded", "SELECT count(*) > 0 FROM ingestion.trips", 1
    )
    policy = CheckPolicy(attached={"ingestion.trips": [non_empty_check]})
    input_dir = write_seeds(tmp_path)
    result = refresh.refresh_trip_tables(
        warehouse, input_dir, input_dir, "2022-01-01", "2022-02-01", checks=policy
    )
    assert list(result.statuses.values()) == ["failed"] + ["ok"] * 3 + ["blocked"] * 4


def test_run_tables_builds_only_selected_tables_from_stored_inputs(
    spark, built, lookups
):
    def run_and_track_writes(*table_names):
        files_before = list_table_files(built)
        try:
            assert list(
                refresh.run_tables(
                    built, table_names, JANUARY.start, JANUARY.end
                ).statuses
            ) == list(table_names)
        finally:
            written_tables.append(
                {
                    path.parent.parent.name
                    for path in list_table_files(built) ^ files_before
                }
            )

    written_tables = []
    with pytest.raises(ValueError, match="reports.other"):
        run_and_track_writes("reports.trips_report", "reports.other")
    with pytest.raises(FileNotFoundError, match="ingestion.trips"):
        run_and_track_writes("staging.trips")
    for spec, df in zip(
        (RAW_TRIPS, *LOOKUP_TABLES),
        (raw_frame(spark, [*HISTORY, make_trip()]), *lookups),
    ):
        built[spec].replace(df)
    run_and_track_writes("staging.trips")
    run_and_track_writes("reports.borough_report")
    assert written_tables == [set(), set(), {"trips"}, {"borough_report"}]
    assert [
        sum(values(built[spec].read(), "trip_count"))
        for spec in (TRIPS_REPORT, BOROUGH_REPORT)
    ] == [5, 6]


def test_retraction_restores_previous_versions_after_crash(
    spark, warehouse, history, lookups, monkeypatch
):
    pickups = "2022-01-10 06:00", "2022-01-20", None
    bad_trips = [
        make_trip(pickup, tip_amount=99.0, extracted_at="2022-04-01")
        for pickup in pickups
    ]
    warehouse[RAW_TRIPS].replace(raw_frame(spark, HISTORY + bad_trips))
    refresh.refresh_from_raw(
        warehouse, warehouse[RAW_TRIPS].read(), lookups, FIRST_QUARTER
    )
    files_before = list_table_files(warehouse)
    extraction_window = RunWindow.of_day("2022-04-01")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(maintenance, "write_reports", stop)
        maintenance.retract_extraction(warehouse, lookups, extraction_window)
    assert [
        len(maintenance.retract_extraction(warehouse, lookups, extraction_window).days)
        for _ in range(2)
    ] == [2, 0]
    assert_same_rows(warehouse[RAW_TRIPS].read(), history)
    assert_equals_fresh_run(warehouse, history, lookups)
    assert get_partition_dates(list_table_files(warehouse) ^ files_before) == {
        "2022-01-10",
        "2022-01-20",
    }


def test_daily_quarantine_writes_current_partition_and_preserves_earlier_ones(
    spark, warehouse
):
    invalid_trips = [
        make_trip("2022-01-10", fare_amount=-1.0),
        make_trip("2022-01-11", tip_amount=-1.0),
        make_trip(None),
    ]
    warehouse[RAW_TRIPS].replace(raw_frame(spark, HISTORY + invalid_trips))
    quarantine_rejected_rows(warehouse, RunWindow.of_day("2022-01-10"))
    files_before = list_table_files(warehouse, [REJECTED_TRIPS])
    quarantine_rejected_rows(warehouse, RunWindow.of_day("2022-01-11"))
    assert values(warehouse[REJECTED_TRIPS].read(), "reason") == [
        "bad_fare",
        "negative_tip",
        "no_pickup",
    ]
    assert "2022-01-10" not in get_partition_dates(
        list_table_files(warehouse, [REJECTED_TRIPS]) ^ files_before
    )


def test_column_descriptions_and_key_flags_persist_across_write_modes(
    spark, built, history, lookups
):
    built[RAW_TRIPS].append(
        raw_frame(
            spark, [make_trip(tip_amount=NAN), make_trip(tip_amount=None), make_trip()]
        )
    )
    built[STAGED_TRIPS].append(stage_trips(history, lookups, JANUARY))
    refresh.write_staging(
        built, history, lookups, RunWindow.of("2022-01-10 12:00", "2022-01-12")
    )
    refresh.rebuild_from_raw(
        built, history.limit(0), lookups, end="2022-02-01", checks=RECORD_ONLY
    )

    reopened_table = Table(
        spark.newSession(),
        built[STAGED_TRIPS].path,
        replace(STAGED_TRIPS, descriptions={}),
    )
    assert reopened_table.stored_dictionary() == STAGED_TRIPS.dictionary
    columns = {row[:2]: row[2:] for row in values(build_data_dictionary(built))}
    assert len(columns) == 16 + 23 + 14 + 9 + 8 and all(
        description for *_, description, _ in columns.values()
    )
    assert columns["ingestion.trips", "tip_amount"][-1] == 2
    assert columns["reports.borough_report", "trip_date"][:3] == (1, "date", True)
    assert columns["staging.trips", "dropoff_datetime"][:3] == (
        2,
        "timestamp_ntz",
        False,
    )
