"""Tests for the streaming jobs. Each input batch starts a new query, so every test also covers restarts."""

from collections import Counter
from itertools import count
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from farelane.plans import refresh
from farelane.plans.players import upsert_profiles
from farelane.plans.reports import by_payment
from farelane.plans.staging import stage_trips
from farelane.session import CLUSTER_TUNING_SETTINGS
from farelane.sources.profiles import parse_profiles, read_records
from farelane.storage.files import FileSystem
from farelane.storage.table import Table
from farelane.storage.warehouse import RAW_TRIPS, STAGED_TRIPS, TRIPS_REPORT
from farelane.streaming import alerts, common, demand, files, players, trips
from farelane.streaming.common import read_profile_record_stream, read_raw_trip_stream
from tests.builders import (
    JANUARY,
    NAN,
    at,
    make_conflicting_trips,
    profile_line,
    raw_frame,
    stop,
    make_trip,
    write_trips,
)
from tests.compare import assert_same_rows, data_files, values
from tests.test_refresh import (
    assert_equals_fresh_run,
    get_partition_dates,
    list_table_files,
)


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    return input_dir


@pytest.fixture
def feed(spark, warehouse, inbox):
    """Return a helper that writes raw trips, if any, to the inbox and runs a job on all unprocessed input."""
    file_counter = count()

    def write_and_process(records, start_job, *job_args):
        if records:
            write_trips(inbox / f"{next(file_counter)}.parquet", records)
        start_job(
            warehouse,
            read_raw_trip_stream(spark, str(inbox)),
            *job_args,
            available_now=True,
        ).awaitTermination()

    return write_and_process


def delete_last_commit(warehouse) -> None:
    """Simulate a crash between writing and committing the last micro-batch, so it is replayed on restart."""
    (commits_dir,) = Path(warehouse.path("_checkpoints")).glob("*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for file_name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / file_name).unlink(missing_ok=True)


def test_staging_matches_batch_run_after_each_micro_batch_and_replay(
    spark, warehouse, lookups, feed
):
    records = make_conflicting_trips(Random(8), 300)
    feed(records[:150], trips.start_staging, lookups, JANUARY)
    assert_same_rows(
        warehouse[STAGED_TRIPS].read(),
        stage_trips(raw_frame(spark, records[:150]), lookups, JANUARY),
    )
    delete_last_commit(warehouse)
    feed(records[150:], trips.start_staging, lookups, JANUARY)
    assert_same_rows(
        warehouse[STAGED_TRIPS].read(),
        stage_trips(raw_frame(spark, records), lookups, JANUARY),
    )


def test_compaction_writes_deduplicated_records_to_one_file(
    warehouse, lookups, feed, monkeypatch
):
    monkeypatch.setattr(common, "BATCHES_PER_COMPACTION", 2)
    for records in (
        [make_trip(tip_amount=5.0, extracted_at="2022-02-02")],
        [make_trip(), make_trip(seconds=1)],
    ):
        feed(records, trips.start_staging, lookups, JANUARY)
    assert values(warehouse[STAGED_TRIPS].read(), "tip_amount") == [2.0, 5.0]
    assert len(data_files(warehouse[STAGED_TRIPS].path)) == 1


def test_stream_updates_batch_built_partitions_incrementally(
    spark, warehouse, lookups, feed, monkeypatch
):
    records = [
        *(
            make_trip(seconds=duration, extracted_at="2022-02-02")
            for duration in range(100)
        ),
        make_trip("2022-01-20"),
    ]
    refresh.refresh_from_raw(warehouse, raw_frame(spark, records), lookups, JANUARY)
    # Overwrite the raw table so it contains only a subset of the staged trips.
    warehouse[RAW_TRIPS].replace(raw_frame(spark, records[:50]))

    def process_and_verify(*late_records):
        files_before = list_table_files(warehouse)
        records.extend(late_records)
        feed(late_records, trips.start_trip_tables, lookups, JANUARY)
        assert_equals_fresh_run(warehouse, raw_frame(spark, records), lookups, JANUARY)
        assert get_partition_dates(list_table_files(warehouse) ^ files_before) == {
            "2022-01-10"
        }

    staged_files = list_table_files(warehouse, [STAGED_TRIPS])
    process_and_verify(
        make_trip(seconds=100),
        make_trip(seconds=99),
        make_trip(seconds=1, tip_amount=9.0),
    )
    assert values(warehouse[TRIPS_REPORT].read(), "trip_count") == [1, 101]

    original_read, read_calls = Table.read, []
    with monkeypatch.context() as patch:
        patch.setattr(
            Table,
            "read",
            lambda *args: read_calls.append((args[0].spec, bool(args[1])))
            or original_read(*args),
        )
        records.append(make_trip(seconds=101, fare_amount=10.01))
        feed(records[-1:], trips.start_trip_tables, lookups, JANUARY)
    assert (
        read_calls.count((STAGED_TRIPS, True)) == 1
    ), "staging is read to look the key up, and not for any report"
    new_files = list_table_files(warehouse, [STAGED_TRIPS]) ^ staged_files
    assert [pq.read_metadata(path).num_rows for path in new_files] == [1, 1]

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(trips, "_update_report", stop)
        process_and_verify(make_trip(seconds=102))
    process_and_verify()
    process_and_verify(make_trip(seconds=2, payment_type=2, extracted_at="2022-02-03"))


def test_correction_retracts_trip_from_previous_report_group(
    spark, warehouse, lookups, feed
):
    first_batch = [
        make_trip(payment_type=1, extracted_at="2022-02-02"),
        make_trip("2022-01-11", extracted_at="2022-02-02"),
    ]
    second_batch = [
        make_trip(payment_type=2, extracted_at="2022-02-03"),
        make_trip("2022-01-11", payment_type=4),
    ]
    for records in ([make_trip(None)], first_batch, second_batch):
        feed(records, trips.start_trips_report, lookups, JANUARY)
    report_df = warehouse[TRIPS_REPORT].read()
    assert values(report_df, "payment_type_name") == ["card", "cash"]
    assert_same_rows(
        report_df,
        by_payment(
            stage_trips(raw_frame(spark, first_batch + second_batch), lookups, JANUARY)
        ),
    )


def test_crash_while_moving_new_partitions_does_not_lose_or_duplicate_rows(
    spark, warehouse, lookups, feed, monkeypatch
):
    records = [make_trip(), make_trip("2022-01-11"), make_trip("2022-01-11", seconds=1)]
    original_rename = FileSystem.rename
    monkeypatch.setattr(common, "BATCHES_PER_COMPACTION", 1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            FileSystem,
            "rename",
            lambda *args: (
                stop() if "=2022-01-11/" in args[2] else original_rename(*args)
            ),
        )
        feed(records, trips.start_trips_report, lookups, JANUARY)
    assert warehouse[STAGED_TRIPS].read().count() == 1
    feed([], trips.start_trips_report, lookups, JANUARY)
    expected_staged_df = stage_trips(raw_frame(spark, records), lookups, JANUARY)
    assert_same_rows(warehouse[STAGED_TRIPS].read(), expected_staged_df)
    assert_same_rows(warehouse[TRIPS_REPORT].read(), by_payment(expected_staged_df))
    assert len(data_files(warehouse[STAGED_TRIPS].path)) == 2


def test_sliding_windows_count_each_trip_once_across_midnight(warehouse, lookups, feed):
    pickups = ["2022-01-10 23:30", "2022-01-11 00:00", "2022-01-12 00:15"]
    feed(
        [make_trip(pickups[0]), make_trip(pickups[2])],
        demand.start_borough_demand,
        lookups.zones,
        JANUARY,
    )
    feed(
        [make_trip(pickups[1]), make_trip(pickups[1], tip_amount=0.0)],
        demand.start_borough_demand,
        lookups.zones,
        JANUARY,
    )
    window_counts = Counter(
        at(pickup, minutes=-15 * offset) for pickup in pickups for offset in range(4)
    )
    expected = [
        (start, at(start, hours=1), "North", n_trips, 10.0 * n_trips)
        for start, n_trips in sorted(window_counts.items())
    ]
    assert values(warehouse[demand.BOROUGH_DEMAND].read()) == expected


def test_late_trip_merges_two_busy_periods_spanning_multiple_days(warehouse, feed):
    pickups = [at("2022-01-10 23:45", minutes=15 * step) for step in range(200)]
    late_pickup = pickups[192]
    isolated_pickup = at(pickups[-1], minutes=15, microseconds=1)
    feed(
        [
            make_trip(pickup)
            for pickup in [*pickups, isolated_pickup]
            if pickup != late_pickup
        ],
        demand.start_busy_periods,
        JANUARY,
    )
    assert values(warehouse[demand.BUSY_PERIODS].read(), "trip_count") == [1, 7, 192]
    feed(
        [
            make_trip(late_pickup),
            make_trip(late_pickup),
            make_trip(late_pickup, pu_location_id=None),
        ],
        demand.start_busy_periods,
        JANUARY,
    )
    delete_last_commit(warehouse)
    feed([], demand.start_busy_periods, JANUARY)
    periods = values(warehouse[demand.BUSY_PERIODS].read())
    assert periods == [
        (1, pickups[0], pickups[-1], 200, 2000.0),
        (1, isolated_pickup, isolated_pickup, 1, 10.0),
    ]


@pytest.fixture
def cluster_state_store(spark):
    for setting, value in CLUSTER_TUNING_SETTINGS.items():
        spark.conf.set(setting, value)
    yield
    for setting in CLUSTER_TUNING_SETTINGS:
        spark.conf.unset(setting)


def test_extraction_quality_accumulates_across_batches_and_clears_alert(
    warehouse, feed, cluster_state_store
):
    feed(
        [make_trip(fare_amount=NAN, pu_location_id=None), make_trip("2022-01-25")],
        alerts.start_quality_monitor,
    )
    assert values(warehouse[alerts.EXTRACTION_QUALITY].read(), "alert") == [True]
    delete_last_commit(warehouse)
    feed([make_trip("2022-01-25")] * 18, alerts.start_quality_monitor)
    assert values(warehouse[alerts.EXTRACTION_QUALITY].read()) == [
        (at("2022-02-01"), "yellow", 20, 1, 1, 1, False)
    ]
    assert list(
        Path(warehouse.path("_checkpoints")).rglob("*.changelog")
    ), "the state is in RocksDB"


def test_refunds_match_charges_once_in_either_order_and_only_within_time_limit(
    warehouse, feed
):
    def make_record(fare, extracted_at):
        return make_trip(
            fare_amount=fare, pu_location_id=None, extracted_at=extracted_at
        )

    start = at("2022-03-01")
    cutoff = at(start, days=30)
    after_cutoff = at(start, days=30, microseconds=1)
    feed(
        [make_record(fare, start) for fare in (1.0, 1.0, -2.0, 3.0, 4.0)],
        alerts.start_refund_alerts,
        JANUARY,
    )
    feed(
        [
            make_record(-1.0, cutoff),
            make_record(2.0, cutoff),
            make_record(-3.0, after_cutoff),
        ],
        alerts.start_refund_alerts,
        JANUARY,
    )
    delete_last_commit(warehouse)
    feed([make_record(-1.0, cutoff)], alerts.start_refund_alerts, JANUARY)
    pairs = values(
        warehouse[alerts.REFUND_ALERTS].read(),
        "fare_amount",
        "charge_extracted_at",
        "refund_extracted_at",
    )
    assert pairs == [(1.0, start, cutoff), (2.0, cutoff, start)]


def test_late_arriving_refund_is_still_matched(warehouse, feed):
    refund = make_trip(fare_amount=-10.0, extracted_at="2022-02-03")
    for record in (
        make_trip(),
        make_trip(seconds=1, extracted_at="2022-06-01"),
        refund,
    ):
        feed([record], alerts.start_refund_alerts, JANUARY)
    assert values(warehouse[alerts.REFUND_ALERTS].read(), "refund_extracted_at") == [
        at("2022-02-03")
    ]


def test_each_input_file_is_ingested_exactly_once(warehouse, inbox):
    noon = at("2022-01-10 12:00")
    input_files = {
        "green_tripdata_2022-02.parquet": {
            "lpep_pickup_datetime": [noon, noon],
            "payment_type": [2.0, NAN],
        },
        "yellow_tripdata_2022-01.parquet": {
            "tpep_pickup_datetime": [noon],
            "payment_type": [1],
        },
    }
    for name, columns in input_files.items():
        pq.write_table(pa.table(columns), inbox / name)
        files.start_file_ingestion(
            warehouse, str(inbox), available_now=True
        ).awaitTermination()
        delete_last_commit(warehouse)
    stored_df = warehouse[files.STREAMED_TRIPS].read()
    expected = [("green", noon, 2), ("green", noon, None), ("yellow", noon, 1)]
    assert values(stored_df, "taxi_type", "pickup_datetime", "payment_type") == expected
    assert [
        name
        for name, _ in values(stored_df.select("file_name", "extracted_at").distinct())
    ] == list(input_files)


def test_renamed_player_is_counted_only_under_new_name(spark, warehouse, inbox):
    first_batch = [
        profile_line(1, player_id=1, name="Ann"),
        profile_line(2, player_id=2, name="Bo"),
        profile_line(3),
    ]
    second_batch = [
        profile_line(4, player_id=1, name="Bo"),
        profile_line(5, "2023-03-19T00:00:00", player_id=2, name="Older"),
        profile_line(6, player_id=3),
    ]
    for index, lines in enumerate([first_batch, second_batch]):
        (inbox / f"{index}.json").write_text("".join(lines))
        stream_df = read_profile_record_stream(spark, str(inbox))
        players.start_player_stats(
            warehouse, stream_df, available_now=True
        ).awaitTermination()
        delete_last_commit(warehouse)
    assert values(warehouse[players.CURRENT_NAME_COUNTS].read()) == [
        ("Bo", 2),
        (None, 1),
    ]
    assert values(warehouse[players.STREAM_REJECTS].read(), "fetch_id") == [3]


def test_player_stats_rewrite_only_affected_buckets_and_detect_external_writes(
    spark, warehouse, inbox, tmp_path
):
    def process_and_get_name_counts(*lines):
        (inbox / f"{len(list(inbox.iterdir()))}.json").write_text("".join(lines))
        stream_df = read_profile_record_stream(spark, str(inbox))
        players.start_player_stats(
            warehouse, stream_df, available_now=True
        ).awaitTermination()
        return dict(values(warehouse[players.CURRENT_NAME_COUNTS].read()))

    expected = process_and_get_name_counts(
        *(profile_line(i, player_id=i, name=f"n{i}") for i in range(40))
    )
    files_before = data_files(warehouse.path("dataset"))
    expected["n1"] += expected.pop("n0")
    assert (
        process_and_get_name_counts(profile_line(100, player_id=0, name="n1"))
        == expected
    )
    assert (
        len(files_before - data_files(warehouse.path("dataset")))
        <= 3
        < len(files_before) / 10
    )

    (tmp_path / "other.json").write_text(profile_line(101, player_id=99, name="other"))
    upsert_profiles(
        warehouse, parse_profiles(read_records(spark, str(tmp_path / "other.json")))
    )
    assert process_and_get_name_counts(profile_line(102, player_id=98)) == expected | {
        "other": 1,
        None: 1,
    }
