"""Test how many rows merges and streaming jobs shuffle when automatic broadcast joins are disabled."""

from itertools import count

import pytest
from pyspark.sql.functions import broadcast

from farelane.plans import corrections, refresh
from farelane.plans.reports import by_payment
from farelane.plans.staging import stage_trips
from farelane.sketches import membership
from farelane.storage import table as tables
from farelane.storage.merge import merge
from farelane.storage.warehouse import RAW_TRIPS, STAGED_TRIPS, TRIPS_REPORT
from farelane.streaming import trips
from farelane.streaming.common import read_raw_trip_stream
from tests.builders import JANUARY, at, make_frame, raw_frame, make_trip, write_trips
from tests.compare import assert_same_rows, count_shuffled_rows, count_written_rows
from tests.test_refresh import assert_equals_fresh_run
from tests.test_table import COLUMNS, DAILY_SPEC

TRIPS = [make_trip(seconds=duration, pu_location_id=None) for duration in range(2000)]
CORRECTION = TRIPS[0] | {"payment_type": 2, "extracted_at": at("2022-02-02")}
LATE_ARRIVALS = [
    CORRECTION,
    CORRECTION,
    TRIPS[1],
    make_trip(seconds=5),
    make_trip("2022-01-11"),
]


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(tables, "SMALL_FILE_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def shuffled_by_stream(spark, warehouse, lookups, tmp_path):
    """Provide a function that streams raw trips through a job and returns the shuffled row count."""
    input_dir = tmp_path / "inbox"
    file_ids = count()
    broadcast_lookups = lookups._make(map(broadcast, lookups))
    input_dir.mkdir()

    def run_stream(records, job):
        write_trips(input_dir / f"{next(file_ids)}.parquet", records)
        before = count_shuffled_rows(spark)
        raw_df = read_raw_trip_stream(spark, str(input_dir))
        job(
            warehouse, raw_df, broadcast_lookups, JANUARY, available_now=True
        ).awaitTermination()
        return count_shuffled_rows(spark) - before

    return run_stream


@pytest.mark.parametrize(
    "corrected, most_shuffled", [(1, 20), (1000, 10_000)], ids=["sparse", "saturated"]
)
def test_merge_shuffles_only_rows_passing_bloom_filter(
    spark, warehouse, monkeypatch, corrected, most_shuffled
):
    monkeypatch.setattr(membership, "MAX_SIEVE_BLOCKS", 1)
    existing = [(at("2022-01-10", seconds=second), "old") for second in range(2000)]
    updates = [
        (None, "new"),
        *((timestamp, "new") for timestamp, _ in existing[:corrected]),
    ]
    warehouse[DAILY_SPEC].replace(
        make_frame(spark, [*existing, (None, "old")], **COLUMNS)
    )
    before = count_shuffled_rows(spark)
    merge(warehouse[DAILY_SPEC], make_frame(spark, updates, **COLUMNS), ["moment"])
    assert 0 < count_shuffled_rows(spark) - before <= most_shuffled
    assert_same_rows(
        warehouse[DAILY_SPEC].read(),
        make_frame(spark, updates + existing[corrected:], **COLUMNS),
    )


def test_streaming_staging_shuffles_each_hash_and_full_row_once(
    spark, warehouse, lookups, shuffled_by_stream
):
    assert shuffled_by_stream(TRIPS + LATE_ARRIVALS, trips.start_staging) < 2.1 * len(
        TRIPS
    )
    raw_df = raw_frame(spark, TRIPS + LATE_ARRIVALS)
    assert_same_rows(warehouse[RAW_TRIPS].read(), raw_df.distinct())
    assert_same_rows(
        warehouse[STAGED_TRIPS].read(), stage_trips(raw_df, lookups, JANUARY)
    )


def test_streaming_report_shuffles_only_hashes_of_existing_trips(
    spark, warehouse, lookups, shuffled_by_stream
):
    shuffled_by_stream(TRIPS, trips.start_trips_report)
    assert shuffled_by_stream(LATE_ARRIVALS, trips.start_trips_report) < 1.1 * len(
        TRIPS
    )
    expected = by_payment(
        stage_trips(raw_frame(spark, TRIPS + LATE_ARRIVALS), lookups, JANUARY)
    )
    assert_same_rows(warehouse[TRIPS_REPORT].read(), expected)


def test_streaming_report_writes_new_trips_once_per_table(
    spark, warehouse, lookups, shuffled_by_stream
):
    before = count_written_rows(spark)
    shuffled_by_stream(TRIPS, trips.start_trips_report)
    assert 2 * len(TRIPS) <= count_written_rows(spark) - before < 2.1 * len(TRIPS)
    assert_same_rows(
        warehouse[TRIPS_REPORT].read(),
        by_payment(stage_trips(raw_frame(spark, TRIPS), lookups, JANUARY)),
    )


def test_streaming_report_deduplicates_resends_in_one_aggregation(
    spark, warehouse, lookups, shuffled_by_stream
):
    shuffled_by_stream(TRIPS, trips.start_trips_report)
    assert shuffled_by_stream(
        TRIPS + LATE_ARRIVALS, trips.start_trips_report
    ) < 10 * len(TRIPS)
    raw_df = raw_frame(spark, TRIPS + LATE_ARRIVALS)
    assert_same_rows(warehouse[RAW_TRIPS].read(), raw_df.distinct())
    assert_same_rows(
        warehouse[TRIPS_REPORT].read(),
        by_payment(stage_trips(raw_df, lookups, JANUARY)),
    )


def test_corrects_batch_partitions_without_shuffling_their_trips(
    spark, warehouse, lookups, shuffled_by_stream
):
    warehouse[RAW_TRIPS].replace(raw_frame(spark, TRIPS))
    refresh.write_staging(warehouse, raw_frame(spark, TRIPS), lookups, JANUARY)
    refresh.write_reports(warehouse, JANUARY)
    assert shuffled_by_stream(LATE_ARRIVALS, trips.start_trip_tables) < 1.1 * len(TRIPS)
    assert_equals_fresh_run(
        warehouse, raw_frame(spark, TRIPS + LATE_ARRIVALS), lookups, JANUARY
    )


def test_warehouse_session_writes_partitions_without_sorting_first(spark, warehouse):
    location = warehouse.path("by_day")
    spark.sql(
        f"CREATE TABLE by_day (id LONG, day LONG) USING parquet PARTITIONED BY (day) LOCATION '{location}'"
    )
    plan = spark.sql(
        "EXPLAIN INSERT INTO by_day SELECT id, id % 3 FROM range(9)"
    ).first()[0]
    spark.sql("DROP TABLE by_day")
    assert "WriteFiles" in plan and "Sort [" not in plan


def test_merge_corrections_ranks_only_duplicate_trips(spark, warehouse, monkeypatch):
    deduplicate = corrections.latest_records
    row_counts = []
    with monkeypatch.context() as patch:
        patch.setattr(
            corrections,
            "latest_records",
            lambda df: row_counts.append(df.count()) or deduplicate(df),
        )
        corrections.merge_corrections(
            warehouse, raw_frame(spark, [*TRIPS, TRIPS[1]]), JANUARY
        )
    assert row_counts == [2]
    before = count_shuffled_rows(spark)
    corrections.merge_corrections(warehouse, raw_frame(spark, LATE_ARRIVALS), JANUARY)
    assert count_shuffled_rows(spark) - before < 0.1 * len(TRIPS)
    assert_same_rows(
        warehouse[corrections.CURRENT_TRIPS].read(),
        deduplicate(raw_frame(spark, TRIPS + LATE_ARRIVALS)),
    )
