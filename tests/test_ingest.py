"""Test ingestion of monthly files and lookup tables. All corrupt and malformed input here is synthetic."""

from datetime import UTC
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelane import schemas
from farelane.plans.ingest import (
    BAD_VALUES,
    SALVAGED_TRIPS,
    ingest_new_files,
    ingest_trips,
    load_lookups,
    salvage_trips,
)
from farelane.plans.maintenance import compact_raw_table
from farelane.quality.source_audits import detect_schema_drift
from farelane.session import get_shared_dir
from farelane.sources.fetch import fetch_files
from farelane.sources.monthly_files import JOB_ERRORS, MonthlyFiles
from farelane.storage.files import FileSystem
from farelane.storage.warehouse import PAYMENT_LOOKUP, RAW_TRIPS, ZONE_LOOKUP
from tests.builders import FIRST_QUARTER, NAN, at, make_frame, write_seeds
from tests.compare import values

NOON = at("2022-01-10 12:00")


@pytest.fixture
def source(tmp_path):
    source_dir = tmp_path / "source files"
    source_dir.mkdir()
    return source_dir


@pytest.fixture
def publish(source):
    def write_monthly_file(taxi_type: str, month: int, columns: dict):
        path = source / f"{taxi_type}_tripdata_2022-{month:02}.parquet"
        pq.write_table(pa.table(columns), path)
        return path

    return write_monthly_file


@pytest.fixture
def ingest(warehouse, source):
    return lambda **options: ingest_trips(
        warehouse, str(source), "2022-01-01", "2022-03-01", **options
    )


def test_reads_each_file_with_its_own_schema(warehouse, publish, ingest):
    publish(
        "yellow",
        1,
        {
            "tpep_pickup_datetime": [NOON],
            "PULocationID": [1],
            "passenger_count": [2.0],
            "extra": [1],
        },
    )
    publish(
        "yellow",
        2,
        {
            "tpep_pickup_datetime": [NOON],
            " PULocationID ": [2.0],
            "passenger_count": [NAN],
        },
    )
    publish(
        "green",
        1,
        {
            "lpep_pickup_datetime": [NOON.replace(tzinfo=UTC)],
            "pulocationid": pa.array([3], "int32"),
        },
    )
    publish(
        "green",
        3,
        {
            "pickup_datetime": ["2022-01-10T07:00:00-05:00"],
            "PULocationID": ["4.0"],
            "taxi_type": ["x"],
        },
    )
    publish("green", 4, {"PULocationID": [5]})
    publish("shuttle", 1, {"PULocationID": [6]})
    ingest()
    raw_df = warehouse[RAW_TRIPS].read()
    assert values(
        raw_df, "pu_location_id", "pickup_datetime", "taxi_type", "passenger_count"
    ) == [
        (1, NOON, "yellow", 2),
        (2, NOON, "yellow", None),
        (3, NOON, "green", None),
        (4, NOON, "green", None),
    ]
    assert len(set(values(raw_df, "extracted_at")) - {None}) == 1


def test_reads_parquet_types_written_by_dataframe_libraries(warehouse, publish, ingest):
    publish(
        "yellow",
        1,
        {"tpep_pickup_datetime": pa.array([NOON], pa.timestamp("ns")), "VendorID": [1]},
    )
    publish(
        "yellow",
        2,
        {
            "tpep_pickup_datetime": pa.array([NOON], pa.timestamp("ms")),
            "VendorID": pa.nulls(1),
        },
    )
    publish(
        "green",
        1,
        {
            "lpep_pickup_datetime": [NOON],
            "VendorID": pa.array([2], "uint64"),
            "fee": pa.nulls(1),
        },
    )
    ingest()
    assert values(warehouse[RAW_TRIPS].read(), "vendor_id", "pickup_datetime") == [
        (1, NOON),
        (2, NOON),
        (None, NOON),
    ]


def test_uses_first_matching_timestamp_column_even_if_null(warehouse, publish, ingest):
    publish(
        "yellow",
        1,
        {"pickup_datetime": pa.array([None], "string"), "tpep_pickup_datetime": [NOON]},
    )
    ingest()
    assert values(warehouse[RAW_TRIPS].read(), "pickup_datetime") == [None]


def test_bad_files_are_logged_and_skipped_entirely(warehouse, publish, ingest, caplog):
    publish("yellow", 1, {"VendorID": [1, 1]})
    publish("yellow", 2, {"VendorID": pa.array([], "int64")})
    publish(
        "green",
        1,
        {
            "VendorID": [2, 2],
            "pickup_datetime": ["2022-01-10 08:00:00", "2022-01-32 08:00:00"],
        },
    )
    truncated = publish("green", 2, {"VendorID": [3]})
    corrupt = publish("green", 3, {"VendorID": list(range(500))})
    truncated.write_bytes(truncated.read_bytes()[:60])
    corrupt.write_bytes(b"PAR1" + b"\xff" * 100 + corrupt.read_bytes()[104:])

    skipped = ingest().skipped
    assert values(warehouse[RAW_TRIPS].read(), "vendor_id") == [1, 1]
    assert skipped == {
        "yellow_tripdata_2022-03.parquet": "missing",
        "green_tripdata_2022-01.parquet": "unparsable times",
        truncated.name: "unreadable",
        corrupt.name: "unreadable",
    }
    assert all(name in caplog.text for name in skipped)


def test_rerun_overwrites_and_append_duplicates_rows(warehouse, publish, ingest):
    publish("yellow", 1, {"tpep_pickup_datetime": [NOON]})
    ingest(extracted_at="2022-04-01")
    ingest(extracted_at="2022-04-02")
    ingest(extracted_at="2022-04-03", append=True)
    assert values(warehouse[RAW_TRIPS].read(), "extracted_at") == [
        at("2022-04-02"),
        at("2022-04-03"),
    ]


def test_incremental_ingest_loads_only_new_republished_and_repaired_files(
    warehouse, source, publish
):
    def ingest_and_get_months():
        return [
            name[-10:-8]
            for name in ingest_new_files(warehouse, str(source), FIRST_QUARTER).loaded
        ]

    for month in (1, 2, 3):
        path = publish("yellow", month, {"VendorID": [month]})
    path.write_bytes(b"")
    assert ingest_and_get_months() == ["01", "02"]
    assert ingest_and_get_months() == []
    publish("yellow", 2, {"VendorID": [2, 22]})
    publish("yellow", 3, {"VendorID": [3]})
    assert ingest_and_get_months() == ["02", "03"]
    assert values(warehouse[RAW_TRIPS].read(), "vendor_id") == [1, 2, 3, 22]

    ingest_trips(warehouse, str(source), "2022-03-01", "2022-03-02")
    assert ingest_and_get_months() == ["01", "02", "03"]


def test_republished_file_replaces_only_its_own_rows(warehouse, source, publish):
    def ingest_and_get_fares():
        ingest_new_files(warehouse, str(source), FIRST_QUARTER)
        return values(warehouse[RAW_TRIPS].read(), "fare_amount")

    publish(
        "yellow",
        1,
        {
            "tpep_pickup_datetime": [NOON, NOON, at("2003-01-01")],
            "fare_amount": [10, 2000, 30],
        },
    )
    publish("yellow", 2, {"tpep_pickup_datetime": [NOON], "fare_amount": [2000]})
    assert ingest_and_get_fares() == [10, 30, 2000, 2000]
    compact_raw_table(warehouse)
    publish(
        "yellow", 1, {"tpep_pickup_datetime": [NOON, None], "fare_amount": [10, 20]}
    )
    assert ingest_and_get_fares() == [10, 20, 2000]


def test_failed_overwrite_preserves_load_history(warehouse, source, publish, ingest):
    publish("yellow", 1, {"passenger_count": [1, 2, 3]})
    ingest_new_files(warehouse, str(source), FIRST_QUARTER)
    publish("green", 1, {"passenger_count": [1.5]})
    with pytest.raises(JOB_ERRORS):
        ingest()
    assert (
        ingest_new_files(
            warehouse, str(source), FIRST_QUARTER, taxi_types=["yellow"]
        ).loaded
        == []
    )
    assert warehouse[RAW_TRIPS].read().count() == 3


def test_storage_error_is_not_treated_as_corrupt_file(spark, source, publish):
    path = publish("yellow", 1, {"VendorID": [1]})
    files = MonthlyFiles(spark, str(source))
    path.unlink()
    with pytest.raises(JOB_ERRORS):
        files.skip_damaged_files()
    assert files.skipped == {}


def test_remote_files_are_downloaded_ingested_and_cleaned_up(
    spark, warehouse, source, publish, monkeypatch
):
    def fake_opener(url, _timeout):
        return open(source / url.rpartition("/")[2], "rb")

    publish("yellow", 1, {"VendorID": [1, 2]})
    monkeypatch.setattr(
        "farelane.plans.ingest.fetch_files", partial(fetch_files, opener=fake_opener)
    )
    folder = get_shared_dir(spark)
    before = set(FileSystem(spark, folder).names(folder))
    result = ingest_trips(
        warehouse, "https://publisher.example/trips/", "2022-01-01", "2022-01-02"
    )
    assert result.skipped == {"green_tripdata_2022-01.parquet": "unreachable"}
    assert values(warehouse[RAW_TRIPS].read(), "vendor_id") == [1, 2]
    assert not [
        name
        for name in set(FileSystem(spark, folder).names(folder)) - before
        if name.startswith("landing")
    ]


def test_writes_empty_table_with_schema_when_no_file_is_usable(
    spark, warehouse, publish, ingest
):
    publish("yellow", 1, {"tpep_pickup_datetime": [NOON]})
    ingest()
    ingest(taxi_types=["green"])
    stored_df = spark.read.parquet(warehouse[RAW_TRIPS].path).drop(
        "pickup_month", "source_file"
    )
    assert (stored_df.schema, stored_df.count()) == (schemas.RAW_TRIP, 0)


@pytest.mark.parametrize(("fraction", "append"), [(1.5, False), ("1.5", True)])
def test_fractional_value_in_integer_column_fails_ingest(
    warehouse, publish, ingest, fraction, append
):
    publish("yellow", 1, {"passenger_count": [1]})
    ingest()
    publish("yellow", 2, {"passenger_count": [fraction]})
    with pytest.raises(JOB_ERRORS, match="fraction in integer column passenger_count"):
        ingest(append=append)
    assert values(warehouse[RAW_TRIPS].read(), "passenger_count") == [1]


def test_salvage_nullifies_and_counts_invalid_values(spark, warehouse):
    name = "green_tripdata_2021-11.parquet"
    rows = [
        (name, "soon", "1.5", "12,50"),
        (name, " ", "", None),
        (name, "2022-01-10 12:00:00", "2.0", "NaN"),
    ]
    columns = dict.fromkeys(
        ["file_name", "pickup_datetime", "passenger_count", "fare_amount"], schemas.TEXT
    )
    salvage_trips(warehouse, make_frame(spark, rows, **columns), "2022-07-01")
    salvaged = values(
        warehouse[SALVAGED_TRIPS].read(),
        "bad_values",
        "taxi_type",
        "pickup_datetime",
        "passenger_count",
    )
    assert salvaged == [
        (0, "green", None, None),
        (1, "green", NOON, 2),
        (3, "green", None, None),
    ]
    bad_value_counts = values(warehouse[BAD_VALUES].read(), "column_name", "bad_values")
    assert bad_value_counts == [
        ("fare_amount", 2),
        ("passenger_count", 1),
        ("pickup_datetime", 1),
    ]


def test_schema_drift_is_detected_per_taxi_type(spark, source, publish):
    publish("yellow", 1, {"VendorID": [1, None]})
    publish("yellow", 2, {"vendorid": pa.array([1], "int32")})
    publish("yellow", 4, {"VendorID": [NAN, 2.0]})
    publish("green", 3, {"extra": [1, 2, 3]})
    vendor_drift_df = detect_schema_drift(MonthlyFiles(spark, str(source))).filter(
        "column_name = 'vendor_id'"
    )
    assert [row[2:] for row in values(vendor_drift_df)] == [
        (None, None, 3, False),
        ("vendorid", "integer", 1, False),
        ("vendorid", "integer", 0, False),
        ("vendorid", "float", 1, True),
    ]


def test_lookup_values_round_trip(warehouse, tmp_path):
    zones = [
        (1, "N/A", ' Café, "Old"\nTown ', "Unknown"),
        (2, "null", "back\\slash", "#1"),
    ]
    assert load_lookups(warehouse, write_seeds(tmp_path, zones)).ok
    assert values(warehouse[ZONE_LOOKUP].read()) == zones


def test_invalid_lookups_fail_quality_checks(warehouse, tmp_path):
    result = load_lookups(
        warehouse, write_seeds(tmp_path, [(0, "A", "a", "x"), (0, None, "b", "x")])
    )
    assert sorted(check.check_name for check in result.failures) == [
        "not_null",
        "positive",
        "unique",
    ]


@pytest.mark.parametrize(
    "text",
    [
        "payment_type_name,payment_type_id\n1,2\n",
        "payment_type_id,payment_type_name\none,card\n",
        "payment_type_id,payment_type_name\n1,card,extra\n",
        "payment_type_id,payment_type_name\n1\n",
        "",
    ],
)
def test_malformed_csv_fails_load_and_preserves_existing_lookup(
    spark, warehouse, lookups, tmp_path, text
):
    warehouse[PAYMENT_LOOKUP].replace(lookups.payments)
    seed_dir = write_seeds(tmp_path)
    (tmp_path / "payment_lookup.csv").write_text(text)
    with pytest.raises((*JOB_ERRORS, ValueError)):
        load_lookups(warehouse, seed_dir)
    assert values(warehouse[PAYMENT_LOOKUP].read()) == values(lookups.payments)
