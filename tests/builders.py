"""Builders for small synthetic test datasets."""

import csv
import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from farelane import schemas
from farelane.periods import TimestampLike, RunWindow, as_utc
from farelane.plans.staging import Lookups, stage_trips
from farelane.session import create_small_dataframe

JANUARY = RunWindow.of("2022-01-01", "2022-02-01")
FIRST_QUARTER = RunWindow.of("2022-01-01", "2022-04-01")
NAN = float("nan")

PAYMENTS = [(1, "card"), (2, "cash"), (4, "dispute"), (5, "unknown")]
RATE_CODES = [(1, "meter"), (2, "flat"), (99, "unknown")]
ZONES = [
    (1, "North", "Harbour", "Core"),
    (2, "North", "Market", "Core"),
    (3, "South", "Runway", "Airfield"),
    (4, "Unknown", "Nowhere", "N/A"),
    (5, "N/A", "Beyond", "N/A"),
]


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def stop(*_arguments, **_options) -> None:
    raise SimulatedCrash


def make_frame(
    spark: SparkSession, rows: Iterable[Sequence], /, **columns: DataType
) -> DataFrame:
    return create_small_dataframe(spark, rows, schemas.schema(**columns))


def at(moment: TimestampLike, **later: float) -> datetime:
    return as_utc(moment) + timedelta(**later)


def make_trip(
    pickup: TimestampLike | None = "2022-01-10 08:00",
    seconds: float | None = 600,
    **overrides,
) -> dict:
    """Build a raw trip from defaults that pass every validation check, then apply ``overrides``."""
    row = {
        "pickup_datetime": pickup and at(pickup),
        "dropoff_datetime": (
            None if pickup is None or seconds is None else at(pickup, seconds=seconds)
        ),
        "taxi_type": "yellow",
        "passenger_count": 1,
        "trip_distance": 2.0,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "total_amount": 12.0,
        "pu_location_id": 1,
        "do_location_id": 2,
        "rate_code_id": 1,
        "congestion_surcharge": 0.0,
        "vendor_id": 11,
        "extracted_at": "2022-02-01",
    }
    assert overrides.keys() <= row.keys()
    row |= overrides
    return row | {"extracted_at": at(row["extracted_at"])}


def make_conflicting_trips(rng: Random, count: int) -> list[dict]:
    """Generate records for a few trips around midnight, using low-cardinality values so ties and nulls are common."""
    choices = {
        "pickup": [
            "2022-01-10 23:50",
            "2022-01-11 00:00",
            "2022-01-11 00:20",
            "2022-01-13 09:00",
            None,
        ],
        "seconds": [0, 600, 600, -5],
        "pu_location_id": [1, 3, None],
        "fare_amount": [10.0, 10.0, 10.0, -10.0, 0.0, -0.0, NAN],
        "taxi_type": ["yellow", "green"],
        "passenger_count": [1, 2, None],
        "payment_type": [1, 2, 7, None],
        "tip_amount": [0.0, 2.5, -1.0, None, NAN],
        "vendor_id": [11, 12, None],
        "extracted_at": ["2022-02-01", "2022-02-02", "2022-02-03"],
    }
    return [
        make_trip(**{name: rng.choice(options) for name, options in choices.items()})
        for _ in range(count)
    ]


def raw_frame(spark: SparkSession, trips: Iterable[dict]) -> DataFrame:
    return create_small_dataframe(
        spark,
        [[row[name] for name in schemas.RAW_TRIP.names] for row in trips],
        schemas.RAW_TRIP,
    )


def small_lookups(spark: SparkSession) -> Lookups:
    return Lookups(
        create_small_dataframe(spark, PAYMENTS, schemas.PAYMENT_LOOKUP),
        create_small_dataframe(spark, RATE_CODES, schemas.RATE_CODE_LOOKUP),
        create_small_dataframe(spark, ZONES, schemas.ZONE_LOOKUP),
    )


def staged_frame(
    spark: SparkSession, trips: Iterable[dict], window: RunWindow = FIRST_QUARTER
) -> DataFrame:
    return stage_trips(raw_frame(spark, trips), small_lookups(spark), window)


def write_trips(path: Path, trips: list[dict]) -> None:
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.Table.from_pylist(trips, to_arrow_schema(schemas.RAW_TRIP)), path)


def write_seeds(seed_dir: Path, zones: list[tuple] = ZONES) -> str:
    tables = {
        "payment": [schemas.PAYMENT_LOOKUP.names, *PAYMENTS],
        "rate_code": [schemas.RATE_CODE_LOOKUP.names, *RATE_CODES],
        "zone": [schemas.ZONE_LOOKUP.names, *zones],
    }
    for name, rows in tables.items():
        with open(
            seed_dir / f"{name}_lookup.csv", "w", encoding="utf-8", newline=""
        ) as file:
            csv.writer(file).writerows(rows)
    return str(seed_dir)


def profile_line(
    fetch_id: int, fetched_at: str = "2023-03-20T00:00:00", **profile
) -> str:
    return (
        json.dumps(
            {
                "fetch_id": fetch_id,
                "fetched_at": fetched_at,
                "payload": json.dumps(profile),
            }
        )
        + "\n"
    )
