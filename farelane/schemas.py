"""Schemas and keys of the trip, lookup, report and player tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
# Timestamps are timezone-naive and represent UTC, so results don't depend on the session time zone.
TIMESTAMP = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def drop_fields(base_schema: StructType, *names: str) -> StructType:
    return StructType([field for field in base_schema if field.name not in names])


RAW_TRIP = schema(
    pickup_datetime=TIMESTAMP,
    dropoff_datetime=TIMESTAMP,
    taxi_type=TEXT,
    passenger_count=INTEGER,
    trip_distance=DOUBLE,
    payment_type=INTEGER,
    fare_amount=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    total_amount=DOUBLE,
    pu_location_id=INTEGER,
    do_location_id=INTEGER,
    rate_code_id=INTEGER,
    congestion_surcharge=DOUBLE,
    vendor_id=INTEGER,
    extracted_at=TIMESTAMP,
)

# Trips have no ID, so these five columns form a composite key. Nulls in the key compare as equal.
TRIP_KEY = (
    "pickup_datetime",
    "dropoff_datetime",
    "pu_location_id",
    "do_location_id",
    "fare_amount",
)
ROUTE_KEY = ("pu_location_id", "do_location_id")
# Non-key columns that a correction can change, in the order used to break ties within one extraction.
TRIP_DETAILS = tuple(drop_fields(RAW_TRIP, *TRIP_KEY, "extracted_at").names)

PAYMENT_LOOKUP = schema(payment_type_id=INTEGER, payment_type_name=TEXT)
RATE_CODE_LOOKUP = schema(rate_code_id=INTEGER, rate_code_name=TEXT)
ZONE_LOOKUP = schema(location_id=INTEGER, borough=TEXT, zone=TEXT, service_zone=TEXT)

STAGED_TRIP = schema(
    drop_fields(RAW_TRIP, "payment_type", "extracted_at"),
    payment_type_name=TEXT,
    rate_code_name=TEXT,
    pickup_borough=TEXT,
    pickup_zone=TEXT,
    pickup_service_zone=TEXT,
    dropoff_borough=TEXT,
    dropoff_zone=TEXT,
    dropoff_service_zone=TEXT,
    trip_duration_minutes=DOUBLE,
)

TRIPS_REPORT = schema(
    trip_date=DATE,
    taxi_type=TEXT,
    payment_type_name=TEXT,
    trip_count=INTEGER,
    total_passengers=INTEGER,
    total_fare=DOUBLE,
    total_tip=DOUBLE,
    total_tolls=DOUBLE,
    total_revenue=DOUBLE,
    avg_fare=DOUBLE,
    avg_tip=DOUBLE,
    avg_distance=DOUBLE,
    avg_duration_minutes=DOUBLE,
    avg_passengers=DOUBLE,
)
BOROUGH_REPORT = schema(
    trip_date=DATE,
    pickup_borough=TEXT,
    dropoff_borough=TEXT,
    taxi_type=TEXT,
    trip_count=INTEGER,
    avg_fare=DOUBLE,
    avg_distance=DOUBLE,
    avg_duration_minutes=DOUBLE,
    total_revenue=DOUBLE,
)
RATE_CODE_REPORT = schema(
    trip_date=DATE,
    taxi_type=TEXT,
    rate_code_name=TEXT,
    trip_count=INTEGER,
    avg_fare=DOUBLE,
    avg_distance=DOUBLE,
    avg_tip=DOUBLE,
    total_revenue=DOUBLE,
)

PLAYER = schema(
    player_id=INTEGER,
    username=TEXT,
    name=TEXT,
    country=TEXT,
    followers=INTEGER,
    status=TEXT,
    joined=TIMESTAMP,
    last_online=TIMESTAMP,
)
PROFILE_RECORD = schema(fetch_id=INTEGER, fetched_at=TIMESTAMP, payload=TEXT)
FETCHED_PROFILE = schema(drop_fields(PROFILE_RECORD, "payload"), PLAYER)
PLAYER_STATS = schema(name=TEXT, player_count=INTEGER)

CHECK_RESULT = schema(
    table_name=TEXT, column_name=TEXT, check_name=TEXT, observed=INTEGER, passed=BOOLEAN
)
