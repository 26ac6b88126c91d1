"""Ingest monthly trip files as they land."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructType

from farelane.functions.times import from_epoch_micros
from farelane.operators.combine import union_all
from farelane.schemas import INTEGER, RAW_TRIP, DOUBLE, TEXT, TIMESTAMP, schema
from farelane.sources.layouts import conform
from farelane.sources.manifest import extract_file_name
from farelane.sources.monthly_files import SOURCE_PATH_COLUMN
from farelane.storage.table import TableSpec
from farelane.storage.warehouse import BY_PICKUP_MONTH, Warehouse
from farelane.streaming.common import append_to, start

STREAMED_TRIPS = TableSpec(
    "ingestion.streamed_trips",
    schema(schema(file_name=TEXT), RAW_TRIP),
    BY_PICKUP_MONTH,
)

# The columns read from each taxi type's files, with the publisher's column names and data types.
_COMMON_SCHEMA = schema(
    VendorID=INTEGER,
    PULocationID=INTEGER,
    DOLocationID=INTEGER,
    trip_distance=DOUBLE,
    fare_amount=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    total_amount=DOUBLE,
)
DECLARED_SCHEMAS = {
    "yellow": schema(
        _COMMON_SCHEMA,
        tpep_pickup_datetime=TIMESTAMP,
        tpep_dropoff_datetime=TIMESTAMP,
        passenger_count=DOUBLE,
        RatecodeID=DOUBLE,
        payment_type=INTEGER,
        congestion_surcharge=DOUBLE,
    ),
    "green": schema(
        _COMMON_SCHEMA,
        lpep_pickup_datetime=TIMESTAMP,
        lpep_dropoff_datetime=TIMESTAMP,
        passenger_count=IntegerType(),
        RatecodeID=INTEGER,
        payment_type=DOUBLE,
    ),
}


def start_file_ingestion(
    warehouse: Warehouse,
    landing_dir: str,
    source_schemas: Mapping[str, StructType] = DECLARED_SCHEMAS,
    *,
    available_now: bool = False,
) -> StreamingQuery:
    """Append each monthly file that arrives in ``landing_dir`` to ``ingestion.streamed_trips``, exactly once.

    A stream cannot infer a schema per file, so each taxi type has a declared schema. Files must be
    delivered atomically, by a rename. Rows get their batch's timestamp, which is unchanged on replay.
    """
    loaded_at = from_epoch_micros(unix_micros(current_timestamp()))

    def read_trip_stream(taxi_type: str, source_schema: StructType) -> DataFrame:
        df = warehouse.spark.readStream.schema(source_schema).parquet(
            f"{landing_dir}/{taxi_type}_tripdata_????-??.parquet"
        )
        return conform(
            df,
            lit(taxi_type),
            loaded_at,
            keep=[extract_file_name(SOURCE_PATH_COLUMN).alias("file_name")],
        )

    trips_df = union_all(
        read_trip_stream(taxi_type, source_schema)
        for taxi_type, source_schema in source_schemas.items()
    )
    return start(
        append_to(trips_df, warehouse, STREAMED_TRIPS),
        warehouse,
        "file_ingestion",
        available_now,
    )
