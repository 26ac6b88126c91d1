"""Audits of the publisher's monthly files before ingestion."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    row_number,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from farelane.functions import quoted_col
from farelane.functions.nulls import nan_to_null
from farelane.functions.times import month_start
from farelane.operators.combine import union_all
from farelane.schemas import INTEGER, TEXT, TRIP_KEY, schema
from farelane.session import create_small_dataframe
from farelane.sources.layouts import SOURCE_SCHEMA, conform, resolve_columns
from farelane.sources.manifest import (
    MANIFEST_SCHEMA,
    extract_file_name,
    extract_file_month,
)
from farelane.sources.monthly_files import SOURCE_PATH_COLUMN, MonthlyFiles

_TYPE_CATEGORIES = {
    "timestamp": (TimestampType, TimestampNTZType),
    "integer": IntegralType,
    "float": FractionalType,
    "text": StringType,
}
_SOURCE_COLUMNS_SCHEMA = schema(
    MANIFEST_SCHEMA, column_name=TEXT, source_column=TEXT, source_kind=TEXT
)
_MISSING_COUNTS_SCHEMA = schema(file_name=TEXT, column_name=TEXT, missing_rows=INTEGER)


def detect_schema_drift(files: MonthlyFiles) -> DataFrame:
    """Return the source column name, type category and missing value count for each file and standard column.

    ``drifted`` flags a name or type category that differs from the taxi type's previous file.
    """
    column_mappings = []
    for file, file_schema in files.layouts.items():
        source_fields = resolve_columns(file_schema)
        for column in SOURCE_SCHEMA.names:
            column_mappings.append(
                (
                    file.name,
                    file.taxi_type,
                    file.month,
                    column,
                    *_describe_source_field(source_fields.get(column)),
                )
            )
    missing_counts_df = union_all(
        [
            create_small_dataframe(files.spark, [], _MISSING_COUNTS_SCHEMA),
            *(_count_missing_values(df) for _, df in files.scans()),
        ]
    )
    missing_totals_df = missing_counts_df.groupBy("file_name", "column_name").agg(
        F.sum("missing_rows").alias("missing_rows")
    )

    current_source = struct("source_column", "source_kind")
    previous_source = lag(current_source).over(
        Window.partitionBy("taxi_type", "column_name").orderBy("file_month")
    )
    return (
        create_small_dataframe(files.spark, column_mappings, _SOURCE_COLUMNS_SCHEMA)
        .withColumn("drifted", coalesce(current_source != previous_source, lit(False)))
        .join(missing_totals_df, ["file_name", "column_name"], "left")
        .fillna({"missing_rows": 0})
        .select(
            "file_name",
            "column_name",
            "source_column",
            "source_kind",
            "missing_rows",
            "drifted",
        )
    )


def trip_keys_by_file(df: DataFrame) -> DataFrame:
    """Select ``file_name`` and the trip key from rows in any source layout."""
    conformed_df = conform(
        df, lit(None), lit(None), keep=["file_name"], fractions_fail=False
    )
    return conformed_df.select("file_name", *TRIP_KEY)


def count_misfiled_pickups(pickups_df: DataFrame) -> DataFrame:
    """Count each file's pickups that fall in the file's month, the previous month, earlier or later, or are null."""
    monthly_df = (
        pickups_df.groupBy(
            "file_name", month_start("pickup_datetime").alias("pickup_month")
        )
        .agg(
            count("*").alias("rows"),
            F.min("pickup_datetime").alias("first"),
            F.max("pickup_datetime").alias("last"),
        )
        .withColumn("file_month", extract_file_month("file_name"))
    )
    pickup_month = col("pickup_month")
    file_month = col("file_month")
    previous_month = add_months("file_month", -1)
    conditions = {
        "in_month": pickup_month == file_month,
        "previous_month": pickup_month == previous_month,
        "earlier": pickup_month < previous_month,
        "later": pickup_month > file_month,
        "no_pickup": pickup_month.isNull(),
    }
    return monthly_df.groupBy("file_name", "file_month").agg(
        F.sum("rows").alias("row_count"),
        *(
            F.sum(when(condition, col("rows")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
        F.min("first").alias("first_pickup"),
        F.max("last").alias("last_pickup"),
    )


def compute_file_overlap(trips_df: DataFrame) -> DataFrame:
    """Count each file's duplicate rows, trips redelivered from an earlier file, and new trips.

    ``trips_df`` must have ``file_name`` and the trip key. Files are ordered by month, then by name. Each trip
    is pre-aggregated to one row per file before the window shuffles its rows to a single task.
    """
    trip_counts_df = trips_df.groupBy(*TRIP_KEY, "file_name").agg(
        count("*").alias("rows")
    )
    trip_window = Window.partitionBy(*TRIP_KEY).orderBy(
        substring_index("file_name", "_", -1), "file_name"
    )
    return (
        trip_counts_df.withColumn("is_new", row_number().over(trip_window) == 1)
        .groupBy("file_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(col("rows") - 1).alias("repeated_rows"),
            count_if(~col("is_new")).alias("redelivered_trips"),
            count_if("is_new").alias("new_trips"),
        )
    )


def _describe_source_field(field: StructField | None) -> tuple[str | None, str | None]:
    if field is None:
        return None, None
    categories = (
        category
        for category, types in _TYPE_CATEGORIES.items()
        if isinstance(field.dataType, types)
    )
    return field.name.strip().lower(), next(categories, field.dataType.typeName())


def _count_missing_values(df: DataFrame) -> DataFrame:
    source_fields = resolve_columns(df.schema)
    count_exprs = [
        (count("*") - _count_non_missing_values(source_fields.get(column))).alias(
            column
        )
        for column in SOURCE_SCHEMA.names
    ]
    path_counts_df = df.groupBy(col(SOURCE_PATH_COLUMN).alias("_path")).agg(
        *count_exprs
    )
    with_file_name_df = path_counts_df.withColumn(
        "file_name", extract_file_name("_path")
    )
    return with_file_name_df.unpivot(
        "file_name", SOURCE_SCHEMA.names, "column_name", "missing_rows"
    )


def _count_non_missing_values(field: StructField | None) -> Column:
    if field is None:
        return lit(0)
    value = quoted_col(field.name)
    return count(
        nan_to_null(value)
        if isinstance(field.dataType, DoubleType | FloatType)
        else value
    )
