"""Map a source file's column names and types to the standard raw trip schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import IntegralType, StructField, StructType

from farelane.functions import ColumnOrName, quoted_col
from farelane.functions.coerce import coerce, has_fraction, is_present, to_time
from farelane.schemas import INTEGER, RAW_TRIP, TIMESTAMP, drop_fields

# The standard columns read from the source file; taxi_type and extracted_at are run metadata.
SOURCE_SCHEMA = drop_fields(RAW_TRIP, "taxi_type", "extracted_at")

# Lowercase source aliases for standard columns, in order of precedence.
# Columns not listed here are matched by their standard name.
COLUMN_ALIASES = {
    "pickup_datetime": (
        "pickup_datetime",
        "tpep_pickup_datetime",
        "lpep_pickup_datetime",
    ),
    "dropoff_datetime": (
        "dropoff_datetime",
        "tpep_dropoff_datetime",
        "lpep_dropoff_datetime",
    ),
    "pu_location_id": ("pulocationid", "pu_location_id"),
    "do_location_id": ("dolocationid", "do_location_id"),
    "rate_code_id": ("ratecodeid", "rate_code_id"),
    "vendor_id": ("vendorid", "vendor_id"),
}


def resolve_columns(file_schema: StructType) -> dict[str, StructField]:
    """Map each standard column found in ``file_schema`` to its source field.

    Matching ignores case and surrounding whitespace. The first matching alias is used for the whole
    file, even for rows where it is null and a later alias is not.
    """
    fields = {
        field.name.strip().lower(): field for field in reversed(file_schema.fields)
    }
    matches = {
        column: [
            fields[name]
            for name in COLUMN_ALIASES.get(column, [column])
            if name in fields
        ]
        for column in SOURCE_SCHEMA.names
    }
    return {
        column: candidates[0] for column, candidates in matches.items() if candidates
    }


def conform(
    df: DataFrame,
    taxi_type: Column,
    extracted_at: Column,
    *,
    keep: Sequence[ColumnOrName] = (),
    fractions_fail: bool = True,
) -> DataFrame:
    """Select the ``keep`` columns, then the 16 typed raw columns. Missing columns and invalid values become null.

    A fractional value in an integer column suggests that the file's columns are misaligned, so it
    fails the job by default.
    """
    source_fields = resolve_columns(df.schema)
    column_exprs = {"taxi_type": taxi_type, "extracted_at": extracted_at}
    for target in SOURCE_SCHEMA:
        source = source_fields.get(target.name)
        column_exprs[target.name] = (
            _cast_column(source, target, fractions_fail)
            if source
            else lit(None).cast(target.dataType)
        )
    return df.select(
        *keep, *(column_exprs[name].alias(name) for name in RAW_TRIP.names)
    )


def conform_leniently(
    df: DataFrame, taxi_type: Column, extracted_at: Column, keep: Sequence[str]
) -> DataFrame:
    """Like :func:`conform`, but never fail. ``bad_columns`` lists the columns whose invalid values were nulled."""
    source_fields = resolve_columns(df.schema)
    presence_flags = [
        is_present(quoted_col(field.name), field.dataType).alias(f"_had_{name}")
        for name, field in source_fields.items()
    ]
    typed_df = conform(
        df, taxi_type, extracted_at, keep=[*keep, *presence_flags], fractions_fail=False
    )
    invalid_flags = {name: col(f"_had_{name}") & isnull(name) for name in source_fields}
    return typed_df.select(
        *keep,
        *RAW_TRIP.names,
        sum(
            (flag.cast("long") for flag in invalid_flags.values()), lit(0).cast("long")
        ).alias("bad_values"),
        concat_ws(
            ",", *(when(flag, name) for name, flag in invalid_flags.items())
        ).alias("bad_columns"),
    )


def unparsable_time_flags(file_schema: StructType) -> list[Column]:
    """Return a flag for each timestamp column that needs parsing, true where a value is present but unparsable."""
    fields = [
        field
        for name, field in resolve_columns(file_schema).items()
        if RAW_TRIP[name].dataType == TIMESTAMP
    ]
    return [
        is_present(quoted_col(field.name), field.dataType)
        & to_time(quoted_col(field.name), field.dataType).isNull()
        for field in fields
        if field.dataType.typeName() not in ("timestamp", "timestamp_ntz", "date")
    ]


def _cast_column(
    source: StructField, target: StructField, fractions_fail: bool
) -> Column:
    value = quoted_col(source.name)
    converted = coerce(value, source.dataType, target.dataType)
    if (
        not fractions_fail
        or target.dataType != INTEGER
        or isinstance(source.dataType, IntegralType)
    ):
        return converted
    error_message = concat(
        lit(f"fraction in integer column {target.name}: "), value.cast("string")
    )
    return coalesce(
        converted,
        when(has_fraction(value, source.dataType), raise_error(error_message)),
    )
