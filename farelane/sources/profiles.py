"""Read landed player profiles: JSON Lines records that each wrap one raw response from the profile source."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline_outer,
    isnotnull,
    lit,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from farelane.functions.times import EPOCH, MICROS_PER_SECOND, from_epoch_micros
from farelane.schemas import INTEGER, PLAYER, PROFILE_RECORD, TEXT, TIMESTAMP, schema

# Malformed lines are preserved in the corrupt record column, ``unreadable_line``.
LANDED_RECORD_SCHEMA = schema(PROFILE_RECORD, unreadable_line=TEXT)
LANDED_READ_OPTIONS = {"columnNameOfCorruptRecord": "unreadable_line"}

_PAYLOAD_SCHEMA = schema(
    **{
        field.name: INTEGER if field.dataType == TIMESTAMP else field.dataType
        for field in PLAYER
    }
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_EPOCH_SECONDS_RANGE = [
    int((bound - EPOCH).total_seconds())
    for bound in (datetime(1, 1, 1), datetime(9999, 12, 31))
]


def read_records(spark: SparkSession, directory: str) -> DataFrame:
    return (
        spark.read.options(**LANDED_READ_OPTIONS)
        .schema(LANDED_RECORD_SCHEMA)
        .json(directory)
    )


def parse_profiles(records_df: DataFrame) -> DataFrame:
    """Return one typed row per record whose payload is a single complete JSON object with an integer ``player_id``.

    A field with the wrong type becomes null without affecting the other fields.
    """
    valid_df = _with_profile(records_df).filter(_is_valid_profile())
    return valid_df.select(
        "fetch_id",
        "fetched_at",
        *(_extract_field(name).alias(name) for name in PLAYER.names)
    )


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the records that :func:`parse_profiles` rejects, unchanged."""
    return (
        _with_profile(records_df)
        .filter(~_is_valid_profile())
        .select(*records_df.columns)
    )


def _with_profile(records_df: DataFrame) -> DataFrame:
    # Spark ignores content after the first JSON value, so parse the payload between two sentinels. Anything other than
    # exactly one value shifts a sentinel. Sentinels contain the payload's own hash, so a payload cannot forge one.
    sentinel = concat(lit('{"seal":'), xxhash64("payload"), lit("}"))
    wrapped = concat(
        lit('{"objects":['),
        sentinel,
        lit(","),
        "payload",
        lit(","),
        sentinel,
        lit("]}"),
    )
    parsed = from_json(
        wrapped,
        schema(objects=ArrayType(schema(_PAYLOAD_SCHEMA, seal=INTEGER))),
        _STRICT_JSON_OPTIONS,
    )
    # Use a generator to parse once per row; with a plain column, each pushed-down filter would repeat the parse.
    return records_df.select("*", inline_outer(array(parsed))).withColumn(
        "profile", get("objects", 1)
    )


def _is_valid_profile() -> Column:
    has_start_sentinel, has_end_sentinel = (
        get("objects", index)["seal"] == xxhash64("payload") for index in (0, 2)
    )
    return coalesce(
        has_start_sentinel
        & has_end_sentinel
        & (size("objects") == 3)
        & isnotnull("profile.player_id"),
        lit(False),
    )


def _extract_field(name: str) -> Column:
    value = col("profile")[name]
    if PLAYER[name].dataType != TIMESTAMP:
        return value
    return when(
        value.between(*_EPOCH_SECONDS_RANGE),
        from_epoch_micros(value * MICROS_PER_SECOND),
    )
