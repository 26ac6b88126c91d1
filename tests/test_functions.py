from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import col

from farelane.functions.amounts import exact_sum, rounded_mean
from farelane.functions.coerce import coerce
from farelane.functions.nulls import key_hash
from farelane.functions.text import normalize_name
from farelane.functions.times import duration_minutes, epoch_micros, from_epoch_micros
from farelane.schemas import INTEGER, DOUBLE, TEXT, TIMESTAMP
from tests.builders import NAN, at, make_frame
from tests.compare import values


def assert_converts(spark, source_type, target_type, cases: dict) -> None:
    df = make_frame(spark, enumerate(cases), index=INTEGER, value=source_type)
    converted = values(
        df.select("index", coerce(col("value"), source_type, target_type))
    )
    assert dict(zip(cases, (value for _, value in converted))) == cases


def test_coerces_strings_to_timestamps(spark):
    # The malformed values are synthetic.
    invalid = [
        "",
        " ",
        "2022",
        "2022-01-10",
        "2022-02-30 10:00:00",
        "2022-01-10 24:10:00",
        "10/01/2022 08:00",
        "now",
    ]
    cases = {
        "2022-01-10 23:30:00": at("2022-01-10 23:30"),
        " 2022-01-10T23:30:00.250 ": at("2022-01-10 23:30:00.250"),
        "2022-01-10T23:30:00Z": at("2022-01-10 23:30"),
        "2022-01-10 23:30:00-05:00": at("2022-01-11 04:30"),
        "2022-01-10T23:30+0530": at("2022-01-10 18:00"),
        "2022-03-13 02:30:00": at("2022-03-13 02:30"),
    }
    assert_converts(spark, TEXT, TIMESTAMP, cases | dict.fromkeys([None, *invalid]))


def test_coerces_strings_to_doubles(spark):
    invalid = [
        "",
        "NaN",
        "Infinity",
        "1e999",
        "12,50",
        "$7.00",
        "1d",
        "0x10",
        "1 2",
        ".",
    ]
    cases = {"3": 3.0, " 3 ": 3.0, "+3": 3.0, "-.5": -0.5, "1.25000000e+01": 12.5}
    assert_converts(spark, TEXT, DOUBLE, cases | dict.fromkeys(invalid))


def test_coerces_strings_to_integers_only_if_integral_and_in_range(spark):
    cases = {
        "1.0": 1,
        " +3 ": 3,
        "1e2": 100,
        "-0": 0,
        "9223372036854775807": 2**63 - 1,
        "3.00000000e+00": 3,
    }
    invalid = ["1.5", "9223372036854775808", "1e30", "1e-30", "1e99999999999", "x", ""]
    assert_converts(spark, TEXT, INTEGER, cases | dict.fromkeys(invalid))


def test_coerces_doubles_to_integers_only_if_integral_and_in_range(spark):
    assert_converts(
        spark,
        DOUBLE,
        INTEGER,
        {2.0: 2, 1.5: None, NAN: None, float("inf"): None, 1e30: None},
    )


def test_sums_and_rounded_means_match_decimal_arithmetic(spark):
    rng = Random(1)
    groups = [[100, 101], [-100, -101], [10, 20, -30]]
    groups += [
        [rng.randint(-9999, 9999) for _ in range(rng.choice([2, 4, 7]))]
        for _ in range(500)
    ]
    amounts = [
        (index, cents / 100) for index, group in enumerate(groups) for cents in group
    ]
    df = make_frame(spark, amounts, index=INTEGER, amount=DOUBLE)
    expected = [
        (
            index,
            sum(group) / 100,
            int((Decimal(sum(group)) / len(group)).quantize(1, ROUND_HALF_UP)) / 100,
        )
        for index, group in enumerate(groups)
    ]
    assert (
        values(df.groupBy("index").agg(exact_sum("amount"), rounded_mean("amount")))
        == expected
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_sum_near_one_trillion_is_exact_to_the_cent(spark, partitions):
    count = 2_000_000
    amounts = spark.range(count, numPartitions=partitions).selectExpr(
        "(44000001 + id) / 100 AS amount"
    )
    assert (
        amounts.agg(exact_sum("amount")).first()[0]
        == (44_000_001 * count + count * (count - 1) // 2) / 100
    )


def test_exact_sum_does_not_round_inputs(spark):
    df = make_frame(
        spark,
        [(1, 1e-9), (1, 2e-9), (2, 1.005), (3, float("inf"))],
        group=INTEGER,
        amount=DOUBLE,
    )
    totals = values(
        df.groupBy("group").agg(exact_sum("amount"), rounded_mean("amount"))
    )
    tiny, half_cent, infinite = (row[1:] for row in totals)
    assert (tiny, half_cent, infinite) == (
        (pytest.approx(3e-9), 0),
        (1.005, 1.01),
        (float("inf"),) * 2,
    )


def test_durations_count_whole_seconds_and_ignore_daylight_saving(spark):
    intervals = [
        ("2022-01-10 00:00:00.9", "2022-01-10 00:00:02.1"),
        ("2022-01-10 00:00:00", "2022-01-10 00:01:40"),
        ("2022-03-13 01:30:00", "2022-03-13 03:30:00"),
    ]
    df = make_frame(
        spark,
        [tuple(map(at, interval)) for interval in intervals],
        start=TIMESTAMP,
        end=TIMESTAMP,
    )
    assert values(df.select(duration_minutes("start", "end"))) == [0.02, 1.67, 120.0]


def test_epoch_microseconds_round_trip(spark):
    timestamps = [
        datetime(1900, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2071, 6, 1, 0, 0, 0, 1),
    ]
    df = make_frame(spark, zip(timestamps), moment=TIMESTAMP)
    assert values(df.select(from_epoch_micros(epoch_micros("moment")))) == timestamps


def test_key_hash_distinguishes_null_positions(spark):
    df = make_frame(
        spark,
        [(1, None), (None, 1), (None, None), (1, 1), (1, None)],
        a=INTEGER,
        b=INTEGER,
    )
    assert len(set(values(df.select(key_hash(["a", "b"]))))) == 4


def test_normalize_name_preserves_accents_and_non_breaking_spaces(spark):
    names = ["Zoë  Vale", "\tZOË\r\nVALE ", "Zoe Vale", "Zoe Vale"]
    normalized = values(
        make_frame(spark, zip(names), name=TEXT).select(normalize_name("name"))
    )
    assert normalized == ["zoe vale", "zoe vale", "zoë vale", "zoë vale"]
