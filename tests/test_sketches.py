"""Check sketch estimates and samples against exact counts, within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import sqrt
from statistics import fmean

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from farelane.plans.expected_sql import (
    TRIP_KEY_SQL,
    PICKUP_MONTH,
    STAGED_TRIPS,
    fill_null_boroughs_sql,
)
from farelane.schemas import TRIP_KEY
from farelane.sketches import cardinality, queries
from farelane.sketches.frequency import approximate_quantiles, find_frequent_keys
from farelane.sketches.membership import BloomFilter
from farelane.sketches.sampling import stratified_sample
from tests.builders import NAN, raw_frame, make_trip
from tests.compare import duck, values

# Pairs of raw rows whose trip keys must compare equal.
EQUAL_KEYS = [
    (make_trip(fare_amount=None), make_trip(fare_amount=NAN)),
    (make_trip(fare_amount=0.0), make_trip(fare_amount=-0.0)),
    (make_trip(pu_location_id=None, do_location_id=1),) * 2,
    (make_trip(pu_location_id=1, do_location_id=None),) * 2,
]


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def group_sql_rows(data_dir: str, sql: str, width: int) -> dict[tuple, list[tuple]]:
    """Run the query in DuckDB and group its rows by the first ``width`` columns."""
    groups = defaultdict(list)
    for row in duck(data_dir).sql(sql).fetchall():
        groups[row[:width]].append(row[width:])
    return groups


def test_sketches_normalize_nulls_nans_and_signed_zeros_in_keys(spark):
    left_df, right_df = (raw_frame(spark, rows) for rows in zip(*EQUAL_KEYS))
    combined_df = left_df.union(right_df)
    assert values(
        cardinality.distinct_trips_per_month(combined_df), "row_count", "distinct_trips"
    ) == [(8, 4)]
    assert (
        values(find_frequent_keys(combined_df, TRIP_KEY, 0.2), "estimated_rows")
        == [2] * 4
    )
    assert (
        values(BloomFilter.build(left_df, TRIP_KEY).screen(right_df), "maybe_seen")
        == [True] * 4
    )


def test_approx_distinct_trips_within_tolerance(spark, data_dir):
    groups = group_sql_rows(
        data_dir, f"SELECT taxi_type, {PICKUP_MONTH}, {TRIP_KEY_SQL} FROM raw_trips", 2
    )
    actual = {
        row[:2]: row[2:]
        for row in values(queries.approx_distinct_trips(spark, data_dir))
    }
    assert actual == {
        group: (len(keys), approx_count(len(set(keys))))
        for group, keys in groups.items()
    }


def test_high_cardinality_estimate_ignores_duplicates_and_row_order(spark):
    trips_df = raw_frame(spark, [make_trip()]).withColumn(
        "pu_location_id", explode(sequence(lit(1), lit(200_000)))
    )
    baseline_df, duplicated_df = (
        cardinality.distinct_trips_per_month(df)
        for df in (trips_df, trips_df.union(trips_df).repartition(7))
    )
    assert (
        values(baseline_df, "distinct_trips")
        == values(duplicated_df, "distinct_trips")
        == [approx_count(200_000)]
    )


def test_approx_rolling_trips_within_tolerance(spark, data_dir):
    groups = group_sql_rows(
        data_dir, f"SELECT extracted_at::DATE, {TRIP_KEY_SQL} FROM raw_trips", 1
    )
    keys_by_day = {day: keys for (day,), keys in groups.items()}

    def count_trips(end_date, num_days):
        return approx_count(
            len(
                set().union(
                    *(
                        keys
                        for day, keys in keys_by_day.items()
                        if 0 <= (end_date - day).days < num_days
                    )
                )
            )
        )

    expected = [
        (
            day,
            len(keys_by_day[day]),
            count_trips(day, 1),
            count_trips(day, 7),
            count_trips(day, 10**6),
        )
        for day in sorted(keys_by_day)
    ]
    assert values(queries.approx_rolling_trips(spark, data_dir)) == expected


def test_daily_sketches_update_incrementally(spark, warehouse):
    for day, durations in (
        ("02-01", [1, 2]),
        ("02-07", [2, 3]),
        ("02-08", [4]),
        ("02-08", [4]),
        ("05-01", [1, 5]),
    ):
        batch_df = raw_frame(
            spark,
            [
                make_trip(seconds=duration, extracted_at=f"2022-{day}")
                for duration in durations
            ],
        )
        cardinality.update_daily_sketches(warehouse, batch_df)
    rolling_df = cardinality.rolling_distinct_trips(
        warehouse[cardinality.DAILY_SKETCHES].read()
    )
    assert [row[1:] for row in values(rolling_df)] == [
        (2, 2, 2, 2),
        (2, 2, 3, 3),
        (1, 1, 3, 4),
        (2, 2, 2, 5),
    ]


def test_daily_sketches_merge_batches_for_same_day(spark, warehouse):
    for durations in (range(60), range(60, 100), range(60)):
        cardinality.update_daily_sketches(
            warehouse,
            raw_frame(spark, [make_trip(seconds=duration) for duration in durations]),
        )
    rolling_df = cardinality.rolling_distinct_trips(
        warehouse[cardinality.DAILY_SKETCHES].read()
    )
    assert values(rolling_df, "row_count", "trips_day") == [(100, 100)]


def test_approx_quantiles_within_rank_error_bound(spark, data_dir):
    trips_pdf = duck(data_dir).sql(fill_null_boroughs_sql(STAGED_TRIPS)).df()
    actual = values(queries.approx_fare_quantiles(spark, data_dir))
    assert len(actual) == 4 * trips_pdf.pickup_borough.nunique()
    for borough, column, count, *estimates in actual:
        sorted_values = sorted(
            trips_pdf[column][trips_pdf.pickup_borough == borough].dropna()
        )
        assert count == len(sorted_values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(sorted_values, estimate) + 1
            max_rank = bisect_right(sorted_values, estimate)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_approx_quantiles_handle_large_group_and_all_null_column(spark):
    df = spark.range(1, 1_000_001, numPartitions=16).select(
        lit("all").alias("key"),
        col("id").cast("double").alias("rank"),
        lit(None).cast("double").alias("none"),
    )
    null_stats, rank_stats = (
        row[2:] for row in values(approximate_quantiles(df, ["key"], ["rank", "none"]))
    )
    assert null_stats == (0, None, None, None)
    assert rank_stats == pytest.approx(
        (1_000_000, 500_000, 900_000, 990_000), abs=5_000
    )


def test_hot_keys_match_exact_counts_above_threshold(spark, data_dir):
    counts = Counter(
        duck(data_dir).sql(f"SELECT {TRIP_KEY_SQL} FROM raw_trips").fetchall()
    )
    threshold = counts.total() / 1000
    hot_key_counts = {key: count for key, count in counts.items() if count > threshold}
    assert (
        {
            row[:5]: row[5]
            for row in values(queries.approx_hot_trip_keys(spark, data_dir))
        }
        == hot_key_counts
        != {}
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    keys = group_sql_rows(
        data_dir,
        f"SELECT extracted_at < '2022-04-01', {TRIP_KEY_SQL} FROM raw_trips",
        1,
    )
    seen_keys = set(keys[True,])
    incoming_counts = Counter(keys[False,])
    actual = values(queries.screen_seen_trips(spark, data_dir))
    assert {row[:5]: row[5] for row in actual} == incoming_counts
    maybe_seen_keys = {row[:5] for row in actual if row[6]}
    assert maybe_seen_keys >= seen_keys & incoming_counts.keys()
    assert (
        len(maybe_seen_keys - seen_keys)
        <= 0.01 * len(incoming_counts.keys() - seen_keys) + 5
    )


def test_audit_sample_is_uniform_within_strata_and_weighted(spark, data_dir):
    trips_sql = f"SELECT {PICKUP_MONTH}, taxi_type, pickup_borough, {TRIP_KEY_SQL} FROM ({fill_null_boroughs_sql(STAGED_TRIPS)})"
    strata = group_sql_rows(data_dir, f"{trips_sql} ORDER BY ALL", 3)
    sample = values(queries.audit_sample(spark, data_dir))
    assert Counter(row[5:] for row in set(sample)) == {
        (*stratum, len(keys), len(keys) / min(len(keys), 25)): min(len(keys), 25)
        for stratum, keys in strata.items()
    }
    ranks = [(strata[row[5:8]].index(row[:5]) + 0.5) / row[8] for row in sample]
    assert fmean(ranks) == pytest.approx(0.5, abs=1.5 / sqrt(len(sample)))


def test_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(500).withColumn("stratum", when(col("id") > 9, "large"))

    def draw_sample(population_df, seed):
        return values(
            stratified_sample(population_df, ["stratum"], ["id"], 5, seed),
            "id",
            "weight",
        )

    assert draw_sample(df, 1) == draw_sample(df.repartition(3), 1) != draw_sample(df, 2)
    assert sum(weight for _, weight in draw_sample(df, 1)) == 500
