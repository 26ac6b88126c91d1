"""Test skew-resistant operators against brute force on data concentrated around boundary values."""

from collections import Counter, defaultdict
from datetime import timedelta
from math import ceil
from random import Random
from statistics import median

import pytest

from farelane.operators.combine import join_null_safe
from farelane.operators.distribution import (
    quantile_position,
    exact_median,
    exact_quantiles,
)
from farelane.operators.timeline import (
    compute_daily_peak_concurrency,
    compute_time_to_next_event,
)
from farelane.periods import RunWindow
from farelane.quality.drift import compute_monthly_drift
from farelane.schemas import BOOLEAN, INTEGER, DOUBLE, TEXT, TIMESTAMP
from tests.builders import at, make_frame
from tests.compare import values


def random_time_near_quarter_hour(rng: Random, num_intervals: int):
    return at(
        "2022-03-12",
        minutes=15 * rng.randrange(num_intervals),
        microseconds=rng.choice([-1, 0, 0, 1]),
    )


def test_null_keys_match_in_full_join(spark):
    left = make_frame(spark, [(None, "a"), (1, "b")], key=INTEGER, left=TEXT)
    right = make_frame(spark, [(None, "c"), (2, "d")], key=INTEGER, right=TEXT)
    assert values(join_null_safe(left, right, ["key"], "full")) == [
        (1, "b", None),
        (2, None, "d"),
        (None, "a", "c"),
    ]


def test_exact_quantiles(spark):
    rng = Random(3)
    groups = {
        None: [rng.choice([-5.0, 0.0, -0.0, 7.0, 7.01, None]) for _ in range(101)],
        1: [rng.lognormvariate(0, 5) * rng.choice([-1, 1]) for _ in range(1000)],
        2: [10 + rng.random() / 100 for _ in range(200)],
        3: [4.0],
        4: [1.0, 1e300, float("inf")],
    }
    samples = [(key, value) for key, group in groups.items() for value in group]
    df = make_frame(spark, [*samples, (5, None)], key=INTEGER, value=DOUBLE)
    non_null_groups = {
        key: sorted(value for value in group if value is not None)
        for key, group in groups.items()
    }

    percentiles = (1, 50, 99, 100)
    result = exact_quantiles(
        df,
        ["key"],
        "value",
        {f"p{pct}": quantile_position(pct, 100) for pct in percentiles},
    )
    expected = {
        key: (
            len(groups[key]),
            *(
                sorted_values[ceil(len(sorted_values) * pct / 100) - 1]
                for pct in percentiles
            ),
        )
        for key, sorted_values in non_null_groups.items()
    }
    assert {row[0]: row[1:] for row in values(result)} == expected | {
        5: (1, None, None, None, None)
    }
    medians = dict(values(exact_median(df, ["key"], "value"), "key", "median"))
    assert medians == {
        key: median(sorted_values) for key, sorted_values in non_null_groups.items()
    } | {5: None}


def test_drift_equals_ks_statistic_between_consecutive_months(spark):
    rng = Random(4)
    fares = {
        month: [rng.randint(990, 1010 + month) / 100 for _ in range(40 * month)]
        for month in (1, 2, 4)
    }
    fares[5] = fares[4] * 2
    trips = [
        ("yellow", at(f"2022-0{month}-03"), fare)
        for month, group in fares.items()
        for fare in group
    ]
    df = make_frame(
        spark, trips, taxi_type=TEXT, pickup_datetime=TIMESTAMP, fare_amount=DOUBLE
    )

    def empirical_cdf(month, threshold):
        return sum(fare <= threshold for fare in fares[month]) / len(fares[month])

    ks_statistic = max(
        abs(empirical_cdf(1, fare) - empirical_cdf(2, fare))
        for fare in fares[1] + fares[2]
    )
    result = values(compute_monthly_drift(df, ["fare_amount"]), "pickup_month", "drift")
    assert {month.month: drift for month, drift in result} == pytest.approx(
        {2: ks_statistic, 5: 0.0}
    )


def test_time_to_next_event(spark):
    rng, horizon = Random(5), timedelta(hours=1)
    keys = rng.choices([1, 2, None], k=900)
    events = [
        (key, random_time_near_quarter_hour(rng, 200), rng.random() < 0.2)
        for key in keys
    ]

    def compute_wait(key, start):
        gaps = [
            time - start
            for other_key, time, is_target in events
            if is_target and other_key == key and time > start
        ]
        return min(gaps).total_seconds() if gaps and min(gaps) <= horizon else None

    counts = Counter((key, time) for key, time, is_target in events if not is_target)
    df = make_frame(spark, events, key=INTEGER, time=TIMESTAMP, target=BOOLEAN)
    result = compute_time_to_next_event(df, ["key"], "time", "target", horizon)
    assert Counter(values(result)) == Counter(
        (*event, count, compute_wait(*event)) for event, count in counts.items()
    )


def test_daily_peak_concurrency(spark):
    rng = Random(6)
    window = RunWindow.of("2022-03-13", "2022-03-20")
    starts = [random_time_near_quarter_hour(rng, 400) for _ in range(300)]
    intervals = [
        (rng.choice([1, 2]), start, at(start, minutes=rng.choice([0, 15, 30, 600])))
        for start in starts
    ]
    intervals += [
        (3, at("2022-03-14 12:00"), at("2022-03-17")),
        (3, at("2022-03-18 12:00"), at("2071-01-01")),
    ]

    candidates = defaultdict(list)
    for key in (1, 2, 3):
        for timestamp in {start for _, start, _ in intervals}.union(
            map(at, window.days)
        ):
            concurrency = sum(
                other_key == key and start <= timestamp < end
                for other_key, start, end in intervals
            )
            if concurrency and timestamp.date() in window.days:
                candidates[key, timestamp.date()].append((-concurrency, timestamp))
    expected = [
        (*group_key, -min(samples)[0], min(samples)[1])
        for group_key, samples in sorted(candidates.items())
    ]
    df = make_frame(spark, intervals, key=INTEGER, start=TIMESTAMP, end=TIMESTAMP)
    assert (
        values(compute_daily_peak_concurrency(df, ["key"], "start", "end", window))
        == expected
    )
