"""Test model accuracy on held-out trips."""

from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest

from farelane.models import classification, queries, regression
from farelane.models.anomalies import score_trips
from farelane.models.completeness import estimate_final_trip_counts
from farelane.models.forecast import forecast_pickups
from farelane.models.rhythms import cluster_zones
from farelane.periods import RunWindow
from farelane.plans.expected_sql import STAGED_TRIPS
from farelane.session import materialize
from tests.builders import JANUARY, at, raw_frame, staged_frame, make_trip
from tests.compare import duck, values

NEW_MONTH = "2022-04-01"
NULL_FIELDS = dict.fromkeys(
    ["pu_location_id", "do_location_id", "payment_type", "rate_code_id", "tip_amount"]
)
EDGE_CASE_TRIPS = [
    make_trip(**NULL_FIELDS),
    make_trip(seconds=0, trip_distance=0.0, fare_amount=0.0),
    make_trip(seconds=10**8, trip_distance=float("inf"), fare_amount=1e300),
    make_trip(
        "2022-01-09 03:00",
        pu_location_id=5,
        do_location_id=999,
        payment_type=4,
        taxi_type="shuttle",
    ),
]


def make_metered_trips(count: int) -> list[dict]:
    """Generate trips with known fares: a flat 50 from the airport, otherwise 3 plus 2 per mile and 0.5 per minute."""
    rng, trips = Random(7), []
    for index in range(count):
        miles = rng.randint(5, 90) / 10
        minutes = round(miles * rng.uniform(3.5, 4.5))
        payment_type = rng.choice([1, 2])
        flat_fare = {"pu_location_id": 3, "rate_code_id": 2, "fare_amount": 50.0}
        fare = (
            flat_fare
            if rng.random() < 0.2
            else {"fare_amount": 3 + 2 * miles + minutes / 2}
        )
        payment = {
            "payment_type": payment_type,
            "tip_amount": 2.0 if payment_type == 1 else 0.0,
        }
        trips.append(
            make_trip(
                at("2022-01-03", hours=index),
                60 * minutes,
                trip_distance=miles,
                **fare,
                **payment,
            )
        )
    return trips


@pytest.fixture(scope="module")
def metered(spark):
    return materialize(staged_frame(spark, make_metered_trips(400)), "metered")


@pytest.fixture(scope="module")
def sample(data_dir) -> pd.DataFrame:
    return duck(data_dir).sql(STAGED_TRIPS).df()


@pytest.mark.parametrize(
    ("query", "actual", "predicted", "error_ratio"),
    [
        (queries.fare_model, "fare_amount", "expected_fare", 0.4),
        (queries.duration_model, "trip_duration_minutes", "predicted_minutes", 0.5),
    ],
)
def test_regressions_beat_median_baseline_on_holdout(
    spark, data_dir, sample, query, actual, predicted, error_ratio
):
    scored = query(spark, data_dir).toPandas()
    is_holdout = sample.pickup_datetime >= NEW_MONTH
    assert len(scored) == is_holdout.sum()
    assert np.isfinite(scored[predicted]).all() and (scored[predicted] >= 0).all()
    baseline_error = (
        (scored[actual] - sample[actual][~is_holdout].median()).abs().median()
    )
    assert (
        scored[actual] - scored[predicted]
    ).abs().median() <= error_ratio * baseline_error


def test_tip_probabilities_have_high_auc_and_are_calibrated(spark, data_dir, sample):
    scored = queries.tip_model(spark, data_dir).toPandas()
    assert len(scored) == (sample.pickup_datetime >= NEW_MONTH).sum()
    assert scored.tip_probability.between(0, 1).all()
    labelled = scored.dropna(subset="tipped")
    tipped = labelled.tipped.astype(bool)
    roc_auc = (
        labelled.tip_probability.rank()[tipped].mean() - (tipped.sum() + 1) / 2
    ) / (~tipped).sum()
    assert roc_auc >= 0.8
    assert labelled.tip_probability.mean() == pytest.approx(tipped.mean(), abs=0.06)


def test_rate_code_imputation_beats_majority_class_baseline(spark, data_dir, sample):
    scored = queries.rate_code_imputation(spark, data_dir).toPandas()
    train_df = sample[
        (sample.pickup_datetime < NEW_MONTH)
        & (sample.rate_code_name.fillna("unknown") != "unknown")
    ]
    assert len(scored) == len(sample) - len(train_df)
    assert scored.predicted_rate_code_id.isin(train_df.rate_code_id).all()
    labelled = scored[scored.rate_known]
    baseline_errors = (labelled.rate_code_id != train_df.rate_code_id.mode()[0]).sum()
    assert (
        labelled.rate_code_id != labelled.predicted_rate_code_id
    ).sum() <= 0.6 * baseline_errors


@pytest.mark.parametrize(
    ("fit", "forbidden", "output", "expected"),
    [
        (
            regression.fit_fare_model,
            ["fare_amount", "tolls_amount"],
            "expected_fare",
            23,
        ),
        (
            regression.fit_duration_model,
            ["fare_amount", "trip_duration_minutes"],
            "predicted_minutes",
            20,
        ),
        (classification.fit_tip_model, [], "tip_probability", 1),
        (
            classification.fit_rate_model,
            ["rate_code_id", "rate_code_name"],
            "predicted_rate_code_id",
            1,
        ),
    ],
)
def test_models_learn_known_rule_and_score_edge_cases(
    spark, metered, fit, forbidden, output, expected
):
    typical_trip = make_trip(
        seconds=1200, trip_distance=5.0, fare_amount=23.0, vendor_id=1
    )
    input_df = staged_frame(spark, [typical_trip, *EDGE_CASE_TRIPS]).drop(
        "tip_amount", "total_amount", *forbidden
    )
    typical_score, *edge_scores = (
        value
        for _, value in values(fit(metered).transform(input_df), "vendor_id", output)
    )
    assert typical_score == pytest.approx(expected, rel=0.1)
    assert len(edge_scores) == len(EDGE_CASE_TRIPS) and all(
        0 <= value < 1000 for value in edge_scores
    )


def test_fit_rejects_empty_training_data(spark):
    with pytest.raises(ValueError, match="no trips to learn from"):
        regression.fit_fare_model(staged_frame(spark, []))


def test_zones_are_assigned_to_nearest_centroid(spark, data_dir, sample):
    trips = sample[sample.pickup_zone.notna()]
    hour_buckets = trips.pickup_datetime.dt.hour + 24 * (
        trips.pickup_datetime.dt.weekday >= 5
    )
    counts = pd.crosstab(trips.pu_location_id.astype(int), hour_buckets).loc[
        lambda df: df.sum(axis=1) >= 10
    ]
    result = (
        queries.zone_demand_clusters(spark, data_dir)
        .toPandas()
        .set_index("location_id")
        .sort_index()
    )
    assert result.trip_count.to_dict() == counts.sum(axis=1).to_dict()

    profiles = counts.div(result.trip_count, axis=0)
    centroids = profiles.groupby(result.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert len(centroids) == 4
    assert list(result.cluster_id.drop_duplicates().index) == list(centroids.index)
    np.testing.assert_allclose(result.centre_distance, distances.min(axis=1), atol=1e-9)


def test_cluster_count_is_capped_by_distinct_demand_profiles(spark, lookups):
    hour_by_zone = {1: 8, 2: 8, 3: 22}
    trips = [
        make_trip(at("2022-01-10", hours=hour), duration, pu_location_id=zone)
        for zone, hour in hour_by_zone.items()
        for duration in range(10 + zone)
    ]
    result = cluster_zones(
        staged_frame(spark, [*trips, make_trip(pu_location_id=4)]), lookups.zones
    )
    assert values(result) == [(1, 11, 1, 0.0), (2, 12, 1, 0.0), (3, 13, 3, 0.0)]


def test_forecast_is_competitive_with_mean_and_seasonal_naive_baselines(
    spark, data_dir, sample
):
    forecast = (
        queries.demand_forecast(spark, data_dir)
        .toPandas()
        .pivot(index="location_id", columns="trip_date")
    )
    counts = pd.crosstab(sample.pu_location_id, sample.pickup_datetime.dt.normalize())
    counts = counts.reindex(
        index=forecast.index,
        columns=pd.date_range("2022-01-01", "2022-04-30"),
        fill_value=0,
    )
    train, holdout = np.hsplit(counts.to_numpy(), [-14])
    assert (forecast["actual_trips"].to_numpy() == holdout).all()
    predictions = (
        forecast["predicted_trips"].to_numpy(),
        train.mean(axis=1, keepdims=True),
        np.tile(train[:, -7:], 2),
    )
    model_sse, mean_baseline_sse, seasonal_baseline_sse = (
        ((pred - holdout) ** 2).sum() for pred in predictions
    )
    assert model_sse <= min(
        1.1 * mean_baseline_sse, max(seasonal_baseline_sse, 0.15 * mean_baseline_sse)
    )


def test_forecast_ignores_outliers_and_future_data(spark, lookups):
    counts = dict.fromkeys(range(1, 29), 4) | {9: 0, 17: 60, 29: 50}
    trips = [
        make_trip(date(2022, 1, day), duration)
        for day, count in counts.items()
        for duration in range(count)
    ]
    training = RunWindow.of("2022-01-01", "2022-01-29")
    horizon = RunWindow.of_day("2022-01-29")
    forecast = forecast_pickups(
        staged_frame(spark, trips), lookups.zones, training, horizon
    )
    assert values(forecast, "actual_trips", "predicted_trips") == [(0, 0.0)] * 4 + [
        (50, pytest.approx(4))
    ]


def test_estimated_trip_counts_are_exact_with_constant_lag_distribution(spark):
    trips = [
        make_trip(date(2022, 1, day), duration, extracted_at=date(2022, 1, day + lag))
        for day in range(1, 21)
        for duration, lag in enumerate([1, 1, 1, 2, 9])
    ]
    raw_df = raw_frame(
        spark,
        [
            *trips,
            *trips,
            make_trip(None),
            make_trip("2003-01-01", extracted_at="2022-01-05"),
        ],
    )
    result = estimate_final_trip_counts(
        raw_df, RunWindow.of("2022-01-18", "2022-02-01"), date(2022, 1, 20)
    )
    assert [row[1:] for row in values(result)] == [
        (4, 5, 0.8, 5),
        (3, 5, 0.6, 5),
        (0, 5, 0, 5),
    ]
    assert values(
        estimate_final_trip_counts(raw_df.limit(0), JANUARY, date(2022, 1, 1)),
        "expected_trips",
    ) == [0]


@pytest.mark.parametrize("start", ["2022-01-01", "2022-04-01"])
def test_estimated_trip_counts_cover_most_late_arrivals_on_sample_data(
    spark, data_dir, start
):
    window = RunWindow.of(start, "2022-05-01")
    result = queries.late_trip_forecast(spark, data_dir, window).toPandas()
    assert (
        list(result.trip_date) == window.days
        and (result.expected_trips >= result.known_trips).all()
    )
    missing, error = (
        (result.actual_trips - result[column]).sum()
        for column in ("known_trips", "expected_trips")
    )
    assert abs(error) < missing / 2
    assert result.expected_trips.iloc[-1] == pytest.approx(
        result.actual_trips.iloc[-1], rel=0.35
    )


def test_injected_anomalies_score_highest_and_report_main_cause(spark):
    anomalies = [
        make_trip(seconds=240, trip_distance=1.0, fare_amount=700.0),
        make_trip(seconds=300, trip_distance=900.0, fare_amount=8.0),
        make_trip(seconds=80_000, trip_distance=2.0, fare_amount=11.0),
    ]
    scored = score_trips(
        materialize(
            staged_frame(
                spark, [*make_metered_trips(200), *anomalies, EDGE_CASE_TRIPS[0]]
            ),
            "planted",
        )
    )
    ranked = values(scored, "anomaly_score", "main_cause", "fare_amount")
    assert len(ranked) == 204 and np.isfinite([row[0] for row in ranked]).all()
    top_anomalies = {row[1:] for row in ranked[-3:]}
    assert top_anomalies == {
        ("fare_amount", 700.0),
        ("trip_distance", 8.0),
        ("trip_duration_minutes", 11.0),
    }


def test_every_sample_trip_gets_an_anomaly_score(spark, data_dir, sample):
    scores = queries.trip_anomaly_scores(spark, data_dir).toPandas()
    assert len(scores) == len(sample) and np.isfinite(scores.anomaly_score).all()
    assert scores.anomaly_score[
        scores.fare_amount > 500
    ].median() > scores.anomaly_score.quantile(0.95)
