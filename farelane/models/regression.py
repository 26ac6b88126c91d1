"""Regression models for trip fare and duration."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Interaction, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log

from farelane.models import features

# Staged columns each model requires in addition to the trip key.
_SHARED_INPUTS = (
    "trip_distance",
    "trip_duration_minutes",
    "pickup_service_zone",
    "dropoff_service_zone",
)
FARE_INPUTS = (*_SHARED_INPUTS, "rate_code_name")
DURATION_INPUTS = (*_SHARED_INPUTS, "pickup_borough", "dropoff_borough")


def fit_fare_model(
    staged: DataFrame, limits: features.OutlierLimits = features.OutlierLimits()
) -> PipelineModel:
    """Fit a model that adds ``expected_fare``: a base fare plus per-mile and per-minute prices for each tariff.

    The tariff falls back to the service zone pair when the rate code is unknown. No monetary column is used as a feature.
    """
    stages, examples = features.encode(
        staged.filter(
            f"{limits.sound_distance} AND {limits.sound_duration} AND {limits.sound_fare}"
        ),
        col("fare_amount"),
        {"miles": limits.miles, "minutes": limits.minutes},
        {
            "tariff": f"coalesce(nullif(rate_code_name, 'unknown'), {features.SERVICE_ROUTE})"
        },
        extra=[
            VectorAssembler(inputCols=["miles", "minutes"], outputCol="usage"),
            Interaction(inputCols=["tariff_flags", "usage"], outputCol="tariff_usage"),
        ],
    )
    regression = _fit_robust_regression(examples, error_scales=[10.0, 1.0])
    return PipelineModel(
        [
            *stages,
            regression,
            features.make_sql_transformer(expected_fare="greatest(prediction, 0D)"),
        ]
    )


def fit_duration_model(
    staged: DataFrame, limits: features.OutlierLimits = features.OutlierLimits()
) -> PipelineModel:
    """Fit a model that adds ``predicted_minutes`` from features known at pickup: distance, route and hour.

    The model is linear in log duration, so traffic effects are multiplicative.
    """
    log_distance = f"log1p({limits.planned_miles})"
    stages, examples = features.encode(
        staged.filter(f"{limits.sound_distance} AND {limits.sound_duration}"),
        log("trip_duration_minutes"),
        {"length": log_distance, "length_squared": f"pow({log_distance}, 2)"},
        {
            "hour": features.HOUR_OF_WEEK,
            "services": features.SERVICE_ROUTE,
            "boroughs": features.BOROUGH_ROUTE,
        },
    )
    regression = _fit_robust_regression(examples, error_scales=[0.4])
    return PipelineModel(
        [
            *stages,
            regression,
            features.make_sql_transformer(predicted_minutes="exp(prediction)"),
        ]
    )


def _fit_robust_regression(
    examples: DataFrame, error_scales: list[float]
) -> LinearRegressionModel:
    """Fit a linear model using iteratively reweighted least squares.

    Refits once per error scale, using Cauchy weights to downweight residuals larger than that scale.
    Each fit accumulates the normal equations in a single pass.
    """
    estimator = LinearRegression(weightCol="weight", solver="normal", regParam=1e-3)
    model = estimator.fit(examples.withColumn("weight", col("trips")))
    for scale in error_scales:
        weight = col("trips") / (1 + ((col("label") - col("prediction")) / scale) ** 2)
        model = estimator.fit(
            model.transform(examples).withColumn("weight", weight).drop("prediction")
        )
    return model
