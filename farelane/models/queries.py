"""Entry points for running the models on extracts or a warehouse.

Each trip model is trained with the window's last calendar month held out, then saved and used to score that month.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from farelane.dataset import Dataset, open_dataset, windowed
from farelane.models import anomalies
from farelane.models.classification import (
    RATE_INPUTS,
    TIP_INPUTS,
    fit_rate_model,
    fit_tip_model,
    rate_known,
    tipped,
)
from farelane.models.completeness import estimate_final_trip_counts
from farelane.models.forecast import forecast_pickups
from farelane.models.regression import (
    DURATION_INPUTS,
    FARE_INPUTS,
    fit_duration_model,
    fit_fare_model,
)
from farelane.models.rhythms import cluster_zones
from farelane.periods import RunWindow
from farelane.schemas import TRIP_KEY
from farelane.session import new_scratch_path

FORECAST_HORIZON = timedelta(weeks=2)

FitFunction = Callable[[DataFrame], PipelineModel]


@windowed
def fare_model(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Predict the expected fare for each trip in the window's last month."""
    predictions = _score_last_month(
        open_dataset(spark, data_dir), window, fit_fare_model, FARE_INPUTS
    )
    return predictions.select(*TRIP_KEY, "expected_fare")


@windowed
def duration_model(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Predict the duration of each trip in the window's last month from features known at pickup."""
    predictions = _score_last_month(
        open_dataset(spark, data_dir), window, fit_duration_model, DURATION_INPUTS
    )
    return predictions.select(*TRIP_KEY, "trip_duration_minutes", "predicted_minutes")


@windowed
def tip_model(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Predict the tip probability for each trip in the window's last month, including trips with a null tip."""
    predictions = _score_last_month(
        open_dataset(spark, data_dir), window, fit_tip_model, TIP_INPUTS
    )
    return predictions.select(*TRIP_KEY, tipped(), "tip_probability")


@windowed
def rate_code_imputation(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Predict the rate code for trips excluded from training: those with an unknown rate or in the last month."""
    dataset, (training, last_month) = open_dataset(
        spark, data_dir
    ), _split_off_last_month(window)
    model = _save_and_reload_model(
        spark, fit_rate_model(dataset.staged(training, *RATE_INPUTS))
    )
    unseen_df = dataset.staged(window, *RATE_INPUTS).filter(
        ~rate_known() | last_month.contains("pickup_datetime")
    )
    return model.transform(unseen_df).select(
        *TRIP_KEY, "rate_code_id", rate_known(), "predicted_rate_code_id"
    )


@windowed
def zone_demand_clusters(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Group zones into four clusters by hourly demand profile, e.g. office, residential, nightlife and airport."""
    dataset = open_dataset(spark, data_dir)
    return cluster_zones(dataset.staged(window), dataset.lookups.zones)


@windowed
def demand_forecast(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Forecast daily pickups per zone for the window's last two weeks, which may be in the future, from earlier days."""
    dataset, (training, horizon) = open_dataset(spark, data_dir), window.split_at(
        window.end - FORECAST_HORIZON
    )
    return forecast_pickups(
        dataset.staged(window), dataset.lookups.zones, training, horizon
    )


@windowed
def late_trip_forecast(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Estimate final daily trip counts from the records received as of the window's last day."""
    return estimate_final_trip_counts(
        open_dataset(spark, data_dir).raw_trips, window, window.days[-1]
    )


@windowed
def trip_anomaly_scores(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Compute a combined anomaly score from each trip's fare, distance, duration and route."""
    staged = open_dataset(spark, data_dir).stored_staged(
        window, *anomalies.MEASURES, *anomalies.BOROUGH_COLUMNS
    )
    return anomalies.score_trips(staged)


def _split_off_last_month(window: RunWindow) -> tuple[RunWindow, RunWindow]:
    return window.split_at((window.end - timedelta.resolution).date().replace(day=1))


def _score_last_month(
    data: Dataset,
    window: RunWindow,
    fit_model: FitFunction,
    input_columns: Sequence[str],
) -> DataFrame:
    training, last_month = _split_off_last_month(window)
    return _save_and_reload_model(
        data.spark, fit_model(data.staged(training, *input_columns))
    ).transform(data.staged(last_month, *input_columns))


def _save_and_reload_model(spark: SparkSession, model: PipelineModel) -> PipelineModel:
    path = new_scratch_path(spark, "model")
    model.save(path)
    return PipelineModel.load(path)
