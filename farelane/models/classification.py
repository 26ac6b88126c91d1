"""Classifiers that predict whether a trip is tipped and its rate code."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from farelane.models import features
from farelane.plans.reports import UNKNOWN_RATE

# Staged columns each model requires in addition to the trip key.
TIP_INPUTS = (
    "tip_amount",
    "payment_type_name",
    "rate_code_name",
    "pickup_service_zone",
    "dropoff_service_zone",
)
RATE_INPUTS = (
    "rate_code_id",
    "rate_code_name",
    "trip_distance",
    "trip_duration_minutes",
    "pickup_service_zone",
    "dropoff_service_zone",
    "dropoff_borough",
)


def tipped() -> Column:
    """Return whether the trip was tipped, or null if ``tip_amount`` is null."""
    return (col("tip_amount") > 0).alias("tipped")


def rate_known() -> Column:
    return coalesce(col("rate_code_name") != UNKNOWN_RATE, lit(False)).alias(
        "rate_known"
    )


def fit_tip_model(
    staged: DataFrame, limits: features.OutlierLimits = features.OutlierLimits()
) -> PipelineModel:
    """Fit a logistic regression that adds ``tip_probability``, training on trips with a non-null tip."""
    labeled_df = staged.filter(col("tip_amount").isNotNull())
    numeric_features = {"log_fare": f"log1p({limits.fare})"}
    categorical_features = {
        "payment": "payment_type_name",
        "rate": "rate_code_name",
        "origin": "pickup_service_zone",
        "destination": "dropoff_service_zone",
        "time_of_day": "hour(pickup_datetime) DIV 6",
    }
    stages, examples = features.encode(
        labeled_df,
        tipped().cast("double"),
        numeric_features,
        categorical_features,
        pool_labels=True,
    )
    estimator = GeneralizedLinearRegression(
        family="binomial",
        weightCol="trips",
        regParam=1e-3,
        tol=1e-2,
        predictionCol="tip_probability",
    )
    return PipelineModel([*stages, estimator.fit(examples)])


def fit_rate_model(
    staged: DataFrame, limits: features.OutlierLimits = features.OutlierLimits()
) -> PipelineModel:
    """Fit a decision tree that adds ``predicted_rate_code_id``, training on trips with a known rate code.

    Features capture the route, the fare relative to trip length, and negotiated fares in multiples of five.
    """
    effective_miles = (
        f"(1 + {limits.miles} + {limits.minutes} / {limits.minutes_per_mile})"
    )
    numeric_features = {
        "fare": limits.fare,
        "miles": limits.miles,
        "price_level": f"{limits.fare} / {effective_miles}",
        "in_fives": f"{limits.fare} % 5 = 0",
    }
    categorical_features = {
        "origin": "pickup_service_zone",
        "destination": "dropoff_service_zone",
        "region": "dropoff_borough",
    }
    stages, examples = features.encode(
        staged.filter(rate_known()),
        col("rate_code_id"),
        numeric_features,
        categorical_features,
    )
    label_indexer = StringIndexer(
        inputCol="label", outputCol="code_index", stringOrderType="alphabetAsc"
    ).fit(examples)
    tree = DecisionTreeClassifier(
        labelCol="code_index", weightCol="trips", maxDepth=8, maxBins=64, seed=0
    )
    decode_stages = [
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_code",
            labels=label_indexer.labels,
        ),
        features.make_sql_transformer(
            predicted_rate_code_id="CAST(predicted_code AS BIGINT)"
        ),
    ]
    return PipelineModel(
        [*stages, tree.fit(label_indexer.transform(examples)), *decode_stages]
    )
