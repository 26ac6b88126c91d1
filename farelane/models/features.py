"""Features shared by the trip models, defined in SQL so that they are saved with the model.

Numeric features are non-null and capped, and categorical features come from lookup tables or timestamps.
This means any trip can be scored, and the number of features doesn't grow with the data.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from farelane.functions.amounts import exact_mean, log_bucket
from farelane.quality.declared import MAX_PLAUSIBLE_FARE
from farelane.schemas import DOUBLE
from farelane.session import materialize

# Numeric values are grouped into buckets about 8% wide for training.
BINS_PER_LOG_UNIT = 12

HOUR_OF_WEEK = "concat(IF(weekday(pickup_datetime) < 5, 'workday ', 'weekend '), hour(pickup_datetime))"
SERVICE_ROUTE = "concat(coalesce(pickup_service_zone, '?'), ' to ', coalesce(dropoff_service_zone, '?'))"
BOROUGH_ROUTE = (
    "concat(coalesce(pickup_borough, '?'), ' to ', coalesce(dropoff_borough, '?'))"
)


@dataclass(frozen=True)
class OutlierLimits:
    """Thresholds for detecting faulty meter readings, and approximate citywide defaults used to impute them."""

    longest_miles: float = 100
    longest_minutes: float = 300
    highest_fare: float = MAX_PLAUSIBLE_FARE
    typical_miles: float = 2.5
    minutes_per_mile: float = 5

    @property
    def sound_distance(self) -> str:
        return f"(trip_distance > 0 AND trip_distance <= {self.longest_miles})"

    @property
    def sound_duration(self) -> str:
        return f"(trip_duration_minutes > 0 AND trip_duration_minutes <= {self.longest_minutes})"

    @property
    def sound_fare(self) -> str:
        return f"(fare_amount > 0 AND fare_amount <= {self.highest_fare})"

    @property
    def planned_miles(self) -> str:
        """SQL expression for the distance known at pickup, imputed without using the trip duration."""
        return f"IF({self.sound_distance}, trip_distance, {self.typical_miles})"

    @property
    def miles(self) -> str:
        only_duration_valid = (
            f"{self.sound_duration} AND {self.sound_distance} IS NOT TRUE"
        )
        return f"IF({only_duration_valid}, trip_duration_minutes / {self.minutes_per_mile}, {self.planned_miles})"

    @property
    def minutes(self) -> str:
        return f"IF({self.sound_duration}, trip_duration_minutes, {self.planned_miles} * {self.minutes_per_mile})"

    @property
    def fare(self) -> str:
        return f"least(greatest(fare_amount, 0), {self.highest_fare})"


def make_sql_transformer(**columns: str) -> SQLTransformer:
    """Create a pipeline stage that adds a column for each named SQL expression."""
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")


class FeatureEncoding(NamedTuple):
    """The fitted ``stages`` that build the ``features`` vector, and the encoded training ``examples``."""

    stages: list[Transformer]
    examples: DataFrame


def encode(
    trips: DataFrame,
    label: Column,
    numeric_features: Mapping[str, str],
    categorical_features: Mapping[str, str],
    *,
    extra: Sequence[Transformer] = (),
    pool_labels: bool = False,
) -> FeatureEncoding:
    """Fit the feature pipeline and aggregate trips into training examples with a ``label`` and a ``trips`` weight.

    Trips with the same categories and numeric buckets are averaged into one example. The input is
    scanned only once, and the cost of each training iteration is bounded. The label is part of the
    grouping key unless ``pool_labels`` is set, in which case it is averaged, e.g. into a success rate.

    A categorical feature ``c`` is one-hot encoded as ``c_flags``; unseen values contribute nothing to a
    prediction. The output of the last ``extra`` stage is also included in the feature vector.
    """
    category_exprs = {
        f"{name}_name": f"concat_ws('', '=', CAST({expr} AS STRING))"
        for name, expr in categorical_features.items()
    }
    preprocessor = make_sql_transformer(
        **{name: f"CAST({expr} AS DOUBLE)" for name, expr in numeric_features.items()},
        **category_exprs,
    )
    prepared_df = preprocessor.transform(trips).select(
        *numeric_features, *category_exprs, label.alias("label")
    )
    examples = materialize(
        _aggregate_examples(
            prepared_df,
            (
                [*numeric_features, *category_exprs]
                if pool_labels
                else prepared_df.columns
            ),
        ),
        "examples",
    )
    if examples.isEmpty():
        raise ValueError("there are no trips to learn from")

    index_columns, one_hot_columns = (
        [f"{name}_{suffix}" for name in categorical_features]
        for suffix in ("index", "flags")
    )
    feature_columns = [
        *numeric_features,
        *one_hot_columns,
        *(stage.getOutputCol() for stage in extra[-1:]),
    ]
    stages = [
        StringIndexer(
            inputCols=list(category_exprs),
            outputCols=index_columns,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=index_columns, outputCols=one_hot_columns),
        *extra,
        VectorAssembler(inputCols=feature_columns, outputCol="features"),
    ]
    vectorizer = Pipeline(stages=stages).fit(examples)
    return FeatureEncoding(
        [preprocessor, *vectorizer.stages], vectorizer.transform(examples)
    )


def _aggregate_examples(df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    numeric_columns = [field.name for field in df.schema if field.dataType == DOUBLE]
    grouped = df.groupBy(
        *(
            log_bucket(name, BINS_PER_LOG_UNIT) if name in numeric_columns else name
            for name in group_columns
        )
    )
    means = grouped.agg(
        *(exact_mean(name).alias(name) for name in numeric_columns),
        count("*").cast("double").alias("trips"),
    )
    return means.select(*df.columns, "trips")
