"""Exact ranks and quantiles for groups too large for a single task.

Rows are first aggregated to counts per distinct value, and the values are split into narrow buckets.
Only a group's few bucket totals are accumulated in a single partition; the values themselves are sorted
within each bucket, so parallelism scales with the number of buckets.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit, when

from farelane.functions.amounts import log_bucket
from farelane.operators.combine import join_null_safe
from farelane.session import materialize

# Buckets are logarithmic, about 3% wide, so outliers need no special handling.
BINS_PER_LOG_UNIT = 32

QuantilePosition = Callable[[Column], Column]


def quantile_position(numerator: int, denominator: int) -> QuantilePosition:
    """Return a function mapping group size n to rank ceil(n * numerator / denominator), using integer arithmetic."""
    return lambda size: call_function(
        "div", size * numerator + denominator - 1, lit(denominator)
    )


def upper_middle(size: Column) -> Column:
    return call_function("div", size, lit(2)) + 1


lower_median_position = quantile_position(1, 2)


def add_cumulative_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value_column: str,
    weight_columns: Sequence[str],
    bucket_filter: Column | None = None,
) -> DataFrame:
    """Add ``<weight>_through`` (inclusive cumulative sum by value) and ``<weight>_total`` for each weight column.

    ``counts`` must have one row per group and value. ``bucket_filter`` prunes whole buckets before
    sorting; it may reference ``<weight>_before``, ``<weight>_within`` and ``<weight>_total``.
    """
    bucketed_df = materialize(
        counts.withColumn("_range", log_bucket(value_column, BINS_PER_LOG_UNIT)),
        "value-counts",
    )
    bucket_totals = bucketed_df.groupBy(*keys, "_range").agg(
        *(F.sum(name).alias(f"{name}_within") for name in weight_columns)
    )
    group_window = Window.partitionBy(*keys)
    bucket_sums = {name: col(f"{name}_within") for name in weight_columns}
    preceding_sums = {
        f"{name}_before": F.sum(subtotal).over(group_window.orderBy("_range"))
        - subtotal
        for name, subtotal in bucket_sums.items()
    }
    bucket_totals = bucket_totals.withColumns(
        preceding_sums
        | {
            f"{name}_total": F.sum(subtotal).over(group_window)
            for name, subtotal in bucket_sums.items()
        }
    )
    if bucket_filter is not None:
        bucket_totals = bucket_totals.filter(bucket_filter)
    bucket_window = Window.partitionBy(*keys, "_range").orderBy(value_column)
    cumulative_sums = {
        f"{name}_through": col(f"{name}_before") + F.sum(name).over(bucket_window)
        for name in weight_columns
    }
    joined_df = join_null_safe(
        bucketed_df, bucket_totals, [*keys, "_range"]
    ).withColumns(cumulative_sums)
    return joined_df.select(
        *counts.columns, *cumulative_sums, *(f"{name}_total" for name in weight_columns)
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    positions: Mapping[str, QuantilePosition],
) -> DataFrame:
    """Return each group's ``row_count`` and the values at the named 1-based positions, in ascending order.

    Positions count only non-null values. Quantiles are null for groups whose values are all null.
    """
    counts = df.groupBy(*keys, value_column).agg(
        count("*").alias("rows"), count(value_column).alias("known")
    )
    target_ranks = {
        name: position(col("known_total")) for name, position in positions.items()
    }
    bucket_contains_rank = [
        (rank - col("known_before")).between(1, col("known_within"))
        for rank in target_ranks.values()
    ]
    return (
        add_cumulative_counts(
            counts,
            keys,
            value_column,
            ["rows", "known"],
            reduce(or_, bucket_contains_rank, col("known_total") == 0),
        )
        .groupBy(*keys)
        .agg(
            F.max("rows_total").alias("row_count"),
            *(
                F.min(when(col("known_through") >= rank, col(value_column))).alias(name)
                for name, rank in target_ranks.items()
            ),
        )
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return each group's ``row_count`` and ``median``, averaging the two middle values for an even count."""
    median_bounds = exact_quantiles(
        df, keys, value_column, {"lower": lower_median_position, "upper": upper_middle}
    )
    return median_bounds.select(
        *keys, "row_count", ((col("lower") + col("upper")) / 2).alias("median")
    )
