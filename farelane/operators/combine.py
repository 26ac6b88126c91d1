"""Unions and joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, treating null keys as equal. Each join key column appears once in the result."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    joined_df = left.join(right.withColumnsRenamed(key_aliases), join_conditions, how)
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: coalesce(key, alias) for key, alias in key_aliases.items()}
        )
    return joined_df.drop(*key_aliases.values())


def join_aggregate(
    df: DataFrame, aggregated_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to a per-key aggregate, allowing adaptive query execution (AQE) to split skewed partitions.

    AQE can't split them when the join reuses the aggregation's partitioning. Passing a join key through ``explode``
    hides that partitioning from the planner and, unlike a repartition, adds no shuffle of its own.
    """
    join_key = on if isinstance(on, str) else on[0]
    return df.join(
        aggregated_df.withColumn(join_key, explode(array(join_key))), on, how
    )
