"""Two-stage aggregation for merging sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import spark_partition_id

from farelane.functions import ColumnOrName

# About the square root of the number of tasks in the largest scans.
MAX_PARTIAL_SKETCHES = 512


def build_partial_sketches(
    rows: DataFrame, keys: Sequence[ColumnOrName], /, **sketches: Column
) -> GroupedData:
    """Pre-aggregate each group into at most ``MAX_PARTIAL_SKETCHES`` rows and regroup them for the final merge.

    Every input task produces one sketch per group it reads. Without salting, merging a million of those
    would shuffle tens of gigabytes to the group's single reduce task.
    """
    salted_groups = rows.withColumn(
        "_branch", spark_partition_id() % MAX_PARTIAL_SKETCHES
    ).groupBy(*keys, "_branch")
    partial_df = salted_groups.agg(
        *(sketch.alias(name) for name, sketch in sketches.items())
    )
    return partial_df.groupBy(*partial_df.columns[: len(keys)])
