"""Deterministic stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, least, lit

from farelane.functions.nulls import key_hash
from farelane.operators.combine import join_null_safe
from farelane.operators.ranking import top_n_per_group


def stratified_sample(
    df: DataFrame, strata: Sequence[str], keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows uniformly from each stratum, or all rows if the stratum is smaller.

    Selects the rows with the smallest seeded hash of ``keys``, so the sample is independent of row order
    and task retries. ``weight`` is the number of ``stratum_rows`` that each sampled row represents.
    """
    sample_df = top_n_per_group(df, strata, [key_hash(keys, seed), *keys], size).drop(
        "place"
    )
    counts_df = df.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    weight = col("stratum_rows") / least("stratum_rows", lit(size))
    return join_null_safe(sample_df, counts_df, strata).withColumn("weight", weight)
