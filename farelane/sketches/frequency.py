"""Frequent keys (heavy hitters) and approximate quantiles."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    when,
)

from farelane.functions.nulls import key_hash, replace_nans_with_null
from farelane.session import materialize_with_metrics
from farelane.sketches.merging import build_partial_sketches

# At most one in this many buckets can exceed the frequency threshold.
BUCKETS_PER_FREQUENT_KEY = 16
PERCENTILES = (50, 90, 99)
# KLL sketches of this size have a rank error below 0.15% with 99% confidence.
SKETCH_SIZE = 2000


def find_frequent_keys(
    df: DataFrame, keys: Sequence[str], min_support: float = 0.001
) -> DataFrame:
    """Return the keys whose fraction of all rows exceeds ``min_support``, each with its ``estimated_rows``.

    Uses coarse counting (Fang et al., 1998). The first pass counts rows in a fixed number of hash buckets.
    A frequent key always puts its bucket over the threshold, so the second pass only counts the keys
    in those buckets. The full table is never shuffled, and the counts are exact despite the column name.
    """
    bucket = pmod(key_hash(keys), lit(ceil(BUCKETS_PER_FREQUENT_KEY / min_support)))
    bucketed_df = replace_nans_with_null(df).select(*keys, bucket.alias("_bucket"))
    bucket_counts_df, metrics = materialize_with_metrics(
        bucketed_df.groupBy("_bucket").count(), "bucket-loads", rows=F.sum("count")
    )
    threshold = min_support * (metrics["rows"] or 0)
    return (
        bucketed_df.join(
            bucket_counts_df.filter(col("count") > threshold), "_bucket", "left_semi"
        )
        .groupBy(*keys)
        .agg(count("*").alias("estimated_rows"))
        .filter(col("estimated_rows") > threshold)
    )


def approximate_quantiles(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the value count and approximate ``PERCENTILES`` per group and column, without interpolation."""
    sketches = {name: kll_sketch_agg_double(name, SKETCH_SIZE) for name in columns}
    partial_sketches = build_partial_sketches(df, keys, **sketches)
    merged_df = partial_sketches.agg(
        *(kll_merge_agg_double(name, SKETCH_SIZE).alias(name) for name in columns)
    )
    value_count = kll_sketch_get_n_double("sketch")
    quantiles = [
        when(
            value_count > 0,
            kll_sketch_get_quantile_double("sketch", lit(percentile / 100)),
        ).alias(f"p{percentile}")
        for percentile in PERCENTILES
    ]
    unpivoted_df = merged_df.unpivot(list(keys), list(columns), "column_name", "sketch")
    return unpivoted_df.select(
        *keys, "column_name", value_count.alias("value_count"), *quantiles
    )
