"""Top-N ranking and deduplication operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc_nulls_last,
    posexplode,
    sort_array,
    struct,
)

from farelane.functions import ColumnOrName


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies a row number limit both before and after the shuffle (for limits up to 1,000 by
    default), so even the largest group shuffles only ``n`` rows from each input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ranked_df = df.withColumn("place", row_number).filter(col("place") <= n)
    return ranked_df.withColumn("place", col("place").cast("long"))


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``. Null keys compare as equal."""
    return top_n_per_group(df, keys, order_by, 1).drop("place")


def latest_first_order(
    version_col: str, tiebreaker_cols: Sequence[str]
) -> list[Column]:
    """Build a sort order of ``version_col`` descending, then the tiebreakers ascending, all with nulls last."""
    return [desc_nulls_last(version_col), *map(asc_nulls_last, tiebreaker_cols)]


def top_n_rows(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the first ``n`` rows by the ascending ``order_by`` expressions, with a 1-based row number in ``place``."""
    sortable_row = struct(
        struct(*order_by).alias("order"), struct(*df.columns).alias("row")
    )
    top_rows_df = (
        df.orderBy(*order_by)
        .limit(n)
        .agg(sort_array(collect_list(sortable_row)).alias("leaders"))
    )
    ranked_df = top_rows_df.select(posexplode("leaders").alias("index", "entry"))
    return ranked_df.select(
        (col("index") + 1).cast("long").alias("place"), "entry.row.*"
    )
