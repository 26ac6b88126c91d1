"""Null handling. NaN is treated as null throughout, although Spark sorts it above every number."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnan, isnull, lit, when, xxhash64
from pyspark.sql.types import DoubleType, FloatType

from farelane.functions import ColumnOrName, as_column, quoted_col


def nan_to_null(column: ColumnOrName) -> Column:
    return when(~isnan(column), as_column(column))


def replace_nans_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return df.withColumns(
        {name: nan_to_null(quoted_col(name)) for name in float_columns}
    )


def is_non_negative(column: str) -> Column:
    """Check that a double is at least 0 and neither null nor NaN. The result is never null."""
    return col(column).isNotNull() & (col(column) >= 0) & ~isnan(column)


def fill_null(column: str, default: str) -> Column:
    """Replace nulls with ``default``, preserving the column name."""
    return coalesce(column, lit(default)).alias(column)


def key_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Hash the key columns to 64 bits. Spark's hash skips nulls, so null flags distinguish (1, null) from (null, 1)."""
    return xxhash64(
        lit(seed), *(part for name in columns for part in (isnull(name), col(name)))
    )
