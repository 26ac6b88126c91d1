"""Data quality check types, and a runner that evaluates any number of them in one pass over a table.

Nulls violate only ``not_null``, and NaN is treated as null.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from farelane.functions import ColumnOrName
from farelane.functions.nulls import replace_nans_with_null


@dataclass(frozen=True)
class RowCheck:
    """A row-level check that counts violating rows and passes if there are none."""

    name: str
    column: str | None
    offends: Callable[[], Column]

    @property
    def label(self) -> str:
        return f"{self.column}.{self.name}" if self.column else self.name

    def observe(self) -> Column:
        return count_if(self.offends())

    def passes(self, observed: Column) -> Column:
        return observed == 0


@dataclass(frozen=True)
class TableCheck:
    """A table-level check on an aggregate metric."""

    name: str
    column: str | None
    observe: Callable[[], Column]
    passes: Callable[[Column], Column]


Check = RowCheck | TableCheck


def not_null(column: str) -> RowCheck:
    return RowCheck("not_null", column, lambda: isnull(column))


def positive(column: str) -> RowCheck:
    return RowCheck("positive", column, lambda: col(column) <= 0)


def non_negative(column: str) -> RowCheck:
    return RowCheck("non_negative", column, lambda: col(column) < 0)


def accepted_values(column: str, values: Collection) -> RowCheck:
    return RowCheck(
        "accepted_values",
        column,
        lambda: col(column).isNotNull() & ~col(column).isin(*values),
    )


def in_order(name: str, earlier_column: str, later_column: str) -> RowCheck:
    return RowCheck(name, None, lambda: col(later_column) < col(earlier_column))


def unique(column: str) -> TableCheck:
    """Check for duplicates. The observed value is the non-null count minus the distinct non-null count."""
    return TableCheck(
        "unique",
        column,
        lambda: count(column) - count_distinct(column),
        lambda duplicates: duplicates == 0,
    )


def row_count_greater_than(name: str, threshold: int) -> TableCheck:
    return TableCheck(
        name, None, lambda: count("*"), lambda row_count: row_count > threshold
    )


def run_checks(df: DataFrame, table_name: str, checks: Sequence[Check]) -> DataFrame:
    """Run all checks in a single aggregation and return one result row per check, even for an empty table."""
    metrics_df = replace_nans_with_null(df).agg(
        *(check.observe().alias(f"check_{index}") for index, check in enumerate(checks))
    )
    results = [
        struct(
            lit(table_name).alias("table_name"),
            lit(check.column).cast("string").alias("column_name"),
            lit(check.name).alias("check_name"),
            col(metric_column).cast("long").alias("observed"),
            coalesce(check.passes(col(metric_column)), lit(False)).alias("passed"),
        )
        for check, metric_column in zip(checks, metrics_df.columns)
    ]
    return metrics_df.select(inline(array(*results)))


def count_violations_per_group(
    df: DataFrame, group_keys: Sequence[ColumnOrName], checks: Sequence[RowCheck]
) -> DataFrame:
    """Return ``offending_rows`` and the total ``row_count`` for each group and each ``check_name`` it fails."""
    violation_counts = [
        struct(
            lit(check.label).alias("check_name"),
            check.observe().alias("offending_rows"),
        )
        for check in checks
    ]
    counts_df = (
        replace_nans_with_null(df)
        .groupBy(*group_keys)
        .agg(count("*").alias("row_count"), array(*violation_counts).alias("_all"))
    )
    return counts_df.select(
        *counts_df.columns[: len(group_keys)], inline("_all"), "row_count"
    ).filter("offending_rows > 0")
