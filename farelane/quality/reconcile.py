"""Row counts and totals for reconciling the raw, staging and report layers."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from farelane.functions.amounts import exact_sum
from farelane.functions.nulls import replace_nans_with_null
from farelane.functions.times import to_date
from farelane.operators.combine import union_all
from farelane.periods import Period
from farelane.plans.reports import compute_daily_totals, trip_date
from farelane.plans.staging import is_valid
from farelane.quality.suite import RunResult
from farelane.schemas import DATE, INTEGER, DOUBLE, TEXT, TRIP_KEY, schema
from farelane.session import create_small_dataframe
from farelane.storage.table import Table, TableSpec
from farelane.storage.warehouse import (
    BOROUGH_REPORT,
    RATE_CODE_REPORT,
    REPORT_TABLES,
    STAGED_TRIPS,
    STANDARD_TABLES,
    TRIPS_REPORT,
    Warehouse,
)

TRIP_COUNT_COLUMN_BY_REPORT = {
    TRIPS_REPORT: "payment_trips",
    BOROUGH_REPORT: "borough_trips",
    RATE_CODE_REPORT: "rate_code_trips",
}

_OUTCOME_SCHEMA = schema(
    table_name=TEXT, status=TEXT, checks_run=INTEGER, checks_failed=INTEGER
)
_TABLE_STATS_SCHEMA = schema(
    table_name=TEXT, row_count=INTEGER, trips=INTEGER, revenue=DOUBLE, last_day=DATE
)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named table."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def build_data_dictionary(warehouse: Warehouse) -> DataFrame:
    """List each column of the stored standard tables with its write-time metadata and null count, including NaNs."""
    existing_tables = [
        table for spec in STANDARD_TABLES if (table := warehouse[spec]).exists()
    ]
    if not existing_tables:
        raise FileNotFoundError(f"no tables are stored under {warehouse.root}")
    return union_all(map(_describe_columns, existing_tables))


def summarize_stored_days(
    warehouse: Warehouse, specs: Iterable[TableSpec] = (STAGED_TRIPS, *REPORT_TABLES)
) -> DataFrame:
    """Return the row count, trip count and revenue per pickup date for each stored trip or report table."""

    def aggregate_by_day(name: str, df: DataFrame) -> DataFrame:
        if "trip_count" not in df.columns:
            df = df.select(
                trip_date(),
                lit(1).alias("trip_count"),
                col("total_amount").alias("total_revenue"),
            )
        return df.groupBy(lit(name).alias("table_name"), "trip_date").agg(
            count("*").alias("row_count"),
            F.sum("trip_count").alias("trips"),
            exact_sum("total_revenue").alias("revenue"),
        )

    return union_all(
        aggregate_by_day(name, df) for name, df in warehouse.read_all(specs).items()
    )


def compute_extraction_totals(raw_df: DataFrame) -> DataFrame:
    """Total raw rows and amounts by extraction, taxi type and pickup date to show where extractions overlap."""
    grouped = raw_df.groupBy(
        "extracted_at", "taxi_type", to_date("pickup_datetime").alias("pickup_date")
    )
    return grouped.agg(
        count("*").alias("row_count"), exact_sum("total_amount").alias("total_amount")
    )


def reconcile_row_counts(
    raw_df: DataFrame,
    staged_df: DataFrame,
    reports: Mapping[TableSpec, DataFrame],
    period: Period,
) -> DataFrame:
    """Compare daily raw row counts, broken down by drop reason, with the trip counts in staging and each report.

    Duplicates are counted from the raw rows alone, so if staging lost or duplicated trips,
    the counts for that pickup date won't add up.
    """
    in_period = coalesce(period.contains("pickup_datetime"), lit(False))
    row_status = (
        when(~in_period, "outside")
        .when(is_valid(), "valid")
        .otherwise("invalid")
        .alias("fate")
    )
    key_counts_df = raw_df.groupBy(*TRIP_KEY, row_status).agg(count("*").alias("rows"))

    def count_rows_with_status(status: str, excluded_per_key: int = 0) -> Column:
        return F.sum(when(col("fate") == status, col("rows") - excluded_per_key))

    raw_counts_df = key_counts_df.groupBy(trip_date()).agg(
        F.sum("rows").alias("raw_rows"),
        count_rows_with_status("outside").alias("outside_rows"),
        count_rows_with_status("invalid").alias("invalid_rows"),
        count_rows_with_status("valid", excluded_per_key=1).alias("duplicate_rows"),
    )
    staged_counts_df = staged_df.groupBy(trip_date()).agg(
        count("*").alias("staged_rows")
    )
    return _combine_daily_metrics(
        [raw_counts_df, staged_counts_df, *_select_report_trip_counts(reports)]
    ).withColumnRenamed("trip_date", "pickup_date")


def compare_stored_layers(warehouse: Warehouse) -> DataFrame:
    """Return daily trip counts and revenue from stored staging alongside the trip counts of each stored report."""
    staged_totals_df = compute_daily_totals(warehouse[STAGED_TRIPS].read()).toDF(
        "trip_date", "staged_trips", "revenue"
    )
    return _combine_daily_metrics(
        [
            staged_totals_df,
            *_select_report_trip_counts(
                {spec: warehouse[spec].read() for spec in REPORT_TABLES}
            ),
        ]
    )


def summarize_run(warehouse: Warehouse, result: RunResult) -> DataFrame:
    """Return each table's run status and check counts, with its current row count, trips, revenue and latest date.

    A statistic is null if it doesn't apply to the table. All four are null if the table doesn't exist.
    """
    outcome_rows = [
        (outcome.spec.name, outcome.status, len(outcome.checks), len(outcome.failures))
        for outcome in result.outcomes
    ]
    stored_tables = warehouse.read_all(outcome.spec for outcome in result.outcomes)
    stats_dfs = [
        create_small_dataframe(warehouse.spark, [], _TABLE_STATS_SCHEMA),
        *(_compute_table_stats(name, df) for name, df in stored_tables.items()),
    ]
    return create_small_dataframe(warehouse.spark, outcome_rows, _OUTCOME_SCHEMA).join(
        union_all(stats_dfs), "table_name", "left"
    )


def _describe_columns(table: Table) -> DataFrame:
    entries = [
        struct(
            lit(table.spec.name).alias("table_name"),
            lit(column.name).alias("column_name"),
            lit(position).cast("long").alias("column_position"),
            lit(column.dataType.simpleString()).alias("data_type"),
            lit(column.metadata["primary_key"]).alias("primary_key"),
            lit(column.metadata["comment"]).alias("description"),
            count_if(isnull(column.name)).alias("null_count"),
        )
        for position, column in enumerate(table.stored_dictionary(), 1)
    ]
    return (
        replace_nans_with_null(table.read())
        .agg(array(*entries).alias("entries"))
        .select(inline("entries"))
    )


def _compute_table_stats(name: str, df: DataFrame) -> DataFrame:
    agg_exprs = [lit(name), count("*")]
    if "trip_count" in df.columns:
        agg_exprs += [
            coalesce(F.sum("trip_count"), lit(0)),
            exact_sum("total_revenue"),
            F.max("trip_date"),
        ]
    elif "pickup_datetime" in df.columns:
        agg_exprs += [
            count("*"),
            exact_sum("total_amount"),
            to_date(F.max("pickup_datetime")),
        ]
    return df.agg(
        *(
            expr.alias(column)
            for expr, column in zip(agg_exprs, _TABLE_STATS_SCHEMA.names)
        )
    )


def _select_report_trip_counts(
    reports: Mapping[TableSpec, DataFrame],
) -> list[DataFrame]:
    return [
        df.select(
            "trip_date", col("trip_count").alias(TRIP_COUNT_COLUMN_BY_REPORT[spec])
        )
        for spec, df in reports.items()
    ]


def _combine_daily_metrics(daily_dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames and sum each metric by date, filling missing metrics with 0."""
    combined_df = union_all(daily_dfs)
    metric_columns = [name for name in combined_df.columns if name != "trip_date"]
    return (
        combined_df.groupBy("trip_date")
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
        .fillna(0)
    )
