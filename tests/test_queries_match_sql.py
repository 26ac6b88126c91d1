"""Compare every built-in query that has an exact result with independent reference SQL on the sample tables."""

import pytest
from pyspark.sql.functions import lit

from farelane.analytics import expected_sql as analytics_sql
from farelane.analytics import queries as analytics
from farelane.dataset import Dataset
from farelane.graph import expected_sql as graph_sql
from farelane.graph import queries as graph
from farelane.periods import RunWindow
from farelane.plans import expected_sql as plans_sql
from farelane.plans import queries as plans
from farelane.plans.bootstrap import import_dataset
from farelane.plans.refresh import write_reports
from farelane.quality import expected_sql as quality_sql
from farelane.quality import queries as quality
from farelane.settings import REPORTING_WINDOW
from farelane.sources import expected_sql as sources_sql
from farelane.storage.warehouse import PLAYER_STATS, RAW_TRIPS, STAGED_TRIPS
from tests.builders import raw_frame, staged_frame, make_trip
from tests.compare import assert_matches_sql, data_files, duck, values

EXPECTED_SQL = {
    plans.stage_trips: plans_sql.STAGED_TRIPS,
    plans.trips_report: plans_sql.TRIPS_REPORT,
    plans.borough_report: plans_sql.BOROUGH_REPORT,
    plans.rate_code_report: plans_sql.RATE_CODE_REPORT,
    plans.top_payment_types: plans_sql.BUSIEST_PAYMENT_TYPES,
    plans.adhoc_sql: plans_sql.LAYER_OVERVIEW,
    plans.ingest_lenient: sources_sql.LENIENTLY_TYPED_TRIPS,
    plans.dedup_latest: plans_sql.LATEST_RAW_ROWS,
    plans.trip_version_history: plans_sql.TRIP_VERSIONS,
    plans.correction_impact: plans_sql.CHANGES_PER_COLUMN,
    plans.report_restatement: plans_sql.RESTATED_REPORT_ROWS,
    plans.arrival_lag: plans_sql.ARRIVAL_LAGS,
    plans.refund_matching: plans_sql.FARES_NET_OF_REFUNDS,
    plans.compact_raw_trips: plans_sql.COMPACTED_RAW_TRIPS,
    plans.player_stats: plans_sql.PLAYERS_PER_NAME,
    plans.upsert_player_profiles: plans_sql.UPSERTED_PLAYERS,
    plans.player_name_variants: plans_sql.NAME_VARIANTS,
    quality.staging_checks: quality_sql.STAGING_CHECKS,
    quality.report_checks: quality_sql.REPORT_CHECKS,
    quality.check_suite: quality_sql.ALL_CHECKS,
    quality.raw_column_checks: quality_sql.INPUT_COLUMN_CHECKS,
    quality.custom_query_checks: quality_sql.INPUT_QUERY_CHECKS,
    quality.table_row_counts: quality_sql.TABLE_ROW_COUNTS,
    quality.row_reconciliation: quality_sql.ROW_RECONCILIATION,
    quality.rejected_trips: quality_sql.REJECTED_ROWS,
    quality.quarantine_failed_checks: quality_sql.TRIPS_FAILING_CHECKS,
    quality.unmatched_lookup_codes: quality_sql.UNMATCHED_CODES,
    quality.primary_key_collisions: quality_sql.KEY_COLLISIONS,
    quality.fare_check_drilldown: quality_sql.VENDORS_BEHIND_IMPLAUSIBLE_FARES,
    quality.raw_column_profile: quality_sql.NUMERIC_PROFILE,
    quality.vendor_quality: quality_sql.VENDOR_RANKING,
    quality.misfiled_trips: quality_sql.MISFILED_COUNTS,
    quality.source_file_overlap: quality_sql.FILE_OVERLAP,
    quality.failed_checks_by_day: quality_sql.DAILY_VIOLATIONS,
    quality.unexplained_totals: quality_sql.TOTAL_AMOUNT_MISMATCHES,
    quality.amount_unit_errors: quality_sql.UNIT_ERRORS,
    quality.staging_diff: quality_sql.TRIPS_CHANGED_SINCE_PUBLICATION,
    quality.daily_volume_anomalies: quality_sql.VOLUME_ANOMALIES,
    quality.monthly_fare_drift: quality_sql.MONTHLY_DRIFT,
    analytics.revenue_rollup: analytics_sql.REVENUE_SUBTOTALS,
    analytics.borough_daily_trend: analytics_sql.BOROUGH_TREND,
    analytics.payment_mix: analytics_sql.PAYMENT_SHARES,
    analytics.top_routes: analytics_sql.BUSIEST_ROUTES,
    analytics.route_duration_percentiles: analytics_sql.DURATION_PERCENTILES,
    analytics.route_fare_outliers: analytics_sql.FARE_OUTLIERS,
    analytics.zone_hour_demand: analytics_sql.HOURLY_DEMAND,
    analytics.zone_net_flow: analytics_sql.NET_FLOWS,
    analytics.peak_concurrent_trips: analytics_sql.PEAK_CONCURRENCY,
    analytics.next_pickup_wait: analytics_sql.PICKUP_WAITS,
    graph.resent_trip_clusters: graph_sql.RESEND_CLUSTERS,
    graph.zone_reachability_groups: graph_sql.REACHABILITY_GROUPS,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), EXPECTED_SQL[query], data_dir)


def test_queries_return_same_results_on_warehouse_and_extracts(
    spark, data_dir, warehouse
):
    import_dataset(warehouse, Dataset(spark, data_dir), REPORTING_WINDOW)
    for query in (
        quality.raw_column_checks,
        quality.row_reconciliation,
        plans.top_payment_types,
        analytics.top_routes,
    ):
        assert_matches_sql(query(spark, warehouse.root), EXPECTED_SQL[query], data_dir)


def test_queries_read_full_stored_tables_without_recomputing_from_raw(spark, warehouse):
    year_window = RunWindow.of("2022-01-01", "2023-01-01")
    records = [
        make_trip("2022-01-10"),
        make_trip("2022-06-10"),
        make_trip("2022-06-11"),
    ]
    warehouse[RAW_TRIPS].replace(raw_frame(spark, records[:1]))
    warehouse[STAGED_TRIPS].replace(
        staged_frame(spark, records, year_window).withColumn("tolls_amount", lit(-1.0))
    )
    warehouse[PLAYER_STATS].replace(
        spark.createDataFrame([("Ann", 0)], PLAYER_STATS.schema)
    )
    write_reports(warehouse, year_window)
    files_before = data_files(warehouse.root)

    def get_failed_checks(query):
        return values(
            query(spark, warehouse.root).filter("NOT passed AND column_name > ''"),
            "column_name",
            "observed",
        )

    assert get_failed_checks(quality.staging_checks) == [("tolls_amount", 3)]
    assert get_failed_checks(quality.report_checks) == [("total_tolls", 3)]
    assert get_failed_checks(quality.check_suite) == [
        ("player_count", 1),
        ("tolls_amount", 3),
        ("total_tolls", 3),
    ]
    counts = dict(values(quality.table_row_counts(spark, warehouse.root)))
    assert (
        counts["ingestion.trips"],
        counts["staging.trips"],
        counts["dataset.player_stats"],
    ) == (1, 3, 1)
    assert values(
        plans.adhoc_sql(
            spark, warehouse.root, "SELECT sum(tolls_amount) FROM staging.trips"
        )
    ) == [-3]
    assert values(plans.top_payment_types(spark, warehouse.root), "trip_count") == [3]
    assert data_files(warehouse.root) == files_before


def test_data_dictionary_reports_null_counts_for_all_tables(spark, data_dir):
    dictionary_df = quality.describe_tables(spark, data_dir)
    entries = values(
        dictionary_df, "table_name", "column_position", "column_name", "null_count"
    )
    assert len({row[0] for row in entries}) == 10
    for table_name, sql in {
        "staging.trips": plans_sql.STAGED_TRIPS,
        "dataset.players": "FROM players",
    }.items():
        arrow_table = duck(data_dir).sql(sql).to_arrow_table()
        expected = [
            (column, arrow_table[column].null_count)
            for column in arrow_table.column_names
        ]
        assert [row[2:] for row in entries if row[0] == table_name] == expected
