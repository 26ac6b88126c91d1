"""Tests for the physical plan properties that scalability depends on."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from farelane.dataset import Dataset
from farelane.operators.combine import join_null_safe, join_aggregate
from farelane.periods import RunWindow
from farelane.plans.corrections import get_latest_with_duplicate_counts
from farelane.plans.refresh import write_staging
from farelane.plans.staging import stage_trips, stage_trips_by_day
from farelane.session import (
    SHARED_DIR_SETTING,
    Scratch,
    materialize,
    materialized_briefly,
    get_shared_dir,
)
from farelane.storage.files import FileSystem
from farelane.storage.sql import register_views, query_warehouse


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> tuple[list[str], str]:
        """Return the physical plan's operator names, from root to scans, and its details section."""
        df.explain("formatted")
        tree, _, details = capsys.readouterr().out.partition("\n\n")
        return re.findall(r"- (?:\* )?(\w+)", tree), details

    return explain


@pytest.fixture
def inputs(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    return dataset.raw_trips, dataset.lookups, RunWindow.of_day("2022-02-03")


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows on one key, with auto-broadcast off and low AQE skew thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for setting, value in settings.items():
        spark.conf.set(setting, value)
    yield spark.range(60_000, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )
    for setting in settings:
        spark.conf.unset(setting)


def test_join_with_aggregate_splits_skewed_partition(plan_of, skewed):
    counts_df = skewed.groupBy("key").count()
    materialized_df = materialize(counts_df, "summary")
    for joined_df in (
        join_aggregate(skewed, counts_df, "key"),
        join_null_safe(skewed, materialized_df, ["key"]),
    ):
        stats_df = joined_df.agg(count_if(col("count") > 1), F.max("id"))
        assert stats_df.collect() == [(20_000, 59_999)]
        assert "skew=true" in plan_of(stats_df)[1]


def test_staging_deduplicates_map_side_before_single_shuffle(plan_of, inputs):
    operators, details = plan_of(stage_trips(*inputs))
    assert (operators.count("Exchange"), operators.count("BroadcastHashJoin")) == (1, 4)
    assert operators[operators.index("Exchange") + 1] == "WindowGroupLimit"
    assert "GreaterThanOrEqual(pickup_datetime,2022-02-03T00:00)" in details
    assert "Python" not in details


def test_staging_write_joins_lookups_after_both_shuffles(plan_of, inputs):
    operators, _ = plan_of(stage_trips_by_day(*inputs))
    joins_and_shuffles = [
        name for name in operators if name in ("Exchange", "BroadcastHashJoin")
    ]
    assert joins_and_shuffles == ["BroadcastHashJoin"] * 4 + ["Exchange"] * 2


def test_staging_projection_prunes_columns_and_skips_lookups(plan_of, inputs):
    operators, details = plan_of(stage_trips(*inputs, ["taxi_type"]))
    assert operators.count("Scan") == 1
    assert "vendor_id" not in details


def test_lookups_above_size_threshold_are_not_broadcast(spark, plan_of, inputs):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10b")
    try:
        assert "BroadcastExchange" not in plan_of(stage_trips(*inputs))[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_counting_duplicates_uses_single_shuffle(plan_of, inputs):
    assert (
        plan_of(get_latest_with_duplicate_counts(inputs[0]))[0].count("Exchange") == 1
    )


def test_sql_date_filter_prunes_partitions(spark, plan_of, warehouse, inputs):
    write_staging(warehouse, *inputs)
    register_views(warehouse)
    query = "SELECT count(*) FROM staging.trips WHERE pickup_date = '2022-02-03'"
    for result_df in (query_warehouse(warehouse, query), spark.sql(query)):
        assert re.search(
            r"PartitionFilters: \[.*pickup_date#\d+ = 2022-02-03", plan_of(result_df)[1]
        )
    spark.sql("DROP VIEW staging.trips")


def test_scratch_advance_deletes_previous_state(spark):
    with Scratch(spark, "steps") as scratch:
        first_df, _ = scratch.advance(spark.range(3))
        (path, *_), (second_df, _) = first_df.inputFiles(), scratch.advance(
            first_df.filter("id > 0")
        )
        assert second_df.count() == 2 and not FileSystem(spark, path).exists(path)


def test_cluster_requires_configured_shared_dir():
    def make_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_shared_dir(make_cluster_session({SHARED_DIR_SETTING: "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        get_shared_dir(make_cluster_session({}))


def test_temporary_materialization_is_deleted_on_exit(spark):
    with materialized_briefly(spark.range(5), "brief", total=F.sum("id")) as (
        df,
        metrics,
    ):
        assert (df.count(), metrics) == (5, {"total": 10})
    shared_dir = get_shared_dir(spark)
    assert not [
        name
        for name in FileSystem(spark, shared_dir).names(shared_dir)
        if name.startswith("brief")
    ]
