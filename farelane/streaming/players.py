"""Incrementally update player counts per name from a stream of fetched profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from farelane.operators.combine import join_null_safe
from farelane.plans.players import CURRENT_PLAYERS, count_names, newest_profiles
from farelane.schemas import INTEGER, PLAYER_STATS, TEXT, schema
from farelane.session import create_small_dataframe
from farelane.sources.profiles import (
    LANDED_RECORD_SCHEMA,
    parse_profiles,
    get_rejected_records,
)
from farelane.storage.merge import MergeResult, merge, merging
from farelane.storage.table import Partitioning, WriteDistribution, Table, TableSpec
from farelane.storage.warehouse import Warehouse
from farelane.streaming.common import start

CURRENT_NAME_COUNTS = TableSpec(
    "dataset.current_player_stats",
    PLAYER_STATS,
    Partitioning.by_hash("name"),
    WriteDistribution.BY_SIZE,
)
# The partition versions of the players table that the counts were computed from.
_COUNTED_VERSIONS = TableSpec(
    "stream_state.counted_players", schema(bucket=TEXT, version=TEXT)
)
STREAM_REJECTS = TableSpec(
    "quarantine.streamed_profile_records",
    schema(LANDED_RECORD_SCHEMA, batch_id=INTEGER),
    Partitioning("batch_id", INTEGER, lambda: col("batch_id")),
)


def start_player_stats(
    warehouse: Warehouse, records_df: DataFrame, *, available_now: bool = False
) -> StreamingQuery:
    """Incrementally update ``dataset.current_player_stats``, counting each player once under their latest name.

    Invalid profile records are quarantined by batch ID, so a replay doesn't duplicate them.
    Each batch applies +1/-1 deltas for changed names. Counts are fully recomputed only if the players table changed
    since the last completed batch: after an interrupted batch, or after another job's write.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse[STREAM_REJECTS].replace(
            get_rejected_records(batch_df).withColumn("batch_id", lit(batch_id)),
            [batch_id],
        )
        players_table = warehouse[CURRENT_PLAYERS]
        counts_table = warehouse[CURRENT_NAME_COUNTS]
        versions_table = warehouse[_COUNTED_VERSIONS]
        with merging(
            players_table, parse_profiles(batch_df), ["player_id"], newest_profiles
        ) as merge_result:
            versions = players_table.versions()
            affected_buckets = set(map(str, merge_result.partitions))
            versions_before = {
                name: versions[name] for name in versions.keys() - affected_buckets
            } | merge_result.versions_before
            if versions_before and versions_before == dict(
                versions_table.read().collect()
            ):
                _apply_name_count_deltas(counts_table, merge_result)
            else:
                counts_table.replace(count_names(players_table.read()))
        versions_table.replace(
            create_small_dataframe(
                warehouse.spark, versions.items(), _COUNTED_VERSIONS.schema
            ).coalesce(1)
        )

    return start(
        records_df.writeStream.foreachBatch(process_batch),
        warehouse,
        "player_stats",
        available_now,
    )


def _apply_name_count_deltas(counts_table: Table, merge_result: MergeResult) -> None:
    increments_df = merge_result.changes.select("name", lit(1).alias("player_count"))
    decrements_df = merge_result.changes.filter(isnotnull("replaced")).select(
        "replaced.name", lit(-1)
    )
    total = F.sum("player_count").alias("player_count")
    deltas_df = (
        increments_df.union(decrements_df)
        .groupBy("name")
        .agg(total)
        .filter(col("player_count") != 0)
    )
    buckets = [
        row[0]
        for row in deltas_df.select(counts_table.partition_name()).distinct().collect()
    ]
    existing_df = join_null_safe(
        counts_table.read(buckets), deltas_df.select("name"), ["name"], "left_semi"
    )
    merge(
        counts_table,
        existing_df.union(deltas_df).groupBy("name").agg(total),
        ["name"],
        vanishes=col("player_count") == 0,
    )
