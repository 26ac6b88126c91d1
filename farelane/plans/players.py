"""Player jobs: load landed profiles, count them by name, and maintain one current row per player."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc_nulls_last,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from farelane.functions.text import normalize_name
from farelane.operators.ranking import deduplicate_by_key, latest_first_order
from farelane.quality.suite import (
    BLOCKING,
    CheckPolicy,
    RunResult,
    make_blocked_result,
    verify,
)
from farelane.schemas import FETCHED_PROFILE, PLAYER, drop_fields
from farelane.session import run_concurrently
from farelane.sources.profiles import (
    LANDED_RECORD_SCHEMA,
    parse_profiles,
    read_records,
    get_rejected_records,
)
from farelane.storage.merge import merge
from farelane.storage.table import Partitioning, WriteDistribution, TableSpec
from farelane.storage.warehouse import PLAYER_STATS, PLAYERS, Warehouse

REJECTED_PROFILES = TableSpec("quarantine.profile_records", LANDED_RECORD_SCHEMA)
CURRENT_PLAYERS = TableSpec(
    "dataset.current_players",
    FETCHED_PROFILE,
    Partitioning.by_hash("player_id"),
    WriteDistribution.BY_SIZE,
)


def count_names(players: DataFrame) -> DataFrame:
    """Count rows by exact name. Null names form one group."""
    return players.groupBy("name").agg(count("*").alias("player_count"))


def load_profiles(warehouse: Warehouse, landing_dir: str) -> None:
    """Overwrite the players table with the profiles in ``landing_dir`` and quarantine rejected records."""
    records = read_records(warehouse.spark, landing_dir)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse[PLAYERS].replace(parse_profiles(records)),
        lambda: warehouse[REJECTED_PROFILES].replace(get_rejected_records(records)),
    )


def refresh_player_stats(
    warehouse: Warehouse, players: DataFrame, checks: CheckPolicy = BLOCKING
) -> RunResult:
    """Overwrite and validate the table of counts per name."""
    warehouse[PLAYER_STATS].replace(count_names(players))
    return RunResult([verify(warehouse, PLAYER_STATS, "players", checks)])


def refresh_player_tables(
    warehouse: Warehouse, landing_dir: str, checks: CheckPolicy = BLOCKING
) -> RunResult:
    """Load the landed profiles, then rebuild and validate the counts per name."""
    load_profiles(warehouse, landing_dir)
    load_result = RunResult(
        [verify(warehouse, PLAYERS, "players", checks)]
        if PLAYERS.name in checks.attached
        else []
    )
    if checks.blocking and not load_result.ok:
        return load_result + make_blocked_result([PLAYER_STATS])
    return load_result + refresh_player_stats(
        warehouse, warehouse[PLAYERS].read(), checks
    )


def newest_profiles(profiles: DataFrame) -> DataFrame:
    """Return each player's most recently fetched profile, or the row with the latest ``last_online`` if none exists."""
    fetch_order = [desc_nulls_last("fetched_at"), desc_nulls_last("fetch_id")]
    tiebreakers = latest_first_order(
        "last_online", drop_fields(PLAYER, "player_id", "last_online").names
    )
    return deduplicate_by_key(profiles, ["player_id"], [*fetch_order, *tiebreakers])


def seed_current_players(warehouse: Warehouse, players: DataFrame) -> None:
    """Initialize ``dataset.current_players`` from a bulk export, which any later fetch overrides."""
    warehouse[CURRENT_PLAYERS].replace(newest_profiles(players.to(FETCHED_PROFILE)))


def upsert_profiles(warehouse: Warehouse, profiles: DataFrame) -> None:
    """Upsert fetched profiles into ``dataset.current_players``. A newer profile replaces the whole row."""
    merge(warehouse[CURRENT_PLAYERS], profiles, ["player_id"], newest_profiles)


def classify_upsert_outcomes(exported: DataFrame, current: DataFrame) -> DataFrame:
    """Mark each current player as ``kept`` from the export, ``replaced`` by a fetch, or ``inserted``."""
    exported_ids = exported.select("player_id", lit(True).alias("exported")).distinct()
    outcome = (
        when(isnull("fetched_at"), "kept")
        .when(col("exported"), "replaced")
        .otherwise("inserted")
    )
    return current.join(exported_ids, "player_id", "left").select(
        *PLAYER.names, "fetched_at", outcome.alias("outcome")
    )


def summarize_name_variants(players: DataFrame) -> DataFrame:
    """Count rows, players and spellings per name, after normalizing case, whitespace and Unicode form.

    ``usual_spelling`` is the spelling with the most rows. Ties go to the first in code-point order.
    """
    name_counts = (
        players.filter(col("name").isNotNull())
        .groupBy("name", "player_id")
        .agg(count("*").alias("rows"))
        .withColumn("normal_name", normalize_name("name"))
        .filter(col("normal_name") != "")
    )
    spellings = (
        name_counts.groupBy("normal_name", "name")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("normal_name")
        .agg(
            count("*").alias("spellings"),
            min_by("name", struct(-col("rows"), "name")).alias("usual_spelling"),
        )
    )
    player_counts = name_counts.groupBy("normal_name").agg(
        F.sum("rows").alias("row_count"),
        count_distinct("player_id").alias("player_count"),
    )
    return player_counts.join(spellings, "normal_name")
