"""Built-in graph queries that run on extracts or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from farelane.dataset import open_dataset, windowed
from farelane.graph import zones
from farelane.graph.resends import find_resend_clusters
from farelane.periods import RunWindow


@windowed
def resent_trip_clusters(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Find clusters of trips that a meter resent with timestamps shifted by a few seconds."""
    return find_resend_clusters(open_dataset(spark, data_dir).stored_staged(window))


@windowed
def zone_pagerank(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Compute each zone's PageRank centrality in the trip graph."""
    dataset = open_dataset(spark, data_dir)
    return zones.compute_zone_centrality(dataset.staged(window), dataset.lookups.zones)


@windowed
def zone_reachability_groups(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Find groups of mutually reachable zones (strongly connected components of the trip graph)."""
    dataset = open_dataset(spark, data_dir)
    return zones.find_reachability_groups(dataset.staged(window), dataset.lookups.zones)


@windowed
def fastest_zone_paths(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Compute a travel-time matrix between zones, including pairs with no direct trip."""
    dataset = open_dataset(spark, data_dir)
    return zones.compute_travel_times(dataset.staged(window), dataset.lookups.zones)


@windowed
def zone_communities(
    spark: SparkSession, data_dir: str, window: RunWindow | None = None
) -> DataFrame:
    """Group zones into service areas so that most trips start and end in the same area."""
    dataset = open_dataset(spark, data_dir)
    return zones.find_service_areas(dataset.staged(window), dataset.lookups.zones)
