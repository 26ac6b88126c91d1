"""Graph analytics on the taxi zone network, with known zones as nodes and trips between them as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from farelane.functions.times import elapsed_seconds
from farelane.graph.communities import refine_communities
from farelane.graph.components import strong_components
from farelane.graph.pagerank import pagerank
from farelane.graph.paths import find_shortest_paths
from farelane.operators.distribution import exact_quantiles, lower_median_position
from farelane.plans.staging import filter_known_zones
from farelane.schemas import ROUTE_KEY
from farelane.session import materialize

# Exclude spurious edges: a single trip may be a mistyped zone, and a trip under a minute may be a meter fault.
MIN_TRIPS_PER_EDGE = 2
MIN_LEG_SECONDS = 60


def compute_zone_flows(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trip counts between known zones as ``(source, target, weight)`` edges, including self-loops."""
    flows = filter_known_zones(staged.groupBy(*ROUTE_KEY).count(), zones)
    return flows.select(*ROUTE_KEY, "count").toDF("source", "target", "weight")


def compute_zone_centrality(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's outgoing and incoming trip counts and its trip-weighted PageRank."""
    flows = materialize(compute_zone_flows(staged, zones), "zone-flows")
    scores = pagerank(_zones_to_nodes(zones), flows)
    for endpoint, count_column in (("source", "trips_out"), ("target", "trips_in")):
        scores = scores.join(
            flows.groupBy(col(endpoint).alias("node")).agg(
                F.sum("weight").alias(count_column)
            ),
            "node",
            "left",
        )
    return scores.fillna(0).select(
        col("node").alias("location_id"), "trips_out", "trips_in", "score"
    )


def find_reachability_groups(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Group zones into strongly connected components. Isolated and dead-end zones form their own groups."""
    edges = compute_zone_flows(staged, zones).filter(
        col("weight") >= MIN_TRIPS_PER_EDGE
    )
    groups = strong_components(_zones_to_nodes(zones), edges).toDF(
        "location_id", "group_id"
    )
    group_sizes = groups.groupBy("group_id").agg(count("*").alias("group_size"))
    return groups.join(group_sizes, "group_id").select(
        "location_id", "group_id", "group_size"
    )


def compute_travel_times(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute shortest travel times between zones, using each leg's lower median trip duration as its cost."""
    trips = staged.select(
        *ROUTE_KEY,
        elapsed_seconds("pickup_datetime", "dropoff_datetime").alias("seconds")
    ).filter(
        (col("pu_location_id") != col("do_location_id"))
        & (col("seconds") >= MIN_LEG_SECONDS)
    )
    routes = exact_quantiles(
        trips, ROUTE_KEY, "seconds", {"cost": lower_median_position}
    )
    valid_routes = filter_known_zones(
        routes.filter(col("row_count") >= MIN_TRIPS_PER_EDGE), zones
    )
    legs = materialize(
        valid_routes.select(*ROUTE_KEY, "cost").toDF("source", "target", "cost"), "legs"
    )
    paths = find_shortest_paths(legs).join(
        legs.withColumnRenamed("cost", "direct"), ["source", "target"], "left"
    )
    return paths.toDF(
        "from_location_id", "to_location_id", "travel_seconds", "legs", "direct_seconds"
    )


def find_service_areas(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Cluster zones into service areas by community detection on trip flows, seeded with the boroughs."""
    edges = compute_zone_flows(staged, zones).filter(col("source") != col("target"))
    boroughs = zones.select("location_id", "borough").toDF("node", "community")
    return refine_communities(edges, boroughs).toDF(
        "location_id", "trip_count", "community_id"
    )


def _zones_to_nodes(zones: DataFrame) -> DataFrame:
    return zones.select(col("location_id").alias("node"))
