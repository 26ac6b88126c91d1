"""DuckDB reference queries for graph results that can be expressed as a transitive closure. Used only in tests."""

from farelane.plans.expected_sql import TRIP_KEY_SQL, latest_valid_rows_sql

RESEND_CLUSTERS = f"""
WITH RECURSIVE trips AS MATERIALIZED (
    SELECT {TRIP_KEY_SQL}, row_number() OVER (ORDER BY pickup_datetime, dropoff_datetime) AS id FROM ({latest_valid_rows_sql()})
), links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM trips AS a JOIN trips AS b USING (pu_location_id, do_location_id, fare_amount)
    WHERE a.id <> b.id AND abs(epoch_us(a.pickup_datetime) - epoch_us(b.pickup_datetime)) <= 10000000
      AND abs(epoch_us(a.dropoff_datetime) - epoch_us(b.dropoff_datetime)) <= 10000000
), reached AS (
    FROM links UNION SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id
)
SELECT trips.* EXCLUDE (id), head.pickup_datetime AS first_pickup, head.dropoff_datetime AS first_dropoff,
       trips.id = head.id AS is_first, cluster_size
FROM trips JOIN (SELECT id, min(other) AS first_id, count(*) AS cluster_size FROM reached GROUP BY id) USING (id)
JOIN trips AS head ON head.id = first_id
"""

REACHABILITY_GROUPS = f"""
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT pu_location_id AS a, do_location_id AS b FROM ({latest_valid_rows_sql()})
    WHERE do_location_id IN (SELECT location_id FROM zone_lookup) GROUP BY ALL HAVING count(*) >= 2
), reached AS (
    SELECT location_id AS a, location_id AS b FROM zone_lookup
    UNION SELECT reached.a, edges.b FROM reached JOIN edges ON reached.b = edges.a
)
SELECT a AS location_id, min(b) AS group_id, count(*) AS group_size
FROM (FROM reached INTERSECT SELECT b, a FROM reached) GROUP BY a
"""
