"""Straightforward DuckDB reference SQL for the expected analytics results. Used only by tests."""

from farelane.plans.expected_sql import (
    TRIP_KEY_SQL,
    PICKUP_MONTH,
    STAGED_TRIPS,
    fill_null_boroughs_sql,
)
from farelane.quality.expected_sql import DATE_SPINE

_TRIPS = f"WITH trips AS (SELECT *, {PICKUP_MONTH} AS pickup_month FROM ({fill_null_boroughs_sql(STAGED_TRIPS)}))"
_BOTH_ZONES_KNOWN = "pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL"

REVENUE_SUBTOTALS = f"""{_TRIPS}
SELECT ['borough', 'taxi_type', 'month', 'all'][1 + bit_count(grouping(pickup_month, taxi_type, pickup_borough))]
           AS grain,
       pickup_month, taxi_type, pickup_borough, count(*) AS trip_count, sum(total_amount) AS total_revenue,
       avg(fare_amount) AS mean_fare, count(DISTINCT pu_location_id) AS active_zones
FROM trips GROUP BY ROLLUP (pickup_month, taxi_type, pickup_borough) HAVING count(*) > 0
"""

BOROUGH_TREND = f"""{_TRIPS}, days AS (
    SELECT b.pickup_borough, trip_date, count(pickup_datetime) AS trip_count,
           coalesce(sum(total_amount), 0) AS total_revenue
    FROM (SELECT pickup_borough, unnest(ARRAY({DATE_SPINE})) AS trip_date
          FROM (SELECT DISTINCT pickup_borough FROM trips)) AS b
    LEFT JOIN trips ON trips.pickup_borough = b.pickup_borough AND pickup_datetime::DATE = trip_date GROUP BY ALL
)
SELECT *, if(trip_date >= '2022-01-07', avg(trip_count) OVER (series ROWS 6 PRECEDING), NULL) AS mean_trips_7d,
       trip_count / nullif(lag(trip_count, 7) OVER series, 0) AS week_ratio,
       sum(total_revenue) OVER (PARTITION BY pickup_borough, month(trip_date) ORDER BY trip_date) AS month_revenue
FROM days WINDOW series AS (PARTITION BY pickup_borough ORDER BY trip_date)
"""

PAYMENT_SHARES = f"""{_TRIPS}
SELECT pickup_month, pickup_borough, payment_type_name, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_month, pickup_borough) AS trip_share,
       avg((tip_amount > 0)::INT) AS tipped_share,
       sum(tip_amount) / nullif(sum(fare_amount) FILTER (tip_amount IS NOT NULL), 0) AS tip_rate
FROM trips GROUP BY pickup_month, pickup_borough, payment_type_name
"""

BUSIEST_ROUTES = f"""{_TRIPS}
SELECT pickup_month, pickup_borough,
       row_number() OVER (PARTITION BY pickup_month, pickup_borough
                          ORDER BY trip_count DESC, pu_location_id, do_location_id) AS place,
       * EXCLUDE (pickup_month, pickup_borough)
FROM (SELECT pickup_month, pickup_borough, pu_location_id, do_location_id, pickup_zone, dropoff_zone,
             count(*) AS trip_count, sum(total_amount) AS total_revenue
      FROM trips WHERE {_BOTH_ZONES_KNOWN} GROUP BY ALL)
QUALIFY place <= 5
"""

DURATION_PERCENTILES = f"""{_TRIPS}
SELECT * EXCLUDE (sorted), sorted[ceil(50 * trip_count / 100)::BIGINT] AS p50_minutes,
       sorted[ceil(90 * trip_count / 100)::BIGINT] AS p90_minutes,
       sorted[ceil(99 * trip_count / 100)::BIGINT] AS p99_minutes, sorted[-1] AS max_minutes
FROM (SELECT pickup_borough, dropoff_borough, hour(pickup_datetime)::INT AS pickup_hour, count(*) AS trip_count,
             list_sort(list(trip_duration_minutes)) AS sorted
      FROM trips GROUP BY ALL)
"""

FARE_OUTLIERS = f"""{_TRIPS}, routes AS (
    SELECT pu_location_id AS origin, do_location_id AS destination, rate_code_id AS rate, count(*) AS group_trips,
           list_sort(list(fare_amount::DECIMAL(18, 6))) AS sorted
    FROM trips GROUP BY ALL HAVING group_trips >= 8
), limits AS (
    SELECT * EXCLUDE (sorted), sorted[ceil(group_trips / 4)::BIGINT] AS q1,
           sorted[ceil(3 * group_trips / 4)::BIGINT] AS q3, 3 * greatest(q3 - q1, 1) AS margin
    FROM routes
)
SELECT {TRIP_KEY_SQL}, rate_code_id, group_trips, q1::DOUBLE AS lower_quartile, q3::DOUBLE AS upper_quartile,
       if(fare_amount > q3, 'high', 'low') AS side
FROM trips JOIN limits
    ON pu_location_id = origin AND do_location_id = destination AND rate_code_id IS NOT DISTINCT FROM rate
WHERE fare_amount::DECIMAL(18, 6) NOT BETWEEN q1 - margin AND q3 + margin
"""

HOURLY_DEMAND = f"""{_TRIPS}
SELECT pu_location_id, weekday::INT AS pickup_weekday, hour(pickup_datetime)::INT AS pickup_hour,
       count(*) AS trip_count, count(*) / max(days) AS trips_per_day,
       median(60 * trip_distance / trip_duration_minutes)
           FILTER (trip_distance > 0 AND trip_duration_minutes > 0) AS median_mph
FROM trips JOIN (SELECT isodow(trip_date) AS weekday, count(*) AS days FROM ({DATE_SPINE}) GROUP BY ALL)
    ON weekday = isodow(pickup_datetime)
WHERE pu_location_id IS NOT NULL GROUP BY ALL
"""

NET_FLOWS = f"""{_TRIPS}, stops AS (
    SELECT unnest([pu_location_id, do_location_id]) AS location_id,
           unnest([pickup_datetime, dropoff_datetime])::DATE AS flow_date,
           unnest([pickup_borough, dropoff_borough]) AS borough, unnest([-1, 1]) AS cabs
    FROM trips WHERE {_BOTH_ZONES_KNOWN}
)
SELECT location_id, flow_date, borough, count(*) FILTER (cabs < 0) AS pickups, count(*) FILTER (cabs > 0) AS dropoffs,
       sum(cabs)::BIGINT AS net_flow,
       (sum(sum(cabs)) OVER (PARTITION BY location_id ORDER BY flow_date))::BIGINT AS running_net
FROM stops GROUP BY location_id, flow_date, borough
"""

PEAK_CONCURRENCY = f"""{_TRIPS}, events AS (
    SELECT taxi_type, unnest([pickup_datetime, dropoff_datetime]) AS moment, unnest([1, -1]) AS change FROM trips
    UNION ALL SELECT taxi_type, unnest(ARRAY({DATE_SPINE})), 0 FROM (SELECT DISTINCT taxi_type FROM trips)
)
SELECT taxi_type, moment::DATE AS service_date, max(level)::BIGINT AS peak_trips,
       first(moment ORDER BY level DESC, moment) AS peak_at
FROM (SELECT *, sum(change) OVER (PARTITION BY taxi_type ORDER BY moment) AS level FROM events)
WHERE level > 0 AND moment < '2022-05-01' GROUP BY ALL
"""

PICKUP_WAITS = f"""{_TRIPS}
SELECT location_id, taxi_type, count(*) AS dropoffs, count(*) FILTER (wait <= 3600) AS served_dropoffs,
       avg(wait) FILTER (wait <= 3600) AS mean_wait_seconds, max(wait) FILTER (wait <= 3600) AS max_wait_seconds
FROM (
    SELECT d.do_location_id AS location_id, d.taxi_type,
           (epoch_us(p.pickup_datetime) - epoch_us(d.dropoff_datetime)) / 1e6 AS wait
    FROM trips AS d ASOF LEFT JOIN trips AS p
        ON p.pu_location_id = d.do_location_id AND p.taxi_type = d.taxi_type AND d.dropoff_datetime < p.pickup_datetime
    WHERE d.do_location_id IS NOT NULL
) GROUP BY ALL
"""
