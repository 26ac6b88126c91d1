"""Straightforward DuckDB reference queries for the expected output of the batch jobs. Run only by tests."""

from farelane.schemas import TRIP_DETAILS, TRIP_KEY
from farelane.sources.expected_sql import PARSED_PROFILES

TRIP_KEY_SQL = ", ".join(TRIP_KEY)
TRIP_DETAILS_SQL = ", ".join(TRIP_DETAILS)
IN_WINDOW = "pickup_datetime >= '2022-01-01' AND pickup_datetime < '2022-05-01'"
IS_VALID = """coalesce(
    fare_amount >= 0 AND trip_distance >= 0 AND total_amount >= 0
    AND NOT isnan(fare_amount + trip_distance + total_amount)
    AND dropoff_datetime >= pickup_datetime AND coalesce(tip_amount, 0) >= 0, false)"""
PICKUP_MONTH = "date_trunc('month', pickup_datetime)::DATE"


def null_safe_equals_sql(
    left: str, right: str, columns: tuple[str, ...] = TRIP_KEY
) -> str:
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in columns
    )


def total(amount: str) -> str:
    return f"sum(({amount})::DECIMAL(18, 6))::DOUBLE"


def mean(amount: str) -> str:
    """Build SQL for a mean rounded to two decimals (half away from zero) using integer arithmetic."""
    numerator = f"(sum({amount}::DECIMAL(18, 6)) * 1000000)::HUGEINT"
    denominator = f"(count({amount})::HUGEINT * 10000)"
    return f"sign({numerator}) * ((2 * abs({numerator}) + {denominator}) // (2 * {denominator})) / 100"


def extracted_before_sql(cutoff: str) -> str:
    return f"SELECT * FROM raw_trips WHERE extracted_at < '{cutoff}'"


def latest_valid_rows_sql(
    raw_sql: str = "FROM raw_trips", start: str = "2022-01-01", end: str = "2022-05-01"
) -> str:
    return f"""
    SELECT DISTINCT ON ({TRIP_KEY_SQL}) * FROM ({raw_sql})
    WHERE pickup_datetime >= '{start}' AND pickup_datetime < '{end}' AND {IS_VALID}
    ORDER BY extracted_at DESC, {TRIP_DETAILS_SQL}"""


def staged_trips_sql(deduplicated_sql: str, zones_sql: str = "FROM zone_lookup") -> str:
    zone_columns = [
        f"(SELECT {name} FROM ({zones_sql}) WHERE location_id = {location_col}) AS {prefix}_{name}"
        for prefix, location_col in (
            ("pickup", "pu_location_id"),
            ("dropoff", "do_location_id"),
        )
        for name in ("borough", "zone", "service_zone")
    ]
    return f"""
    SELECT * EXCLUDE (payment_type, extracted_at),
           (SELECT payment_type_name FROM payment_lookup WHERE payment_type_id = payment_type) AS payment_type_name,
           (SELECT rate_code_name FROM rate_code_lookup WHERE rate_code_id = winner.rate_code_id) AS rate_code_name,
           {", ".join(zone_columns)},
           round(date_sub('second', pickup_datetime, dropoff_datetime) / 60, 2) AS trip_duration_minutes
    FROM ({deduplicated_sql}) AS winner"""


def trips_report_sql(staged_sql: str) -> str:
    return f"""
    SELECT pickup_datetime::DATE AS trip_date, taxi_type, payment_type_name, count(*) AS trip_count,
           sum(passenger_count)::BIGINT AS total_passengers, {total("fare_amount")} AS total_fare,
           {total("tip_amount")} AS total_tip, {total("tolls_amount")} AS total_tolls,
           {total("total_amount")} AS total_revenue, {mean("fare_amount")} AS avg_fare,
           {mean("tip_amount")} AS avg_tip, {mean("trip_distance")} AS avg_distance,
           {mean("trip_duration_minutes")} AS avg_duration_minutes, {mean("passenger_count")} AS avg_passengers
    FROM ({staged_sql}) GROUP BY ALL"""


def fill_null_boroughs_sql(staged_sql: str) -> str:
    return f"""
    SELECT * REPLACE (ifnull(pickup_borough, 'Unknown') AS pickup_borough,
                      ifnull(dropoff_borough, 'Unknown') AS dropoff_borough)
    FROM ({staged_sql})"""


def borough_report_sql(staged_sql: str) -> str:
    return f"""
    SELECT pickup_datetime::DATE AS trip_date, pickup_borough, dropoff_borough, taxi_type, count(*) AS trip_count,
           {mean("fare_amount")} AS avg_fare, {mean("trip_distance")} AS avg_distance,
           {mean("trip_duration_minutes")} AS avg_duration_minutes, {total("total_amount")} AS total_revenue
    FROM ({fill_null_boroughs_sql(staged_sql)}) GROUP BY ALL"""


def rate_code_report_sql(staged_sql: str) -> str:
    return f"""
    SELECT pickup_datetime::DATE AS trip_date, taxi_type, ifnull(rate_code_name, 'unknown') AS rate_code_name,
           count(*) AS trip_count, {mean("fare_amount")} AS avg_fare, {mean("trip_distance")} AS avg_distance,
           {mean("tip_amount")} AS avg_tip, {total("total_amount")} AS total_revenue
    FROM ({staged_sql}) GROUP BY ALL"""


VALID_ROWS = f"SELECT * FROM raw_trips WHERE {IN_WINDOW} AND {IS_VALID}"
STAGED_TRIPS = staged_trips_sql(latest_valid_rows_sql())
TRIPS_REPORT = trips_report_sql(STAGED_TRIPS)
BOROUGH_REPORT = borough_report_sql(STAGED_TRIPS)
RATE_CODE_REPORT = rate_code_report_sql(STAGED_TRIPS)
PLAYERS_PER_NAME = "FROM players SELECT name, count(*) AS player_count GROUP BY name"

BUSIEST_PAYMENT_TYPES = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, payment_type_name) AS place, payment_type_name, count(*) AS trip_count
FROM ({STAGED_TRIPS}) GROUP BY payment_type_name QUALIFY place <= 10
"""

LAYER_OVERVIEW = f"""
SELECT * FROM (SELECT taxi_type, count(*) AS raw_rows FROM raw_trips GROUP BY ALL)
LEFT JOIN (
    SELECT taxi_type, count(*) AS staged_trips, count(pickup_zone) AS trips_from_listed_zones,
           count(*) AS reported_trips, max(pickup_datetime)::DATE AS last_day
    FROM ({STAGED_TRIPS}) GROUP BY ALL
) USING (taxi_type)
"""

LATEST_RAW_ROWS = f"""
SELECT DISTINCT ON ({TRIP_KEY_SQL}) *, count(*) OVER trip AS copies, count(DISTINCT extracted_at) OVER trip AS extractions
FROM raw_trips WINDOW trip AS (PARTITION BY {TRIP_KEY_SQL}) ORDER BY extracted_at DESC, {TRIP_DETAILS_SQL}
"""

TRIP_VERSIONS = f"""
WITH kept AS (
    SELECT DISTINCT ON ({TRIP_KEY_SQL}, extracted_at) * FROM ({VALID_ROWS}) ORDER BY {TRIP_DETAILS_SQL}
), starts AS (
    SELECT * FROM kept
    QUALIFY to_json(({TRIP_DETAILS_SQL}))
        IS DISTINCT FROM lag(to_json(({TRIP_DETAILS_SQL}))) OVER (PARTITION BY {TRIP_KEY_SQL} ORDER BY extracted_at)
)
SELECT * EXCLUDE (extracted_at), row_number() OVER trip AS version_number, extracted_at AS valid_from,
       lead(extracted_at) OVER trip AS valid_to
FROM starts WINDOW trip AS (PARTITION BY {TRIP_KEY_SQL} ORDER BY extracted_at)
"""


def _column_corrections_sql(name: str) -> str:
    is_categorical = name in ("taxi_type", "payment_type", "rate_code_id", "vendor_id")
    return f"""
    SELECT date_trunc('month', b.pickup_datetime)::DATE AS pickup_month, '{name}' AS column_name,
           count(*) AS corrections, count(*) - count(a.{name}) AS filled, count(*) - count(b.{name}) AS cleared,
           {"NULL::DOUBLE" if is_categorical else total(f"ifnull(b.{name}, 0) - ifnull(a.{name}, 0)")} AS net_change
    FROM versions AS a JOIN versions AS b ON {null_safe_equals_sql("a", "b")} AND a.version_number + 1 = b.version_number
    WHERE a.{name} IS DISTINCT FROM b.{name} GROUP BY pickup_month"""


CHANGES_PER_COLUMN = f"""
WITH versions AS MATERIALIZED ({TRIP_VERSIONS}) {" UNION ALL ".join(map(_column_corrections_sql, TRIP_DETAILS))}
"""

RESTATED_REPORT_ROWS = f"""
SELECT * FROM (
    SELECT coalesce(a.trip_date, b.trip_date) AS trip_date, coalesce(a.taxi_type, b.taxi_type) AS taxi_type,
           coalesce(a.payment_type_name, b.payment_type_name) AS payment_type_name,
           CASE WHEN a.trip_count IS NULL THEN 'added' WHEN b.trip_count IS NULL THEN 'removed'
                WHEN a.trip_count <> b.trip_count OR abs(a.total_revenue - b.total_revenue) >= 0.005 THEN 'changed'
           END AS difference,
           a.trip_count AS old_trips, b.trip_count AS new_trips,
           a.total_revenue AS old_revenue, b.total_revenue AS new_revenue
    FROM ({trips_report_sql(staged_trips_sql(latest_valid_rows_sql(extracted_before_sql("2022-04-01"))))}) AS a
    FULL JOIN ({TRIPS_REPORT}) AS b ON {null_safe_equals_sql("a", "b", ("trip_date", "taxi_type", "payment_type_name"))}
) WHERE difference IS NOT NULL
"""

ARRIVAL_LAGS = f"""
SELECT pickup_month, lag_days, count(*) AS trip_count,
       sum(count(*)) OVER (PARTITION BY pickup_month ORDER BY lag_days)
           / sum(count(*)) OVER (PARTITION BY pickup_month) AS cumulative_share
FROM (
    SELECT {PICKUP_MONTH} AS pickup_month, min(extracted_at)::DATE - pickup_datetime::DATE AS lag_days
    FROM ({VALID_ROWS}) GROUP BY {TRIP_KEY_SQL}
) GROUP BY pickup_month, lag_days
"""

FARES_NET_OF_REFUNDS = f"""
SELECT coalesce(t.pickup_datetime, r.pickup_datetime)::DATE AS trip_date, count(t.fare_amount) AS trip_count,
       coalesce(sum(t.fare_amount), 0) AS gross_fare, count(r.fare_amount) AS refunds,
       count(t.fare_amount + r.fare_amount) AS matched_refunds,
       coalesce(sum(t.fare_amount) FILTER (r.fare_amount IS NOT NULL), 0) AS refunded_fare,
       coalesce(sum(t.fare_amount) FILTER (r.fare_amount IS NULL), 0) AS net_fare
FROM ({latest_valid_rows_sql()}) AS t
FULL JOIN (SELECT DISTINCT {TRIP_KEY_SQL} FROM raw_trips WHERE {IN_WINDOW} AND fare_amount < 0) AS r
    ON {null_safe_equals_sql("t", "r", TRIP_KEY[:4])} AND t.fare_amount = -r.fare_amount
GROUP BY ALL
"""

COMPACTED_RAW_TRIPS = "SELECT * EXCLUDE (extracted_at), max(extracted_at) AS extracted_at FROM raw_trips GROUP BY ALL"

LATEST_PROFILES = f"SELECT DISTINCT ON (player_id) * FROM ({PARSED_PROFILES}) ORDER BY fetched_at DESC, fetch_id DESC"

UPSERTED_PLAYERS = f"""
WITH target AS (
    SELECT DISTINCT ON (player_id) * FROM players
    ORDER BY last_online DESC, username, name, country, followers, status, joined
), changes AS ({LATEST_PROFILES})
SELECT *, NULL::TIMESTAMP AS fetched_at, 'kept' AS outcome FROM target ANTI JOIN changes USING (player_id)
UNION ALL BY NAME
SELECT * EXCLUDE (fetch_id), if(player_id IN (SELECT player_id FROM target), 'replaced', 'inserted') AS outcome
FROM changes
"""

NAME_VARIANTS = r"""
SELECT normal_name, count(*) AS row_count, count(DISTINCT player_id) AS player_count,
       count(DISTINCT name) AS spellings, first(name ORDER BY uses DESC, name) AS usual_spelling
FROM (
    SELECT *, trim(regexp_replace(lower(nfc_normalize(name)), '[ \t\r\n]+', ' ', 'g'), ' ') AS normal_name,
           count(*) OVER (PARTITION BY name) AS uses
    FROM players
) WHERE normal_name <> '' GROUP BY normal_name
"""
