"""Unoptimized DuckDB reference queries for the expected results of the checks and audits. Used only by tests."""

from collections.abc import Iterable

from farelane.plans.expected_sql import (
    BOROUGH_REPORT,
    IN_WINDOW,
    IS_VALID,
    TRIP_KEY_SQL,
    PICKUP_MONTH,
    PLAYERS_PER_NAME,
    RATE_CODE_REPORT,
    STAGED_TRIPS,
    TRIPS_REPORT,
    extracted_before_sql,
    null_safe_equals_sql,
    staged_trips_sql,
    latest_valid_rows_sql,
)
from farelane.schemas import INTEGER, RAW_TRIP, DOUBLE, STAGED_TRIP, TRIP_KEY
from farelane.sources.expected_sql import from_text

DATE_SPINE = "SELECT range::DATE AS trip_date FROM range(DATE '2022-01-01', DATE '2022-05-01', INTERVAL 1 DAY)"

_IMPLAUSIBLE_FARE = """avg_fare NOT BETWEEN 0 AND 500 AND trip_count > 10
    AND payment_type_name NOT IN ('dispute', 'unknown', 'voided_trip')"""
_OBSERVED_SQL_TEMPLATES = {
    "not_null": "count(*) - count({0})",
    "unique": "count({0}) - count(DISTINCT {0})",
    "positive": "count(*) FILTER ({0} <= 0)",
    "non_negative": "count(*) FILTER ({0} < 0)",
}


def union_all_sql(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def _check_sql(
    name: str, observed: str, column: str | None = None, passes: str = "= 0"
) -> str:
    column_literal = f"'{column}'" if column else "NULL::VARCHAR"
    return f"""SELECT {column_literal} AS column_name, '{name}' AS check_name, {observed} AS observed,
        observed {passes} AS passed FROM checked"""


def _table_checks_sql(
    table: str, rows: str, *custom_checks: str, **columns: str
) -> str:
    column_checks = [
        (check_type, name)
        for check_type, names in columns.items()
        for name in names.split()
    ]
    results = union_all_sql(
        [
            *(
                _check_sql(
                    check_type, _OBSERVED_SQL_TEMPLATES[check_type].format(name), name
                )
                for check_type, name in column_checks
            ),
            *custom_checks,
        ]
    )
    return f"WITH checked AS MATERIALIZED ({rows}) SELECT '{table}' AS table_name, * FROM ({results})"


_TAXI_TYPE_CHECK = _check_sql(
    "accepted_values",
    "count(*) FILTER (taxi_type NOT IN ('yellow', 'green'))",
    "taxi_type",
)


def staging_checks_sql(staged_sql: str) -> str:
    return _table_checks_sql(
        "staging.trips",
        staged_sql,
        _TAXI_TYPE_CHECK,
        _check_sql(
            "dropoff_after_pickup",
            "count(*) FILTER (pickup_datetime > dropoff_datetime)",
        ),
        _check_sql("row_count_greater_than_zero", "count(*)", passes="> 0"),
        not_null="pickup_datetime dropoff_datetime pu_location_id do_location_id fare_amount taxi_type total_amount",
        non_negative="passenger_count trip_distance tip_amount tolls_amount trip_duration_minutes",
    )


def report_checks_sql(trips_sql: str, boroughs_sql: str, rate_codes_sql: str) -> str:
    common_checks = {
        "not_null": "trip_date",
        "positive": "trip_count",
        "non_negative": "total_revenue",
    }
    trips_overrides = {
        "not_null": "trip_date taxi_type",
        "non_negative": "total_passengers total_fare total_tip total_tolls total_revenue",
    }
    fare_check = _check_sql(
        "avg_fare_reasonable", f"count(*) FILTER ({_IMPLAUSIBLE_FARE})"
    )
    return union_all_sql(
        [
            _table_checks_sql(
                "reports.trips_report",
                trips_sql,
                fare_check,
                **(common_checks | trips_overrides),
            ),
            _table_checks_sql("reports.borough_report", boroughs_sql, **common_checks),
            _table_checks_sql(
                "reports.rate_code_report", rate_codes_sql, **common_checks
            ),
        ]
    )


def player_checks_sql(counts_sql: str) -> str:
    row_count_check = _check_sql(
        "row count is greater than zero", "count(*)", passes="> 1"
    )
    columns = {
        "not_null": "name player_count",
        "unique": "name",
        "positive": "player_count",
    }
    return _table_checks_sql(
        "dataset.player_stats", counts_sql, row_count_check, **columns
    )


def _lookup_checks_sql(
    table: str, key: str, label_columns: str, **extra_checks: str
) -> str:
    return _table_checks_sql(
        f"ingestion.{table}",
        f"FROM {table}",
        not_null=f"{key} {label_columns}",
        unique=key,
        **extra_checks,
    )


LOOKUP_CHECKS = union_all_sql(
    [
        _lookup_checks_sql("payment_lookup", "payment_type_id", "payment_type_name"),
        _lookup_checks_sql("rate_code_lookup", "rate_code_id", "rate_code_name"),
        _lookup_checks_sql(
            "zone_lookup",
            "location_id",
            "borough zone service_zone",
            positive="location_id",
        ),
    ]
)
STAGING_CHECKS = staging_checks_sql(STAGED_TRIPS)
REPORT_CHECKS = report_checks_sql(TRIPS_REPORT, BOROUGH_REPORT, RATE_CODE_REPORT)
ALL_CHECKS = union_all_sql(
    [LOOKUP_CHECKS, STAGING_CHECKS, REPORT_CHECKS, player_checks_sql(PLAYERS_PER_NAME)]
)

INPUT_COLUMN_CHECKS = union_all_sql(
    [
        _table_checks_sql(
            "raw_trips",
            "FROM raw_trips",
            _TAXI_TYPE_CHECK,
            not_null="pickup_datetime",
            positive="passenger_count",
            non_negative="fare_amount",
        ),
        _table_checks_sql(
            "players",
            "FROM players",
            _check_sql(
                "accepted_values",
                "count(*) FILTER (status NOT IN ('free', 'member', 'closed'))",
                "status",
            ),
            not_null="name",
            unique="player_id username name",
            non_negative="followers",
        ),
    ]
)

INPUT_QUERY_CHECKS = """
SELECT check_name, observed::BIGINT AS observed, expected::BIGINT AS expected,
       observed IS NOT DISTINCT FROM expected AS passed
FROM (VALUES
    ('dropoff_after_pickup', (NOT EXISTS (FROM raw_trips WHERE pickup_datetime > dropoff_datetime))::BIGINT, 1),
    ('more_than_one_player', (EXISTS (FROM players OFFSET 1))::BIGINT, 1),
    ('unmatched_payments',
     (SELECT count(payment_type) FROM raw_trips
      WHERE payment_type NOT IN (SELECT payment_type_id FROM payment_lookup)), 0),
    ('fewest_passengers', (SELECT min(passenger_count) FROM raw_trips), 0)
) AS checks(check_name, observed, expected)
"""

TABLE_ROW_COUNTS = union_all_sql(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({rows})"
    for name, rows in {
        "ingestion.trips": "FROM raw_trips",
        "ingestion.payment_lookup": "FROM payment_lookup",
        "ingestion.rate_code_lookup": "FROM rate_code_lookup",
        "ingestion.zone_lookup": "FROM zone_lookup",
        "staging.trips": STAGED_TRIPS,
        "reports.trips_report": TRIPS_REPORT,
        "reports.borough_report": BOROUGH_REPORT,
        "reports.rate_code_report": RATE_CODE_REPORT,
        "dataset.players": "FROM players",
        "dataset.player_stats": PLAYERS_PER_NAME,
    }.items()
)

ROW_RECONCILIATION = f"""
SELECT pickup_datetime::DATE AS pickup_date, count(*) AS raw_rows, count(*) FILTER (NOT inside) AS outside_rows,
       count(*) FILTER (inside AND NOT sound) AS invalid_rows,
       count(*) FILTER (inside AND sound) - count(DISTINCT ({TRIP_KEY_SQL})) FILTER (inside AND sound) AS duplicate_rows,
       count(DISTINCT ({TRIP_KEY_SQL})) FILTER (inside AND sound) AS staged_rows,
       staged_rows AS payment_trips, staged_rows AS borough_trips, staged_rows AS rate_code_trips
FROM (SELECT *, coalesce({IN_WINDOW}, false) AS inside, {IS_VALID} AS sound FROM raw_trips) GROUP BY pickup_date
"""

REJECTED_ROWS = f"""
SELECT *, CASE WHEN pickup_datetime IS NULL THEN 'no_pickup' WHEN NOT ({IN_WINDOW}) THEN 'outside_window'
               WHEN coalesce(fare_amount, -1) < 0 OR isnan(fare_amount) THEN 'bad_fare'
               WHEN coalesce(trip_distance, -1) < 0 OR isnan(trip_distance) THEN 'bad_distance'
               WHEN coalesce(total_amount, -1) < 0 OR isnan(total_amount) THEN 'bad_total'
               WHEN coalesce(pickup_datetime > dropoff_datetime, true) THEN 'bad_dropoff'
               WHEN tip_amount < 0 THEN 'negative_tip' END AS reason
FROM raw_trips WHERE reason IS NOT NULL
"""

TRIPS_FAILING_CHECKS = f"""
SELECT {TRIP_KEY_SQL}, taxi_type, passenger_count, tolls_amount,
       concat_ws(',', if(do_location_id IS NULL, 'do_location_id.not_null', NULL),
                      if(passenger_count < 0, 'passenger_count.non_negative', NULL),
                      if(pu_location_id IS NULL, 'pu_location_id.not_null', NULL),
                      if(taxi_type NOT IN ('yellow', 'green'), 'taxi_type.accepted_values', NULL),
                      if(tolls_amount < 0, 'tolls_amount.non_negative', NULL)) AS failed_checks
FROM ({STAGED_TRIPS}) WHERE failed_checks <> ''
"""

UNMATCHED_CODES = union_all_sql(
    f"""SELECT '{column}' AS column_name, {column} AS code, count(*) AS row_count,
               count(*) / (SELECT count(*) FROM raw_trips) AS row_share,
               min(extracted_at) AS first_extracted, max(extracted_at) AS last_extracted
        FROM raw_trips WHERE {column} IS NULL OR {column} NOT IN (SELECT #1 FROM {lookup}) GROUP BY {column}"""
    for column, lookup in {
        "payment_type": "payment_lookup",
        "rate_code_id": "rate_code_lookup",
        "pu_location_id": "zone_lookup",
        "do_location_id": "zone_lookup",
    }.items()
)

KEY_COLLISIONS = f"""
SELECT pickup_datetime, pu_location_id, do_location_id, fare_amount, count(*) AS trip_count,
       min(dropoff_datetime) AS first_dropoff, max(dropoff_datetime) AS last_dropoff, sum(total_amount) AS total_revenue
FROM ({STAGED_TRIPS}) GROUP BY ALL HAVING trip_count > 1
"""

VENDORS_BEHIND_IMPLAUSIBLE_FARES = f"""
SELECT trip_date, taxi_type, payment_type_name, vendor_id, avg_fare AS group_avg_fare, count(*) AS trip_count,
       count(*) FILTER (fare_amount > 500) AS high_fares, avg(fare_amount) AS mean_fare
FROM (SELECT *, pickup_datetime::DATE AS trip_date FROM ({STAGED_TRIPS}))
JOIN (FROM ({TRIPS_REPORT}) WHERE {_IMPLAUSIBLE_FARE}) USING (trip_date, taxi_type, payment_type_name)
GROUP BY ALL
"""

NUMERIC_PROFILE = union_all_sql(
    f"""SELECT taxi_type, '{field.name}' AS column_name, count(*) AS row_count, count(*) - count(x) AS null_count,
               count(*) FILTER (x = 0) AS zero_count, count(*) FILTER (x < 0) AS negative_count,
               count(DISTINCT x) AS distinct_count, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value
        FROM (SELECT taxi_type, if(isnan({field.name}), NULL, {field.name}::DOUBLE) AS x FROM raw_trips)
        GROUP BY taxi_type"""
    for field in RAW_TRIP
    if field.dataType in (INTEGER, DOUBLE)
)

VENDOR_RANKING = f"""
SELECT *, (invalid_rows + incomplete_rows) / row_count AS faulty_share,
       rank() OVER (PARTITION BY pickup_month ORDER BY faulty_share) AS place
FROM (
    SELECT {PICKUP_MONTH} AS pickup_month, vendor_id, count(*) AS row_count,
           count(*) FILTER (NOT {IS_VALID}) AS invalid_rows,
           count(*) FILTER ({IS_VALID}
               AND passenger_count + payment_type + rate_code_id + pu_location_id + do_location_id IS NULL
           ) AS incomplete_rows,
           count(*) FILTER ({IS_VALID}) - count(DISTINCT ({TRIP_KEY_SQL})) FILTER ({IS_VALID}) AS repeated_rows
    FROM raw_trips WHERE {IN_WINDOW} GROUP BY ALL
)
"""

MISFILED_COUNTS = """
SELECT file_name, file_month, count(*) AS row_count, count(*) FILTER (ahead = 0) AS in_month,
       count(*) FILTER (ahead = -1) AS previous_month, count(*) FILTER (ahead < -1) AS earlier,
       count(*) FILTER (ahead > 0) AS later, count(*) - count(pickup) AS no_pickup,
       min(pickup) AS first_pickup, max(pickup) AS last_pickup
FROM (
    SELECT *, (file_name[-15:-9] || '-01')::DATE AS file_month, date_diff('month', file_month, pickup) AS ahead
    FROM (SELECT file_name, tpep_pickup_datetime AS pickup FROM yellow_tripdata
          UNION ALL SELECT file_name, lpep_pickup_datetime FROM green_tripdata)
) GROUP BY ALL
"""

VOLUME_ANOMALIES = f"""
SELECT *, median(trip_count) OVER (PARTITION BY taxi_type, isodow(trip_date)) AS usual_trips,
       CASE WHEN trip_count = 0 THEN 'missing' WHEN trip_count < usual_trips / 2 THEN 'low'
            WHEN trip_count > usual_trips * 2 THEN 'high' ELSE 'normal' END AS verdict
FROM (
    SELECT trip_date, d.taxi_type, count(pickup_datetime) AS trip_count
    FROM (SELECT trip_date, unnest(['yellow', 'green']) AS taxi_type FROM ({DATE_SPINE})) AS d
    LEFT JOIN ({STAGED_TRIPS}) AS t ON t.taxi_type = d.taxi_type AND pickup_datetime::DATE = trip_date
    GROUP BY ALL
)
"""

MONTHLY_DRIFT = f"""
WITH samples AS (
    UNPIVOT (SELECT taxi_type, {PICKUP_MONTH} AS pickup_month, fare_amount, trip_distance, trip_duration_minutes
             FROM ({STAGED_TRIPS}))
    ON fare_amount, trip_distance, trip_duration_minutes INTO NAME column_name VALUE x
), pooled AS (
    SELECT *, 1 AS own FROM samples
    UNION ALL SELECT * REPLACE ((pickup_month + INTERVAL 1 MONTH)::DATE AS pickup_month), 0 FROM samples
), curves AS (
    SELECT *, sum(own) OVER pool AS n, sum(1 - own) OVER pool AS m,
           sum(own) OVER (pool ORDER BY x) / n - sum(1 - own) OVER (pool ORDER BY x) / m AS gap
    FROM pooled WINDOW pool AS (PARTITION BY taxi_type, pickup_month, column_name)
)
SELECT taxi_type, pickup_month, column_name, n::BIGINT AS trip_count, m::BIGINT AS previous_count,
       max(abs(gap)) AS drift
FROM curves WHERE n > 0 AND m > 0 GROUP BY ALL
"""

# Compare the fare as a string, because DuckDB has otherwise been seen to miss a NaN in a Parquet column.
FILE_OVERLAP = f"""
WITH keyed AS (
    SELECT file_name, file_name[-15:] || file_name AS position,
           to_json((pickup, dropoff, pulocationid, dolocationid, nullif(fare_amount::VARCHAR, 'nan'))) AS trip
    FROM (SELECT *, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff FROM yellow_tripdata
          UNION ALL BY NAME
          SELECT *, lpep_pickup_datetime AS pickup, lpep_dropoff_datetime AS dropoff FROM green_tripdata
          UNION ALL BY NAME
          FROM (SELECT file_name, {", ".join(map(from_text, TRIP_KEY))} FROM text_tripdata)
               AS typed(file_name, pickup, dropoff, pulocationid, dolocationid, fare_amount))
)
SELECT file_name, count(*) AS row_count, count(*) - count(DISTINCT trip) AS repeated_rows,
       count(DISTINCT trip) FILTER (position > earliest) AS redelivered_trips,
       count(DISTINCT trip) FILTER (position = earliest) AS new_trips
FROM keyed JOIN (SELECT trip, min(position) AS earliest FROM keyed GROUP BY trip) USING (trip) GROUP BY file_name
"""

# The row checks that staging's own filters don't already guarantee.
_VIOLATION_PREDICATES = {
    "pu_location_id.not_null": "pu_location_id IS NULL",
    "do_location_id.not_null": "do_location_id IS NULL",
    "passenger_count.non_negative": "passenger_count < 0",
    "tolls_amount.non_negative": "tolls_amount < 0",
    "taxi_type.accepted_values": "taxi_type NOT IN ('yellow', 'green')",
}
_VIOLATIONS_PER_DAY = union_all_sql(
    f"""SELECT pickup_datetime::DATE AS trip_date, '{name}' AS check_name,
               count(*) FILTER ({predicate}) AS offending_rows, count(*) AS row_count
        FROM staged GROUP BY trip_date HAVING offending_rows > 0"""
    for name, predicate in _VIOLATION_PREDICATES.items()
)
DAILY_VIOLATIONS = (
    f"WITH staged AS MATERIALIZED ({STAGED_TRIPS}) FROM ({_VIOLATIONS_PER_DAY})"
)

TOTAL_AMOUNT_MISMATCHES = f"""
SELECT pickup_datetime::DATE AS trip_date, vendor_id, count(*) AS trip_count,
       count(*) FILTER (gap < 0) AS undercharged, count(*) FILTER (gap > 10) AS overcharged,
       (sum(gap) FILTER (gap < 0 OR gap > 10))::DOUBLE AS unexplained_amount
FROM (
    SELECT *,
        (total_amount - list_sum([fare_amount, tip_amount, tolls_amount, congestion_surcharge]))::DECIMAL(18, 6) AS gap
    FROM ({STAGED_TRIPS})
) GROUP BY ALL HAVING unexplained_amount IS NOT NULL
"""

UNIT_ERRORS = f"""
SELECT trip_date, vendor_id, trip_count, median_fare, usual_fare, 10 ** round(magnitude) AS factor,
       revenue * (1 - 1 / factor) AS excess_revenue
FROM (
    SELECT pickup_datetime::DATE AS trip_date, vendor_id, count(*) AS trip_count, sum(total_amount) AS revenue,
           median(fare_amount) AS median_fare, median(median_fare) OVER (PARTITION BY vendor_id) AS usual_fare,
           log10(median_fare / usual_fare) AS magnitude
    FROM ({STAGED_TRIPS}) WHERE fare_amount > 0 GROUP BY trip_date, vendor_id
) WHERE trip_count >= 5 AND factor <> 1 AND abs(magnitude - round(magnitude)) <= 0.25
"""

_CHANGED_NAMES = ", ".join(
    f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
    for name in STAGED_TRIP.names
    if name not in TRIP_KEY
)
# Later extracts never remove a trip, so a right join is sufficient.
TRIPS_CHANGED_SINCE_PUBLICATION = f"""
SELECT {", ".join(f"b.{name}" for name in TRIP_KEY)}, if(a.pickup_datetime IS NULL, 'added', 'changed') AS difference,
       if(difference = 'changed', concat_ws(',', {_CHANGED_NAMES}), NULL) AS changed_columns
FROM ({staged_trips_sql(latest_valid_rows_sql(extracted_before_sql("2022-04-01")))}) AS a
RIGHT JOIN ({STAGED_TRIPS}) AS b ON {null_safe_equals_sql("a", "b")}
WHERE changed_columns IS DISTINCT FROM ''
"""
