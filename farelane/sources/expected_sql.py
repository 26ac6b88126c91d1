"""DuckDB SQL for the expected output of the source readers. Used only in tests."""

from farelane.schemas import INTEGER, RAW_TRIP, TIMESTAMP

# Maps standard column names to the publisher's names where they differ.
SOURCE_COLUMN_NAMES = {
    "pu_location_id": "pulocationid",
    "do_location_id": "dolocationid",
    "rate_code_id": "ratecodeid",
    "vendor_id": "vendorid",
}
CONVERTED_COLUMNS = [
    name for name in RAW_TRIP.names if name not in ("taxi_type", "extracted_at")
]


def from_text(column: str) -> str:
    """Build the SQL expression that casts a source string column to its standard type."""
    trimmed = f"trim({SOURCE_COLUMN_NAMES.get(column, column)}, ' ')"
    if RAW_TRIP[column].dataType == TIMESTAMP:
        local_ts_pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?"
        return rf"""CASE
            WHEN regexp_full_match({trimmed}, '{local_ts_pattern}') THEN try_cast({trimmed} AS TIMESTAMP)
            WHEN regexp_full_match({trimmed}, '{local_ts_pattern}(Z|[+-]\d\d(:?\d\d)?)')
                THEN make_timestamp(epoch_us(try_cast({trimmed} AS TIMESTAMPTZ))) END"""
    is_number = (
        rf"regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    number = f"try_cast({trimmed} AS DOUBLE)"
    if RAW_TRIP[column].dataType == INTEGER:
        return f"CASE WHEN {is_number} AND {number} = floor({number}) THEN try_cast({number} AS BIGINT) END"
    return f"CASE WHEN {is_number} AND isfinite({number}) THEN {number} END"


def raw_select_list(column_exprs: dict[str, str], extracted_at: str) -> str:
    metadata_exprs = {
        "taxi_type": "split_part(file_name, '_tripdata_', 1)",
        "extracted_at": f"TIMESTAMP '{extracted_at}'",
    }
    column_exprs = column_exprs | metadata_exprs
    return ", ".join(f"{column_exprs[name]} AS {name}" for name in RAW_TRIP.names)


_IS_BAD = [
    f"(coalesce(trim({SOURCE_COLUMN_NAMES.get(name, name)}, ' '), '') <> '' AND {from_text(name)} IS NULL)::BIGINT"
    for name in CONVERTED_COLUMNS
]

LENIENTLY_TYPED_TRIPS = f"""
SELECT file_name, {raw_select_list({name: from_text(name) for name in CONVERTED_COLUMNS}, "2022-07-01")},
       {" + ".join(_IS_BAD)} AS bad_values
FROM text_tripdata
"""


def _json_integer(field: str) -> str:
    return f"CASE WHEN json_type(body, '$.{field}') IN ('BIGINT', 'UBIGINT') THEN (body ->> '{field}')::BIGINT END"


PARSED_PROFILES = f"""
SELECT * FROM (
    SELECT fetch_id, fetched_at, {_json_integer("player_id")} AS player_id,
           body ->> 'username' AS username, body ->> 'name' AS name, body ->> 'country' AS country,
           {_json_integer("followers")} AS followers, body ->> 'status' AS status,
           make_timestamp({_json_integer("joined")} * 1000000) AS joined,
           make_timestamp({_json_integer("last_online")} * 1000000) AS last_online
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM profile_feed)
) WHERE player_id IS NOT NULL
"""
