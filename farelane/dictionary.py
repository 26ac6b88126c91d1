"""Data dictionary for the standard tables. A column name has the same meaning in every table."""

from pyspark.sql.types import StructType

COLUMN_DESCRIPTIONS = {
    "pickup_datetime": "When the meter was switched on, in UTC",
    "dropoff_datetime": "When the meter was switched off, in UTC",
    "taxi_type": "The fleet, as named by the monthly file that delivered the trip",
    "passenger_count": "Riders on board",
    "trip_distance": "Metered miles",
    "payment_type": "How the trip was paid, as a code of the payment lookup",
    "fare_amount": "The metered charge for time and distance",
    "tip_amount": "The tip, as far as the meter recorded one",
    "tolls_amount": "Tolls passed on to the rider",
    "total_amount": "Everything charged for the trip, extras included",
    "pu_location_id": "The zone in which the trip began",
    "do_location_id": "The zone in which the trip ended",
    "rate_code_id": "Code of the tariff",
    "congestion_surcharge": "The charge for entering the city core",
    "vendor_id": "The supplier of the meter that sent the record",
    "extracted_at": "When the record was loaded, in UTC; a trip's latest valid record wins",
    "payment_type_id": "The code by which trips refer to the payment method",
    "payment_type_name": "The payment method; null where a trip's code is missing or unlisted",
    "rate_code_name": "The tariff; a missing or unlisted one is null in staging and 'unknown' in reports",
    "location_id": "The code by which trips refer to the zone",
    "borough": "The borough that the zone lies in",
    "zone": "The zone's name, which other zones may share",
    "service_zone": "The kind of service area that the zone belongs to",
    **{
        f"{prefix}_{attribute}": f"The {attribute.replace('_', ' ')} of the {prefix}, by the zone lookup"
        for prefix in ("pickup", "dropoff")
        for attribute in ("borough", "zone", "service_zone")
    },
    "trip_duration_minutes": "Whole seconds from pickup to dropoff, as minutes with two decimals",
    "trip_date": "The calendar day of the pickups",
    "trip_count": "Staged trips in the group",
    "total_passengers": "Riders of the group's trips",
    "total_fare": "Sum of the group's metered fares",
    "total_tip": "Sum of the group's tips",
    "total_tolls": "Sum of the group's tolls",
    "total_revenue": "Sum of everything charged for the group's trips",
    "avg_fare": "Mean metered fare, with two decimals",
    "avg_tip": "Mean of the known tips, with two decimals",
    "avg_distance": "Mean miles, with two decimals",
    "avg_duration_minutes": "Mean minutes, with two decimals",
    "avg_passengers": "Mean of the known numbers of riders, with two decimals",
    "player_id": "The account's number; a player has a row for each time the profile was loaded",
    "username": "The name with which the player signs in",
    "name": "The display name, exactly as written",
    "country": "The country that the profile states",
    "followers": "Accounts that follow the player",
    "status": "The kind of account",
    "joined": "When the account was opened, in UTC",
    "last_online": "When the player was last seen, in UTC",
    "player_count": "Loaded profiles with this display name",
}


def get_column_descriptions(schema: StructType) -> dict[str, str]:
    return {name: COLUMN_DESCRIPTIONS[name] for name in schema.names}
