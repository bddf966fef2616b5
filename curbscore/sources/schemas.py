"""Input schemas. Timestamps are local wall-clock times; coordinates are in degrees."""

TRIP_FIELDS = """
    vendorid int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
    passenger_count int, trip_distance double, ratecodeid int, store_and_fwd_flag string,
    pulocationid bigint, dolocationid bigint, payment_type int, fare_amount double, extra double,
    mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double,
    total_amount double, congestion_surcharge double
"""

# file_month is the first day of the month covered by the row's source file.
TRIPS = f"{TRIP_FIELDS}, file_month date"

# pd_cd and pd_desc identify the specific offence; ky_cd and ofns_desc identify its category.
ARRESTS = """
    arrest_key bigint, arrest_date string, pd_cd int, pd_desc string, ky_cd int, ofns_desc string,
    latitude double, longitude double
"""

# Each update contains the full new version of an arrest record.
ARREST_UPDATES = f"update_id bigint, published_at timestamp_ntz, {ARRESTS}"

ACCIDENTS = """
    accident_id bigint, event_time timestamp_ntz, reported_at timestamp_ntz, accident_type int,
    accident_description string, latitude double, longitude double
"""

# Shared by the zone file and the arrest points file; row_id is the row's position in the file.
POINT_FIELDS = "longitude double, latitude double, location_id bigint, borough string"
POINTS = f"row_id bigint, {POINT_FIELDS}"

# geometry.x is the longitude and geometry.y is the latitude.
LOCATIONS = "location_id bigint, detail string, geometry struct<x: double, y: double, srid: int>"

# Raw text files, one row per line; line 1 is the header.
LINES = "file_name string, line_no bigint, line string"
