"""Fixed names, patterns and layout used across the library."""

from __future__ import annotations

# Name of the string column that receives the raw text of a malformed record.
CORRUPT_COLUMN = "Corrupted"

# The 15 trip fields in file column order; CSV columns bind to them by position.
TRIP_FIELDS = [
    "tripduration", "starttime", "stoptime",
    "startstationid", "startstationname", "startstationlatitude", "startstationlongitude",
    "endstationid", "endstationname", "endstationlatitude", "endstationlongitude",
    "bikeid", "usertype", "birthyear", "gender",
]

# Trip field types, used when no stored schema is supplied.
TRIP_DDL = (
    "tripduration int, starttime timestamp, stoptime timestamp, startstationid int, "
    "startstationname string, startstationlatitude double, startstationlongitude double, "
    "endstationid int, endstationname string, endstationlatitude double, "
    "endstationlongitude double, bikeid int, usertype string, birthyear int, gender int"
)

# The 12 flattened station columns, in output order, before the corrupt column.
STATION_FIELDS = [
    "last_updated", "address", "renting", "returning", "uid", "empty_slots",
    "free_bikes", "id", "latitude", "longitude", "name", "timestamp",
]

STATUS_FIELDS = [
    "station_id", "num_bikes_available", "num_docks_available", "is_renting",
    "is_returning", "last_reported", "service_date",
]

# Trip start and stop times: unpadded month/day, two-digit year (2000-2099), 24-hour clock.
TRIP_TIMESTAMP_PATTERN = "M/d/yy H:mm"
# Station snapshot times: ISO date, space or T, seconds, optional fraction and zone.
STATION_TIMESTAMP_PATTERN = ("yyyy-MM-dd HH:mm:ss[.SSSSSS][XXX][XX]", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX][XX]")
# Status feed: 12-hour clock with AM/PM, and a short service date.
STATUS_TIMESTAMP_PATTERN = "M/d/yyyy h:mm:ss a"
STATUS_DATE_PATTERN = "M/d/yy"
# Dates in CSV files when a schema declares a date field.
CSV_DATE_PATTERN = "M/d/yyyy"
JSON_DATE_PATTERN = "M/d/yy"

# Stored schema documents under the bike-data product.
PRODUCT = "bike-data"
TRIP_SCHEMA_FILE = "raw/tripdataschema.json"
STATION_SCHEMA_FILE = "raw/stationdataschema.json"
STATUS_SCHEMA_FILE = "raw/statusdataschema.json"

# Lake zones.
CANONICAL = "canonical"
ERROR = "error"

EARTH_RADIUS_M = 6371000.0
