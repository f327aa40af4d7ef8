"""Message and table schemas. All time columns are ``timestamp_ntz`` values in UTC."""

# A position feed response. Each state is a mixed-type array and is kept as JSON text at this
# level, so that one malformed state does not affect the parsing of the others.
SNAPSHOT_BODY_SCHEMA = "time bigint, states array<string>"

# The fields of a topic message's JSON value.
REPORT_FIELDS = {
    "timestamp": "bigint",
    "icao24": "string",
    "callsign": "string",
    "country": "string",
    "longitude": "float",
    "latitude": "float",
    "altitude": "float",
    "velocity": "float",
}

REPORT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in REPORT_FIELDS.items()
)

POLLS_SCHEMA = "poll_id bigint, fetched_at timestamp_ntz, http_status int, body string"

MESSAGES_SCHEMA = (
    "msg_offset bigint, topic_partition int, msg_key binary, msg_value binary, "
    "received_at timestamp_ntz"
)

# Report columns shared by the history and state tables.
REPORT_COLUMNS = ("icao24", "callsign", "lat", "lon", "velocity", "altitude", "airline")
_STORED_REPORT_SCHEMA = (
    "icao24 string, callsign string, lat double, lon double, velocity double, altitude double, "
    "airline string"
)

HISTORY_SCHEMA = f"id bigint, {_STORED_REPORT_SCHEMA}, created_at timestamp_ntz"

STATE_SCHEMA = f"{_STORED_REPORT_SCHEMA}, updated_at timestamp_ntz"

# The state table also stores each row's source offset and partition, so that tie-breaking between
# reports does not depend on batch boundaries. Both are null for rows from other sources.
STATE_TABLE_SCHEMA = f"{STATE_SCHEMA}, msg_offset bigint, topic_partition int"

DAILY_STATS_SCHEMA = "summary_date date, total_flights bigint, avg_altitude double, created_at timestamp_ntz"

HOURLY_STATS_SCHEMA = (
    "stat_time timestamp_ntz, total_flights bigint, avg_velocity double, top_airline string, "
    "created_at timestamp_ntz"
)

AIRLINE_CODES_SCHEMA = "code string, airline string"

CARRIER_CLASSES_SCHEMA = "airline string, carrier_class string"

WATCH_BOXES_SCHEMA = "box_id bigint, box_name string, lat_min double, lat_max double, lon_min double, lon_max double"

DASHBOARD_VIEWS_SCHEMA = (
    "view_id bigint, time_from timestamp_ntz, time_to timestamp_ntz, "
    "airlines array<string>, callsigns array<string>"
)
