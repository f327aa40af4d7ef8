"""Parse archived position feed responses: one JSON document per poll, one array per aircraft."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightpulse import schemas
from flightpulse.functions.columns import prevent_inlining
from flightpulse.functions.text import is_non_empty, strip
from flightpulse.sources.json_objects import with_json_object

HTTP_OK = 200
HTTP_RATE_LIMITED = 429

# Fields of the feed's state array, in positional order.
STATE_FIELDS = {
    "icao24": "string",
    "callsign": "string",
    "country": "string",
    "position_time": "bigint",
    "contact_time": "bigint",
    "longitude": "double",
    "latitude": "double",
    "altitude": "double",
    "on_ground": "boolean",
    "velocity": "double",
    "heading": "double",
    "climb_rate": "double",
    "sensors": "array<bigint>",
    "geo_altitude": "double",
    "squawk": "string",
    "ident": "boolean",
    "position_source": "int",
}


def with_snapshot(polls: DataFrame) -> DataFrame:
    """Parse the response body into ``snapshot``; null if the body is not a complete JSON object."""
    return with_json_object(
        polls, "snapshot", F.col("body"), schemas.SNAPSHOT_BODY_SCHEMA
    )


def state_values(state: Column) -> Column:
    """Parse a state into an array of variants, preserving JSON types; null if it is not an array."""
    return F.from_json(state, "array<variant>")


def state_field_as_text(values: Column, name: str) -> Column:
    """Return one of the ``STATE_FIELDS`` as a string; null if the state array is too short."""
    return _get_state_field(values, name).cast("string")


def _get_state_field(values: Column, name: str) -> Column:
    return F.get(values, list(STATE_FIELDS).index(name))


def _parse_state_field(values: Column, name: str) -> Column:
    """Cast a state field to its declared type.

    Strings keep their quotes when serialized to JSON, so they never coerce to numbers or booleans.
    """
    as_json = F.to_json(_get_state_field(values, name))
    data_type = STATE_FIELDS[name]
    if data_type == "string":
        return state_field_as_text(values, name)
    if data_type == "boolean":
        return F.when(as_json.isin("true", "false"), as_json == "true")
    if data_type.startswith("array"):
        return F.from_json(as_json, data_type)
    return as_json.try_cast(data_type)


def parse_aircraft_states(polls: DataFrame) -> DataFrame:
    """Return one typed row per state that has an address, from deduplicated successful polls.

    Failed polls and malformed bodies produce no rows. An invalid value becomes null without
    affecting other fields.
    """
    successful_polls = polls.where(F.col("http_status") == HTTP_OK).dropDuplicates(
        ["poll_id"]
    )
    return (
        with_snapshot(successful_polls)
        .select(
            "poll_id",
            "fetched_at",
            F.col("snapshot.time").alias("timestamp"),
            F.posexplode("snapshot.states").alias("state_index", "state"),
        )
        .withColumn("state", prevent_inlining(state_values(F.col("state"))))
        .select(
            "*",
            *(
                _parse_state_field(F.col("state"), name).alias(name)
                for name in STATE_FIELDS
            )
        )
        .where(is_non_empty("icao24"))
        .withColumn("callsign", strip("callsign"))
        .drop("state")
    )
