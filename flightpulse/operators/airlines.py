"""Look up airlines by callsign and carrier classes by airline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.text import airline_code
from flightpulse.operators.joins import broadcast_if_small

UNKNOWN_AIRLINE = "Unknown"


def with_airline(
    rows: DataFrame, airline_codes: DataFrame, into: str = "airline"
) -> DataFrame:
    """Add the airline name, falling back to its code, or to Unknown if there is no callsign."""
    lookup = airline_codes.select(
        F.col("code").alias("_code"), F.col("airline").alias("_name")
    )
    return (
        rows.withColumn("_code", airline_code("callsign"))
        .join(broadcast_if_small(lookup), "_code", "left")
        .withColumn(into, F.coalesce("_name", "_code", F.lit(UNKNOWN_AIRLINE)))
        .drop("_code", "_name")
    )


def with_carrier_class(rows: DataFrame, carrier_classes: DataFrame) -> DataFrame:
    """Add ``carrier_class``, falling back to the airline name if the lookup has no match."""
    lookup = broadcast_if_small(carrier_classes.select("airline", "carrier_class"))
    return rows.join(lookup, "airline", "left").withColumn(
        "carrier_class", F.coalesce("carrier_class", "airline")
    )
