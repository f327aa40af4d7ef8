"""String functions for ICAO addresses and callsigns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightpulse.functions.columns import ColumnOrName, as_column

# All Unicode whitespace; U+3000 is the highest code point. Spark's ``trim`` removes only U+0020.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def is_non_empty(text: ColumnOrName) -> Column:
    """Return true only for strings that are neither null nor empty."""
    return as_column(text) != ""


def null_if_empty(text: ColumnOrName) -> Column:
    return F.when(is_non_empty(text), as_column(text))


def strip(text: ColumnOrName) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(as_column(data).cast("string"))


def airline_code(callsign: ColumnOrName) -> Column:
    """Return the callsign's first three characters, upper-cased and then stripped.

    A null or empty callsign returns null.
    """
    return strip(F.upper(F.substring(null_if_empty(callsign), 1, 3)))
