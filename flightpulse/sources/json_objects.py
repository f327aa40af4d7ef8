"""Strict parsing of JSON objects."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.columns import prevent_inlining, case_when

# The sentinel field name is random so that producers cannot forge it.
_END_SENTINEL = f"end_{secrets.token_hex(8)}"

# Matches a JSON string, even a truncated one, and captures the part after its opening quote.
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'


def with_json_object(
    df: DataFrame, output_col: str, text: Column, schema: str
) -> DataFrame:
    """Add the struct ``output_col``, null unless ``text`` is exactly one complete JSON object.

    A field of the wrong type becomes null without affecting the others. By default, Spark ignores
    trailing content and does not distinguish malformed JSON from an object without the requested
    fields. The text is therefore parsed as the first element of an array that ends with a sentinel.
    """
    return _with_single_json_value(
        df, output_col, text, f"struct<{schema}, {_END_SENTINEL} boolean>"
    )


def with_json_fields(df: DataFrame, text: Column) -> DataFrame:
    """Add the arrays ``field_names`` and ``json_types`` for the top-level fields, in source order.

    Both are null unless ``text`` is exactly one complete JSON object. A number is an integer if it
    has no decimal point or exponent, and a decimal otherwise. Spark parses every value as a string,
    so JSON strings are first prefixed with an apostrophe to distinguish them from other types.
    """
    prefixed_text = F.regexp_replace(text, _JSON_STRING_PATTERN, "\"'$1")
    parsed = _with_single_json_value(
        df,
        "_fields",
        prefixed_text,
        "map<string, string>",
        allowNonNumericNumbers="false",
    )
    names = F.transform(F.map_keys("_fields"), lambda name: F.substr(name, F.lit(2)))
    types = F.transform(F.map_values("_fields"), _infer_json_type)
    return parsed.withColumns({"field_names": names, "json_types": types}).drop(
        "_fields"
    )


def _infer_json_type(value: Column) -> Column:
    cases = [
        (value.isNull(), "null"),
        (value.startswith("'"), "string"),
        (value.startswith("["), "array"),
        (value.startswith("{"), "object"),
        (value.isin("true", "false"), "boolean"),
        (value.rlike(r"^-?\d+$"), "integer"),
    ]
    return case_when(cases, "decimal")


def _with_single_json_value(
    df: DataFrame, output_col: str, text: Column, data_type: str, **options: str
) -> DataFrame:
    elements = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":true}}]')),
        f"array<{data_type}>",
        {"allowSingleQuotes": "false", **options},
    )
    is_single_value = (F.size(output_col) == 2) & F.get(output_col, 1)[
        _END_SENTINEL
    ].isNotNull()
    return df.withColumn(output_col, prevent_inlining(elements)).withColumn(
        output_col, F.when(is_single_value, F.get(output_col, 0))
    )
