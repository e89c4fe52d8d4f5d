"""Parse numbers and measures from dirty strings. Invalid input yields null instead of an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    create_map,
    lit,
    rtrim,
    struct,
    substring_index,
    try_element_at,
    when,
)

from aerostrata.functions.json_text import parse_json_strict

DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

# The provider's schema for elevation and height values.
MEASURE_SCHEMA = "struct<value: double, unit: int, referenceDatum: int>"
# Fast path: nearly all measures match this, and splitting is several times faster than parsing.
_CANONICAL_MEASURE_PATTERN = (
    r'\A\{"value":-?(?:0|[1-9]\d*+)(?:\.\d++)?,"unit":\d,"referenceDatum":\d\}\z'
)
# Metres per unit code: metres, feet, flight levels.
METRES_PER_UNIT = {0: 1.0, 1: 0.3048, 6: 30.48}
# Reference datum code for limits measured above ground level (AGL).
GROUND_DATUM = 0


def number(text: Column) -> Column:
    """Parse a finite decimal number, allowing a sign, an exponent and surrounding spaces."""
    value = text.try_cast("double")
    # Adding zero normalises -0.0 to 0.0, so equal numbers produce equal keys.
    return when(
        text.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value + 0.0
    )


def measure(text: Column) -> Column:
    """Parse a ``MEASURE_SCHEMA`` struct. A type mismatch nulls only the affected field."""

    def extract_field(position: int) -> Column:
        prefix = substring_index(rtrim(text, lit("}")), ",", position)
        return substring_index(prefix, ":", -1)

    fast_path = struct(extract_field(1), extract_field(2), extract_field(3)).try_cast(
        MEASURE_SCHEMA
    )
    parsed = parse_json_strict(text, MEASURE_SCHEMA, allow_mistyped=True)
    return when(text.rlike(_CANONICAL_MEASURE_PATTERN), fast_path).otherwise(parsed)


def to_metres(value: Column, unit: Column) -> Column:
    """Convert a length to metres, rounded to four decimals. Unknown unit codes yield null."""
    factors = create_map(
        *(lit(item) for pair in METRES_PER_UNIT.items() for item in pair)
    )
    return F.round(value * try_element_at(factors, unit), 4)


def measure_in_metres(parsed: Column) -> Column:
    """Convert a ``MEASURE_SCHEMA`` struct to a length in metres."""
    return to_metres(parsed["value"], parsed["unit"])
