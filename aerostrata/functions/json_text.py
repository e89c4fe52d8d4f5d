"""Strict parsing of untrusted JSON strings."""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    btrim,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    ltrim,
    make_valid_utf8,
    map_entries,
    regexp_replace,
    rtrim,
    sha2,
    size,
    struct,
    substr,
    to_json,
    transform,
    unhex,
    when,
    zip_with,
)

from aerostrata.functions.binding import let

JSON_WHITESPACE = " \t\r\n"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Random sentinel, generated per process so that input messages cannot contain it.
_END_MARKER = uuid.uuid4().hex
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRING_OR_NUMBER_PATTERN = rf'"({_STRING_BODY_PATTERN})"|(-?[0-9][0-9.eE+-]*+)'
_TAGGED_VALUE_PATTERN = rf'(")\|({_STRING_BODY_PATTERN}")|"([^|"]++)\|"'


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(value.cast("string"))


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest for use as a compact key, or empty bytes for null."""
    return unhex(coalesce(sha2(text, 256), lit("")))


def is_blank(text: Column) -> Column:
    """Check whether a string is null or contains only JSON whitespace."""
    return text.isNull() | (ltrim(text, lit(JSON_WHITESPACE)) == "")


def starts_with_array(text: Column) -> Column:
    """Check whether a string starts with ``[``, ignoring leading whitespace."""
    return ~text.startswith("{") & ltrim(text, lit(JSON_WHITESPACE)).startswith("[")


def build_string_schema(fields: Iterable[str]) -> str:
    """Build an all-string struct schema, which reads non-string values as their JSON text."""
    return "struct<" + ", ".join(f"`{field}`: string" for field in fields) + ">"


def parse_json_strict(
    text: Column, schema: str, *, allow_mistyped: bool = False
) -> Column:
    """Parse exactly one JSON value of type ``schema``, returning null for any other input.

    On its own, ``from_json`` ignores trailing content and returns partial results for truncated
    input. To detect both, the input is wrapped in an object ending in a sentinel key, which the
    parser reaches only after exactly one complete value.

    With ``allow_mistyped``, a type mismatch nulls only the affected field.
    """
    wrapped = concat(lit('{"body":{"text":['), text, lit(f'],"{_END_MARKER}":[]}}}}'))
    parsed = from_json(
        wrapped, f"body map<string, array<{schema}>>, fault string", STRICT_JSON_OPTIONS
    )

    def unwrap(wrapper: Column) -> Column:
        body = wrapper["body"]
        values = body["text"]
        is_valid = (
            (size(body) == 2) & isnotnull(body[_END_MARKER]) & (size(values) == 1)
        )
        if not allow_mistyped:
            is_valid &= isnull(wrapper["fault"])
        return when(is_valid, get(values, 0))

    return let(parsed, unwrap)


def parse_records(text: Column, fields: Iterable[str]) -> Column:
    """Parse a message into an array of structs with string fields, or null if it is corrupt.

    A JSON object yields one record. An array containing only objects yields one per element.
    """
    is_array = starts_with_array(text)
    array_json = when(is_array, text).otherwise(concat(lit("["), text, lit("]")))
    return let(
        parse_json_strict(array_json, f"array<{build_string_schema(fields)}>"),
        lambda records: when(
            ((size(records) == 1) | is_array) & ~exists(records, isnull), records
        ),
    )


def extract_record_json(text: Column) -> Column:
    """Return the JSON text of each record in a valid message."""
    return when(starts_with_array(text), from_json(text, "array<string>")).otherwise(
        array(text)
    )


def extract_array_objects(text: Column, field: str) -> Column:
    """Extract the elements of an array field in a valid JSON object as JSON strings.

    Non-object elements become null, preserving positions. Returns null for a non-array field.
    """

    def parse_elements(element_type: str) -> Column:
        return from_json(text, f"`{field}` array<{element_type}>")[field]

    def keep_if_object(element: Column, variant: Column) -> Column:
        # A string schema can't distinguish an object from a stringified one; variants keep quotes.
        return when(coalesce(to_json(variant), element).startswith("{"), element)

    return zip_with(
        parse_elements("string"),
        coalesce(parse_elements("variant"), array()),
        keep_if_object,
    )


def parse_object_members(record: Column) -> Column:
    """Parse a valid JSON object into an array of members, keeping the last of any duplicate keys.

    Each member is a struct of ``field``, ``kind`` ('string', 'number', 'boolean', 'array' or
    'object') and ``text`` (the unquoted value for strings, otherwise JSON). Null values have a
    null ``kind`` and ``text``. Number formatting is preserved at every nesting level.
    """
    # Spark's parser reformats numbers and does not distinguish "4" from 4, so first encode both
    # as tagged strings: "4|" for the number and "|4" for the string.
    tagged = regexp_replace(record, _STRING_OR_NUMBER_PATTERN, '"$2|$1"')

    def deduplicate_keys(entries: Column) -> Column:
        keys = entries["key"]
        deduplicated = F.filter(
            entries,
            lambda e, i: ~array_contains(F.slice(keys, i + 2, size(keys)), e["key"]),
        )
        return when(size(array_distinct(keys)) < size(keys), deduplicated).otherwise(
            entries
        )

    entries = let(
        map_entries(from_json(tagged, "map<string, string>")), deduplicate_keys
    )
    return transform(entries, _decode_tagged_member)


def member_to_json(member: Column) -> Column:
    """Serialise the value of a member from ``parse_object_members`` as JSON."""
    return when(member["kind"] == "string", to_json_string(member["text"])).otherwise(
        member["text"]
    )


def to_json_string(text: Column) -> Column:
    """Encode a string as a quoted JSON string literal."""
    return btrim(to_json(array(text)), lit("[]"))


def _decode_tagged_member(entry: Column) -> Column:
    value = entry["value"]
    field, content = (substr(entry[part], lit(2)) for part in ("key", "value"))
    untagged_json = regexp_replace(value, _TAGGED_VALUE_PATTERN, "$1$2$3")

    def build_member(kind: str | None, text: Column) -> Column:
        kind_col = lit(kind).cast("string").alias("kind")
        return struct(field.alias("field"), kind_col, text.alias("text"))

    return (
        when(value.startswith("|"), build_member("string", content))
        .when(value.endswith("|"), build_member("number", rtrim(value, lit("|"))))
        .when(value.startswith("{"), build_member("object", untagged_json))
        .when(value.startswith("["), build_member("array", untagged_json))
        .when(value.isNotNull(), build_member("boolean", value))
        .otherwise(build_member(None, value))
    )
