"""Parse messages into records and quarantine unusable input.

A payload contains one record if it is a JSON object, or one per element if it is an array of
objects. Any other payload is *corrupt*. An *envelope* is an object with an ``items`` array and no
name: a page of the provider's API response that was not unwrapped upstream.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
    zip_with,
)

from aerostrata.functions.binding import let, once
from aerostrata.functions.json_text import (
    is_blank,
    extract_array_objects,
    starts_with_array,
    extract_record_json,
    parse_records,
    build_string_schema,
    decode_utf8,
)

# Sort keys for messages and records. Greater values are more recent.
MESSAGE_ORDER = ("msg_time", "msg_offset", "msg_partition")
RECORD_ORDER = (*MESSAGE_ORDER, "record_no")
REJECTED_COLUMNS = ("json", *RECORD_ORDER, "reason")


def decode_messages(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Decode each message's payload into ``json``, keeping its position in the topic."""
    return messages.select(
        decode_utf8(col("msg_value")).alias("json"), *MESSAGE_ORDER, *extra_cols
    )


def split_records(payloads: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per record, replacing ``json`` with ``record_no`` and string ``fields``."""
    return _explode_records(payloads, parse_records(col("json"), fields)).drop(
        "json", "_fields"
    )


def extract_named_records(payloads: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Extract ``name`` and ``fields`` from records with a non-null name. Empty names are valid."""
    fields = ["name", *(field for field in fields if field != "name")]
    return split_records(payloads, fields).filter(isnotnull("name"))


def extract_raw_records(payloads: DataFrame) -> DataFrame:
    """Return one row per record, with ``record_no``, ``name`` and its raw JSON as ``record``.

    A corrupt message yields one row with a null name and record. Parsing the other fields is
    deferred until after deduplication; see ``with_fields``.
    """
    payload = col("json")

    def attach_raw_json(parsed: Column) -> Column:
        return zip_with(
            parsed,
            extract_record_json(payload),
            lambda row, raw_json: row.withField("record", raw_json),
        )

    records = let(parse_records(payload, ["name"]), attach_raw_json)
    return _explode_records(payloads, coalesce(records, array(lit(None)))).drop(
        "_fields"
    )


def with_fields(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse ``fields`` from ``record`` into string columns, placed before the other columns."""
    other_cols = records.drop(*fields).columns
    parsed_df = records.select(
        *other_cols, once(_fields=from_json("record", build_string_schema(fields)))
    )
    return parsed_df.select("_fields.*", *other_cols)


def rejection_reason() -> Column:
    """Return the rejection reason for a row of ``extract_raw_records``, or null if it is valid.

    The reason is 'empty', 'corrupt', 'envelope' or 'no_name'.
    """
    payload = col("json")
    has_items = isnotnull(from_json(payload, "items array<string>")["items"])
    return (
        when(isnotnull("name"), None)
        .when(is_blank(payload), "empty")
        .when(isnull("record"), "corrupt")
        .when(~starts_with_array(payload) & has_items, "envelope")
        .otherwise("no_name")
    )


def extract_rejected_records(payloads: DataFrame) -> DataFrame:
    """Return one row per corrupt message or unnamed record, with its ``rejection_reason``."""
    rejected_df = extract_raw_records(payloads).filter(isnull("name"))
    return rejected_df.withColumn("reason", rejection_reason()).select(
        *REJECTED_COLUMNS
    )


def unwrap_envelopes(envelopes: DataFrame) -> DataFrame:
    """Explode each envelope's ``items`` into rows in the format of ``extract_raw_records``."""
    items = posexplode(extract_array_objects(col("json"), "items")).alias(
        "record_no", "record"
    )
    return with_fields(envelopes.select(*MESSAGE_ORDER, items), ["name"])


def _explode_records(payloads: DataFrame, records: Column) -> DataFrame:
    exploded = posexplode(records).alias("record_no", "_fields")
    return payloads.select("*", exploded).select("*", "_fields.*")
