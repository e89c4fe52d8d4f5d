"""Schema inference for JSON records: infer the top-level fields and expand them into columns."""

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    count,
    desc,
    explode,
    from_json,
    isnotnull,
    map_from_arrays,
    when,
)

from aerostrata.functions.binding import let, once
from aerostrata.functions.json_text import parse_object_members

# The Spark SQL type for each inferred type. Members of nested values remain strings.
COLUMN_TYPES = {
    "long": "bigint",
    "double": "double",
    "boolean": "boolean",
    "string": "string",
    "struct": "map<string, string>",
    "array": "array<string>",
}
_TYPE_BITS = {kind: 1 << i for i, kind in enumerate(COLUMN_TYPES)}
# Maximum column count. Spark cannot plan a table much wider than this.
WIDEST_TABLE = 10_000


def infer_fields(records: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each ``field`` in ``record`` with its type (``kind``) and non-null count (``filled``).

    Integers are 'long', widened to 'double' when mixed with other numbers. Other mixed types and
    all-null fields fall back to 'string'. ``aggregates`` run over the records that have the field.
    """
    type_mask = bit_or("_kind")
    merged_type = when(
        type_mask == (_TYPE_BITS["long"] | _TYPE_BITS["double"]), "double"
    )
    for kind, bit in _TYPE_BITS.items():
        merged_type = merged_type.when(type_mask == bit, kind)
    return (
        records.withColumn("_member", explode(parse_object_members(F.col("record"))))
        .withColumn(
            "_kind", _infer_type_bit(F.col("_member.kind"), F.col("_member.text"))
        )
        .groupBy("_member.field")
        .agg(
            merged_type.otherwise("string").alias("kind"),
            count("_kind").alias("filled"),
            *aggregates,
        )
    )


def _infer_type_bit(json_type: Column, text: Column) -> Column:
    """Return the bit flag for a JSON value's inferred type, or null for a JSON null."""
    is_integer = text.rlike(r"\A-?[0-9]++\z") & isnotnull(text.try_cast("bigint"))
    return (
        when(
            json_type == "number",
            when(is_integer, _TYPE_BITS["long"]).otherwise(_TYPE_BITS["double"]),
        )
        .when(json_type == "string", _TYPE_BITS["string"])
        .when(json_type == "boolean", _TYPE_BITS["boolean"])
        .when(json_type == "object", _TYPE_BITS["struct"])
        .when(json_type == "array", _TYPE_BITS["array"])
    )


def expand_record_columns(
    records: DataFrame, fields: DataFrame, reserved: Collection[str] = ()
) -> DataFrame:
    """Replace ``record`` with one typed column per row of ``fields`` (see ``infer_fields``).

    Field names are sanitized into unique column names that never collide with ``reserved``.
    Raises ``ValueError`` if there are more than ``WIDEST_TABLE`` fields.
    """
    ranked_df = fields.orderBy(desc("filled"), "field").select("field", "kind")
    field_rows = ranked_df.take(WIDEST_TABLE + 1)
    if len(field_rows) > WIDEST_TABLE:
        raise ValueError(
            f"the records have {fields.count()} different fields, but a table can have only"
            f" {WIDEST_TABLE} columns; the main job keeps such records as JSON"
        )
    passthrough_cols = [column for column in records.columns if column != "record"]
    used_names = {name.lower() for name in (*passthrough_cols, *reserved)}

    raw_values, columns = F.col("_texts"), {}
    for field, kind in field_rows:
        convert = (
            from_json
            if kind in ("struct", "array")
            else lambda col, dtype: col.try_cast(dtype)
        )
        columns[_reserve_column_name(field, used_names)] = convert(
            raw_values[field], COLUMN_TYPES[kind]
        )
    field_map = let(
        parse_object_members(F.col("record")),
        lambda m: map_from_arrays(m["field"], m["text"]),
    )
    parsed_df = records.select(*passthrough_cols, once(_texts=field_map))
    return parsed_df.select(
        *passthrough_cols, *(columns[name].alias(name) for name in sorted(columns))
    )


def _reserve_column_name(field: str, used_names: set[str]) -> str:
    """Reserve a unique column name for a field. Spark, unlike JSON, is case-insensitive."""
    name = re.sub(r"\W", "_", field) or "_"
    while name.lower() in used_names:
        name += "_"
    used_names.add(name.lower())
    return name
