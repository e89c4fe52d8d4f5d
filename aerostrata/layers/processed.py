"""The processed layer: typed rows deduplicated by name, keeping the latest record in full."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from aerostrata.feeds import Feed
from aerostrata.functions.binding import once
from aerostrata.functions.fields import measure, number
from aerostrata.functions.geojson import extract_first_vertex
from aerostrata.functions.sphere import POSITION_COLUMNS
from aerostrata.layers.records import (
    RECORD_ORDER,
    decode_messages,
    extract_named_records,
    rejection_reason,
    extract_raw_records,
    with_fields,
)
from aerostrata.operators.grouped import latest_per_key


def with_representative_point(airspaces: DataFrame) -> DataFrame:
    """Add ``geometry_type`` and the first vertex (not the centroid) as ``rep_lon``, ``rep_lat``."""
    return airspaces.select(
        "*", once(_vertex=extract_first_vertex(col("geometry")))
    ).select(
        *airspaces.columns,
        col("_vertex.type").alias("geometry_type"),
        col("_vertex.longitude").alias("rep_lon"),
        col("_vertex.latitude").alias("rep_lat"),
    )


def cast_fields(records: DataFrame, feed: Feed) -> DataFrame:
    """Cast the feed's fields that are present in ``records`` from strings to their declared types.

    Coordinates become numeric ``latitude`` and ``longitude`` columns. Limits and their codes are
    cast to numbers in place. Measures keep their raw value and gain a ``<measure>_parsed`` column.
    Geometries keep their raw value and gain a representative point.
    """
    numeric_cols = dict(zip(feed.position, POSITION_COLUMNS)) | {
        field: field for field in feed.numbers
    }
    columns = []
    for field in records.columns:
        if field in numeric_cols:
            columns.append(number(col(field)).alias(numeric_cols[field]))
        elif field in feed.codes:
            columns.append(col(field).try_cast("int").alias(field))
        elif field in feed.measures:
            columns += [field, measure(col(field)).alias(f"{field}_parsed")]
        else:
            columns.append(field)
    typed_df = records.select(*columns)
    return (
        with_representative_point(typed_df)
        if "geometry" in records.columns
        else typed_df
    )


def get_latest_per_name(records: DataFrame) -> DataFrame:
    """Return the latest record for each name. Nulls are never filled from earlier records."""
    return latest_per_key(records, ["name"], RECORD_ORDER)


def to_processed_rows(records: DataFrame, feed: Feed) -> DataFrame:
    """Build processed rows from the output of ``extract_raw_records``.

    ``record`` retains the original JSON, including undeclared fields. The record's position in the
    topic is also kept so that later merges can tell which of two versions is newer.
    """
    named_df = records.filter(isnotnull("name")).select("name", "record", *RECORD_ORDER)
    return cast_fields(with_fields(get_latest_per_name(named_df), feed.fields), feed)


def build_processed(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Build a feed's processed dataset from its raw dataset or any other decoded messages."""
    return to_processed_rows(extract_raw_records(payloads), feed)


def build_processed_and_rejected(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Compute the rows of ``build_processed`` and ``extract_rejected_records`` in a single pass.

    ``reason`` and ``json`` are populated only for rejected rows.
    """
    is_rejected = isnull("name")
    records = extract_raw_records(payloads).select(
        "name",
        when(~is_rejected, col("record")).alias("record"),
        *RECORD_ORDER,
        when(is_rejected, col("json")).alias("json"),
        rejection_reason().alias("reason"),
        when(is_rejected, struct(*RECORD_ORDER)).alias("_own_key"),
    )
    latest_df = latest_per_key(records, ["name", "_own_key"], RECORD_ORDER).drop(
        "_own_key"
    )
    return cast_fields(with_fields(latest_df, feed.fields), feed)


def get_current_features(
    messages: DataFrame, feed: Feed, fields: Sequence[str]
) -> DataFrame:
    """Return each current record's name and typed ``fields``, without requiring a stored layer."""
    return cast_fields(
        get_latest_per_name(extract_named_records(decode_messages(messages), fields)),
        feed,
    )
