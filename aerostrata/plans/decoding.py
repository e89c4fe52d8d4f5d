"""Parse records, undeclared fields, measures and geometries from messages and documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, isnotnull, posexplode_outer

from aerostrata.feeds import AIRPORTS, AIRSPACES, FEEDS, OBSTACLES, Feed
from aerostrata.functions.binding import once
from aerostrata.functions.fields import measure, measure_in_metres, number
from aerostrata.functions.json_text import extract_array_objects, build_string_schema
from aerostrata.layers.inference import expand_record_columns, infer_fields
from aerostrata.layers.processed import build_processed, with_representative_point
from aerostrata.layers.records import (
    decode_messages,
    split_records,
    extract_raw_records,
)
from aerostrata.operators.grouped import union_labelled
from aerostrata.session import parallel_map
from aerostrata.sources.store import Store
from aerostrata.sources.tables import (
    MESSAGE_ID,
    read_all_messages,
    read_documents,
    read_messages,
)


def message_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all message records, including unnamed ones, with their partition and offset.

    Arrays are exploded to one row per element, indexed by ``record_no``. Corrupt messages produce
    no rows, and redelivered messages are deduplicated.
    """
    fields = ("name", "type", "country")
    records = split_records(
        decode_messages(read_all_messages(spark, data_dir), "feed"), fields
    )
    return records.select(
        "feed", *MESSAGE_ID, "record_no", "msg_time", *fields
    ).distinct()


def feed_schema_inference(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer each feed's top-level schema from all its records, with each field's first-seen time.

    Writes the schema to ``<feed>_fields`` and the records parsed with it to ``<feed>_records``.
    """

    def infer_and_write(feed: Feed) -> DataFrame:
        messages = decode_messages(read_messages(spark, data_dir, feed)).distinct()
        records = (
            extract_raw_records(messages)
            .filter(isnotnull("record"))
            .drop("json", "name")
        )
        first_seen = F.min("msg_time").alias("first_seen")
        fields = draft.replace(f"{feed.name}_fields", infer_fields(records, first_seen))
        draft.replace(f"{feed.name}_records", expand_record_columns(records, fields))
        return fields

    with Store(spark, output).release() as draft:
        schemas = parallel_map(spark, infer_and_write, FEEDS)
    return union_labelled(
        "feed", {feed.name: fields for feed, fields in zip(FEEDS, schemas)}
    )


def explode_runways(airports: DataFrame) -> DataFrame:
    """Return one row per runway from the undeclared fields (``record``) of processed airports.

    An airport without runways produces one row with null runway columns. A type mismatch in one
    field does not affect the others.
    """
    record = col("record")
    details = from_json(record, "radio struct<frequency: string>, private boolean")
    runways = posexplode_outer(extract_array_objects(record, "runways")).alias(
        "runway_no", "text"
    )
    runway = from_json("text", build_string_schema(["designator", "surface", "length"]))
    return (
        airports.select("name", "record", once(details=details))
        .select("name", "details", runways)
        .select("*", once(runway=runway))
        .select(
            "name",
            "runway_no",
            "runway.designator",
            "runway.surface",
            number(col("runway.length")).alias("length_m"),
            number(col("details.radio.frequency")).alias("frequency"),
            col("details.private").alias("is_private"),
        )
    )


def airport_runways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runways, radio frequency and private flag of every current airport.

    These fields are not in any declared schema, so this also shows how to read from ``record``.
    """
    messages = decode_messages(read_messages(spark, data_dir, AIRPORTS))
    return explode_runways(build_processed(messages, AIRPORTS))


def obstacle_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored obstacle's elevation, height and top in metres, ignoring datums.

    Source measures use metres, feet or flight levels and must be normalised before comparison.
    An unknown unit or unparseable value yields null.
    """
    parsed_measures = once(
        **{field: measure(col(field)) for field in OBSTACLES.measures}
    )
    return (
        read_documents(spark, data_dir, OBSTACLES)
        .select("doc_id", parsed_measures)
        .select(
            "doc_id",
            col("height.value").alias("height_value"),
            col("height.unit").alias("height_unit"),
            col("height.referenceDatum").alias("height_datum"),
            *(
                measure_in_metres(col(field)).alias(f"{field}_m")
                for field in OBSTACLES.measures
            ),
        )
        .withColumn("top_m", col("elevation_m") + col("height_m"))
    )


def airspace_first_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored airspace's representative point: the first vertex of its geometry.

    The gold layer uses this as the airspace's location. It is not a centroid, and the geometry
    does not have to be valid.
    """
    airspaces = with_representative_point(read_documents(spark, data_dir, AIRSPACES))
    return airspaces.select("doc_id", "geometry_type", "rep_lon", "rep_lat")
