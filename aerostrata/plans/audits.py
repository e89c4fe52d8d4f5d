"""Cross-row data quality audits: lost fields, key mismatches, missed pairs, swapped coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_distinct,
    explode,
    forall,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    struct,
    when,
    zeroifnull,
)

from aerostrata.feeds import AIRPORTS, AIRSPACES, FEEDS, OBSTACLES, Feed
from aerostrata.functions.binding import once
from aerostrata.functions.json_text import parse_records, decode_utf8
from aerostrata.functions.sphere import POSITION_COLUMNS, haversine_km
from aerostrata.layers.documents import read_point_documents, with_polygons
from aerostrata.layers.gold import AIRPORT_AIRSPACES
from aerostrata.layers.processed import get_current_features
from aerostrata.layers.records import (
    RECORD_ORDER,
    decode_messages,
    extract_named_records,
)
from aerostrata.operators.cell_tree import BLOCK, CellTree
from aerostrata.operators.grouped import union_labelled
from aerostrata.operators.shape_joins import points_in_shapes
from aerostrata.scratch import cut_lineage
from aerostrata.sources.tables import MESSAGE_ID, read_all_messages, read_messages


def lost_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find declared fields that are null in a name's current record but were set in an earlier one.

    Each record fully replaces earlier ones, so a partial update silently drops values. Returns
    each field's ``last_value`` and ``last_sent`` timestamp so that it can be restored.
    """

    def find_lost_fields(feed: Feed) -> DataFrame:
        fields = [field for field in feed.fields if field != "name"]
        sort_key = struct(*RECORD_ORDER).alias("order")
        last_non_null = (
            F.max(when(isnotnull(field), struct(sort_key, col(field).alias("value"))))
            for field in fields
        )
        last_by_field = map_from_arrays(lit(fields), array(*last_non_null))
        return (
            extract_named_records(
                decode_messages(read_messages(spark, data_dir, feed)), fields
            )
            .groupBy("name")
            .agg(F.max(sort_key).alias("current"), last_by_field.alias("by_field"))
            .select("name", "current", explode("by_field").alias("field", "last"))
            .filter(col("last.order") < col("current"))
            .selectExpr(
                "name",
                "field",
                "last.value AS last_value",
                "last.order.msg_time AS last_sent",
            )
        )

    return union_labelled("feed", {feed.name: find_lost_fields(feed) for feed in FEEDS})


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each topic's messages and records by whether the message key matches the record names.

    Log compaction retains one message per key, so it is only guaranteed to preserve current records
    when the ``verdict`` is 'matches'. The other verdicts are 'no_records', 'no_key' and 'differs'
    (at least one record has a different or missing name).
    """
    names = parse_records(decode_utf8(col("msg_value")), ["name"])["name"]
    verdict = (
        when(col("records") == 0, "no_records")
        .when(isnull("msg_key"), "no_key")
        .when(forall("names", lambda name: name == col("msg_key")), "matches")
        .otherwise("differs")
    )
    return (
        read_all_messages(spark, data_dir)
        .select("feed", *MESSAGE_ID, "msg_key", once(names=names))
        .withColumn("records", zeroifnull(array_size("names")))
        .select("feed", *MESSAGE_ID, "records", verdict.alias("verdict"))
        .distinct()
        .groupBy("feed", "verdict")
        .agg(count("*").alias("messages"), F.sum("records").alias("records"))
    )


def airspaces_missed_by_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs missing from ``airport_airspaces`` where the airport is inside the airspace.

    The gold layer measures distance to the first vertex, which can fall outside the join radius
    for a large airspace.
    """

    def read_current_features(feed: Feed, *fields: str) -> DataFrame:
        features = get_current_features(
            read_messages(spark, data_dir, feed), feed, fields
        )
        return features.drop(*RECORD_ORDER).withColumnRenamed(
            "name", f"{feed.feature}_name"
        )

    airports = read_current_features(AIRPORTS, *AIRPORTS.position)
    shapes = with_polygons(read_current_features(AIRSPACES, "geometry")).drop(
        "geometry", "geometry_type"
    )
    vertex_km = haversine_km(*POSITION_COLUMNS, "rep_lat", "rep_lon").alias("vertex_km")
    pairs = points_in_shapes(airports, shapes).select(
        "airport_name", "airspace_name", vertex_km
    )
    return pairs.filter(col("vertex_km") >= AIRPORT_AIRSPACES.radius_km)


def swapped_coordinates(
    spark: SparkSession, data_dir: str, radius_km: float = 25.0, min_neighbours: int = 3
) -> DataFrame:
    """Return corrected positions for stored obstacles whose latitude and longitude appear swapped.

    An obstacle is flagged if its stored position is invalid or isolated, and its swapped position
    has at least ``min_neighbours`` same-country obstacles within ``radius_km``. Isolated means no
    same-country obstacle within that radius, ignoring duplicates at the same position.
    """
    documents = read_point_documents(spark, data_dir, OBSTACLES).filter(
        isnotnull("country")
    )
    obstacles = documents.select("doc_id", "country", *POSITION_COLUMNS)
    swapped = obstacles.toDF("doc_id", "country", "longitude", "latitude")
    tree = CellTree(obstacles, radius_km, by="country")
    candidates = cut_lineage(
        tree.count_within(swapped, *swapped.columns)
        .filter(col("count") >= min_neighbours)
        .select(
            "doc_id", "country", *POSITION_COLUMNS, col("count").alias("neighbours")
        )
    )
    original_positions = candidates.toDF(
        "doc_id", "country", "longitude", "latitude", "neighbours"
    )
    site_counts = (
        tree.members()
        .groupBy(*BLOCK)
        .agg(count_distinct(*POSITION_COLUMNS).alias("sites"))
    )
    nearby_blocks = tree.blocks_within(original_positions, site_counts).groupBy(
        "doc_id"
    )
    non_isolated = nearby_blocks.agg(F.sum("sites").alias("sites")).filter("sites > 1")
    return candidates.join(non_isolated, "doc_id", "anti")
