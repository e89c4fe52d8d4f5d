"""Data quality checks for rejected records, rule violations and silent data loss in cleaning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    size,
    struct,
    trim,
    when,
    zeroifnull,
)

from aerostrata.feeds import AIRPORTS, FEEDS, OBSTACLES, Feed
from aerostrata.functions.binding import let, once
from aerostrata.functions.fields import measure, measure_in_metres, number
from aerostrata.functions.geojson import extract_first_vertex
from aerostrata.functions.sphere import (
    POSITION_COLUMNS,
    haversine_km,
    is_valid_position,
)
from aerostrata.layers.documents import limits_in_metres
from aerostrata.layers.processed import cast_fields
from aerostrata.layers.records import (
    RECORD_ORDER,
    decode_messages,
    extract_named_records,
    extract_rejected_records,
    split_records,
)
from aerostrata.operators.balanced_join import balanced_join
from aerostrata.operators.grouped import latest_per_key, union_labelled
from aerostrata.scratch import cut_lineage
from aerostrata.sources.store import Store
from aerostrata.sources.tables import (
    MESSAGE_ID,
    read_documents,
    read_messages,
    read_topics,
)


def feed_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return corrupt messages and unnamed records, with their topic position and reason.

    The main job deduplicates quarantined payloads; this job lists every message containing them.
    """
    with Store(spark, output).release() as draft:
        draft.replace_all(
            {
                feed.rejected: extract_rejected_records(
                    decode_messages(messages)
                ).distinct()
                for feed, messages in read_topics(spark, data_dir).items()
            }
        )
    rejected = union_labelled(
        "feed", {feed.name: draft.read(feed.rejected) for feed in FEEDS}
    )
    return rejected.select("feed", *MESSAGE_ID, "record_no", "reason", "json")


def document_rules(feed: Feed) -> dict[str, Column]:
    """Map each validation rule for a feed's stored documents to its violation condition."""

    def to_metres(field: str) -> Column:
        return let(measure(col(field)), measure_in_metres)

    rules = {"no_name": isnull("name") | (trim("name") == "")}
    if feed.position:
        lat, lon = (number(col(field)) for field in feed.position)
        rules["no_position"] = isnull(lat) | isnull(lon)
        rules["out_of_range"] = ~rules["no_position"] & ~is_valid_position(lat, lon)
        rules["zero_position"] = (lat == 0) & (lon == 0)
    if "elevation" in feed.measures:
        rules["no_elevation"] = isnull(to_metres("elevation"))
    if "height" in feed.measures:
        rules["bad_height"] = zeroifnull(to_metres("height")) <= 0
    if "geometry" in feed.texts:
        lower, upper = limits_in_metres().values()
        rules["no_position"] = let(
            extract_first_vertex(col("geometry")),
            lambda vertex: ~is_valid_position(vertex["latitude"], vertex["longitude"]),
        )
        rules["no_limits"] = isnull(lower) | isnull(upper)
        rules["inverted_limits"] = lower > upper
    return rules


def document_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the stored documents and return one row per document and violated rule.

    Each document is written once to ``<feed>_validated``, in either the 'passed' partition or,
    with its ``reasons``, the 'quarantined' partition.
    """

    def validate_feed(feed: Feed) -> DataFrame:
        violations = array(
            *(when(condition, rule) for rule, condition in document_rules(feed).items())
        )
        documents = read_documents(spark, data_dir, feed)
        return documents.select("*", once(reasons=array_compact(violations)))

    status = when(size("reasons") == 0, "passed").otherwise("quarantined")
    with Store(spark, output).release() as draft:
        validated = {f"{feed.name}_validated": validate_feed(feed) for feed in FEEDS}
        draft.replace_all(validated, slice_by=status)
    quarantined = {
        feed.name: draft.read(f"{feed.name}_validated", ["quarantined"])
        for feed in FEEDS
    }
    reason = explode("reasons").alias("reason")
    return union_labelled("feed", quarantined).select("feed", "doc_id", reason)


def number_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile coordinates and limits: missing, parseable and unparseable counts, plus min and max.

    Casting silently converts unparseable values to null, and this profile exposes those losses.
    All records are counted, including superseded and unnamed ones.
    """

    def profile_field(field: str) -> Column:
        value = col(f"{field}_number")
        return struct(
            lit(field).alias("field"),
            count_if(isnull(field)).alias("absent"),
            count(value).alias("readable"),
            (count(field) - count(value)).alias("unreadable"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    def profile_feed(feed: Feed) -> DataFrame:
        fields = feed.position + feed.numbers
        return (
            split_records(decode_messages(read_messages(spark, data_dir, feed)), fields)
            .distinct()
            .withColumns({f"{field}_number": number(col(field)) for field in fields})
            .agg(array(*map(profile_field, fields)).alias("profiles"))
            .select(inline("profiles"))
        )

    return union_labelled("feed", {feed.name: profile_feed(feed) for feed in FEEDS})


def name_collisions(
    spark: SparkSession, data_dir: str, threshold_km: float = 10.0
) -> DataFrame:
    """Find names also reported at least ``threshold_km`` from their current position.

    These are likely distinct features, of which deduplication by name keeps only the latest.
    """

    def read_positions(feed: Feed) -> DataFrame:
        payloads = decode_messages(read_messages(spark, data_dir, feed))
        return cast_fields(extract_named_records(payloads, feed.position), feed)

    keys = ["feed", "name"]
    records = union_labelled(
        "feed", {feed.name: read_positions(feed) for feed in (AIRPORTS, OBSTACLES)}
    )
    distinct_positions = cut_lineage(
        latest_per_key(records, [*keys, *POSITION_COLUMNS], RECORD_ORDER)
    )
    current_positions = (
        distinct_positions.groupBy(*keys)
        .agg(
            F.max(struct(*RECORD_ORDER, *POSITION_COLUMNS)).alias("now"),
            count("*").alias("seen"),
        )
        .filter((col("seen") > 1) & is_valid_position("now.latitude", "now.longitude"))
    )
    return (
        balanced_join(
            distinct_positions.filter(is_valid_position()), current_positions, keys
        )
        .withColumn(
            "km", haversine_km(*POSITION_COLUMNS, "now.latitude", "now.longitude")
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("positions"),
            count_if(col("km") >= threshold_km).alias("far_positions"),
            F.max("km").alias("max_km"),
        )
        .filter(col("far_positions") > 0)
    )
