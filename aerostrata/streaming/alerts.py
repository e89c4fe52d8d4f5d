"""Streaming jobs that detect tall obstacles near airports and changes in airport position."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.streaming import DataStreamWriter

from aerostrata.feeds import AIRPORTS, OBSTACLES, Feed
from aerostrata.functions.fields import measure_in_metres
from aerostrata.functions.sphere import (
    POSITION_COLUMNS,
    haversine_km,
    is_valid_position,
)
from aerostrata.layers.documents import read_geolocated_documents
from aerostrata.layers.processed import get_latest_per_name, cast_fields
from aerostrata.layers.records import (
    RECORD_ORDER,
    decode_messages,
    extract_named_records,
)
from aerostrata.layers.updates import rows_named
from aerostrata.operators.distance_join import distance_join
from aerostrata.operators.grouped import latest_per_key, union_labelled
from aerostrata.operators.ordered import with_previous_row
from aerostrata.scratch import cut_lineage, checkpoint_with_metrics
from aerostrata.session import run_concurrently
from aerostrata.sources.store import DELETED, Draft, Release, Store
from aerostrata.sources.tables import MESSAGE_ID
from aerostrata.streaming.copies import without_local_copies
from aerostrata.streaming.replay import backfill
from aerostrata.streaming.sinks import into_store

ALERTS = "obstacle_alerts"
MOVES = "airport_moves"
SIGHTINGS = "airport_sightings"
LAST_SIGHTINGS = "airport_last_sightings"


def _located_records(messages: DataFrame, feed: Feed, *fields: str) -> DataFrame:
    decoded = decode_messages(messages.filter(col("feed") == feed.name))
    return cast_fields(
        extract_named_records(decoded, feed.position + fields), feed
    ).filter(is_valid_position())


def alerts_stream(
    messages: DataFrame,
    store: Store,
    airports: DataFrame,
    min_height_m: float = 100.0,
    radius_km: float = 5.0,
) -> DataStreamWriter:
    """Append an alert per nearby airport when a tall obstacle is first reported at a position.

    ``airports`` must have ``airport_id`` and position columns. Alerts are never retracted.
    """
    dedup_key = ["obstacle_name", *POSITION_COLUMNS]
    tall_obstacles = (
        _located_records(messages, OBSTACLES, "height")
        .filter(measure_in_metres(col("height_parsed")) >= min_height_m)
        .select(col("name").alias("obstacle_name"), *POSITION_COLUMNS, "msg_time")
    )

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        pairs = distance_join(batch, airports, radius_km)
        draft.append(ALERTS, pairs.select(*dedup_key, "airport_id", "distance_km"))

    deduplicated = (
        without_local_copies(tall_obstacles, dedup_key, "msg_time")
        .select(*dedup_key)
        .dropDuplicates()
    )
    return into_store(deduplicated, store, ALERTS, process_batch)


def read_stored_sightings(release: Release, incoming: DataFrame) -> DataFrame:
    """Read the stored sightings that may directly precede or follow the incoming ones.

    Returns the latest sighting per name, plus the full history only for names with a late record.
    """
    if SIGHTINGS not in release:
        return incoming.limit(0)
    sort_key = struct(*RECORD_ORDER)
    names = checkpoint_with_metrics(
        incoming.groupBy("name").agg(F.min(sort_key).alias("since"))
    )
    latest = cut_lineage(rows_named(release.read(LAST_SIGHTINGS), names))
    late_names = checkpoint_with_metrics(
        latest.join(names.rows, "name").filter(col("since") < sort_key).select("name")
    )
    return (
        latest.unionByName(rows_named(release.read(SIGHTINGS), late_names))
        if late_names.count
        else latest
    )


def moves_stream(
    messages: DataFrame, store: Store, min_km: float = 1.0
) -> DataStreamWriter:
    """Track airport records at least ``min_km`` from the previous record with the same name.

    A late record can also add, update or retract the move of the record that follows it, so the
    full sighting history is stored.
    """

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        incoming = cut_lineage(batch)
        stored = read_stored_sightings(draft, incoming)
        combined = union_labelled("is_stored", {False: incoming, True: stored})
        # Treat redelivered messages as already stored.
        sightings = checkpoint_with_metrics(
            latest_per_key(combined, ["name", *RECORD_ORDER], ["is_stored"])
        )
        new_sightings = sightings.rows.filter("NOT is_stored").drop("is_stored")

        moved_km = haversine_km(
            "previous.latitude", "previous.longitude", *POSITION_COLUMNS
        )
        is_new_move = ~col("is_stored") & (moved_km >= min_km)
        moves = (
            with_previous_row(
                sightings, ["name"], RECORD_ORDER, [*POSITION_COLUMNS, "is_stored"]
            )
            .filter(is_new_move | expr("is_stored AND NOT previous.is_stored"))
            .select(
                *MESSAGE_ID,
                "record_no",
                "name",
                "msg_time",
                col("previous.msg_time").alias("previous_time"),
                moved_km.alias("moved_km"),
                (moved_km < min_km).alias(DELETED),
            )
        )
        run_concurrently(
            store.spark,
            lambda: draft.upsert(MOVES, moves, [*MESSAGE_ID, "record_no"]),
            lambda: draft.append(SIGHTINGS, new_sightings.sortWithinPartitions("name")),
            lambda: draft.upsert(
                LAST_SIGHTINGS,
                get_latest_per_name(new_sightings),
                ["name"],
                RECORD_ORDER,
            ),
        )

    return into_store(_located_records(messages, AIRPORTS), store, MOVES, process_batch)


def stream_obstacle_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the obstacle topic and return alerts for tall obstacles near airports.

    An obstacle of at least 100 m raises one alert per position and stored airport within 5 km,
    regardless of how often it is resent.
    """
    airport_docs = read_geolocated_documents(spark, data_dir, AIRPORTS)
    airports = cut_lineage(
        airport_docs.selectExpr("doc_id AS airport_id", *POSITION_COLUMNS)
    )
    job = partial(alerts_stream, airports=airports)
    return backfill(spark, data_dir, [OBSTACLES], job, output).read(ALERTS)


def stream_airport_moves(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the airport topic and return moves of at least 1 km between consecutive records.

    Airports are stationary, so a move indicates a correction, a typo or two places sharing a name.
    """
    return backfill(spark, data_dir, [AIRPORTS], moves_stream, output).read(MOVES)
