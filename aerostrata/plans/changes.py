"""Jobs that diff new messages against stored data and merge the changes instead of overwriting."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, struct, when

from aerostrata.feeds import AIRPORTS, FEEDS, OBSTACLES, Feed
from aerostrata.functions.fields import measure_in_metres
from aerostrata.functions.sphere import (
    POSITION_COLUMNS,
    haversine_km,
    is_valid_position,
)
from aerostrata.layers.gold import AIRPORT_OBSTACLES
from aerostrata.layers.processed import (
    build_processed,
    get_current_features,
    to_processed_rows,
    cast_fields,
)
from aerostrata.layers.records import unwrap_envelopes, decode_messages
from aerostrata.layers.updates import merge_processed, refresh_gold
from aerostrata.operators.grouped import latest_per_key, union_labelled
from aerostrata.plans.medallion import write_gold, write_processed, write_raw
from aerostrata.scratch import checkpoint_with_metrics
from aerostrata.session import parallel_map
from aerostrata.sources.store import Store
from aerostrata.sources.tables import read_documents, read_messages, read_topics


def _read_stored_features(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the most recently loaded document for each name and cast its fields."""
    documents = read_documents(spark, data_dir, feed).filter(isnotnull("name"))
    return cast_fields(latest_per_key(documents, ["name"], ["doc_id"]), feed)


def _join_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Full outer join snapshots on ``name`` into ``old`` and ``new`` structs, null if unmatched."""
    values = struct(*(column for column in new_df.columns if column != "name"))
    return old_df.select("name", values.alias("old")).join(
        new_df.select("name", values.alias("new")), "name", "full"
    )


def upsert_by_name(store: Store, dataset: str, source: DataFrame) -> DataFrame:
    """Upsert ``source`` into a stored dataset by name, fully replacing matched rows.

    Returns the merged dataset with the ``action`` taken for each name: 'inserted', 'updated',
    'unchanged', or 'kept' if absent from the source. A failed merge leaves the dataset unchanged.
    """
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    with store.release() as draft:
        joined = _join_snapshots(draft.read(dataset), source).filter(new.isNotNull())
        staged = checkpoint_with_metrics(
            joined.select("name", "new.*", action.alias("action"))
        )
        draft.upsert(
            dataset,
            staged.rows.filter("action != 'unchanged'").drop("action"),
            ["name"],
        )
    merged = draft.read(dataset).join(
        staged.for_join.select("name", "action"), "name", "left"
    )
    return merged.fillna({"action": "kept"})


def airports_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the airport topic into the stored airports by name and report the action per airport.

    Unlike an overwrite, this retains airports that are no longer in the topic. The first run seeds
    the dataset with the latest document per name. See ``upsert_by_name`` for ``action`` values.
    """
    elevation_cols = (
        col(f"elevation_parsed.{key}").alias(f"elevation_{key}")
        for key in ("value", "unit")
    )
    columns = ("name", "country", *POSITION_COLUMNS, *elevation_cols)
    store = Store(spark, output)
    if AIRPORTS.name not in store.latest():
        store.replace(
            AIRPORTS.name,
            _read_stored_features(spark, data_dir, AIRPORTS).select(*columns),
        )
    source = get_current_features(
        read_messages(spark, data_dir, AIRPORTS), AIRPORTS, AIRPORTS.fields
    )
    return upsert_by_name(store, AIRPORTS.name, source.select(*columns))


def obstacle_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the obstacles added, removed or changed between the stored and current snapshots.

    Measures are compared in metres and coordinates as numbers, so formatting changes are ignored.
    """
    compared_fields = {
        "elevation": measure_in_metres(col("elevation_parsed")),
        "height": measure_in_metres(col("height_parsed")),
        "position": struct(*POSITION_COLUMNS),
        "type": col("type"),
    }
    columns = ["name", *(value.alias(name) for name, value in compared_fields.items())]
    messages = read_messages(spark, data_dir, OBSTACLES)
    joined = _join_snapshots(
        _read_stored_features(spark, data_dir, OBSTACLES).select(*columns),
        get_current_features(messages, OBSTACLES, OBSTACLES.fields).select(*columns),
    )

    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_fields = (
        when(~old[name].eqNullSafe(new[name]), name) for name in compared_fields
    )
    old_pos, new_pos = (
        [side["position"][axis] for axis in POSITION_COLUMNS] for side in (old, new)
    )
    moved_km = when(
        is_valid_position(*old_pos) & is_valid_position(*new_pos),
        haversine_km(*old_pos, *new_pos),
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        "name",
        change_type.alias("change"),
        when(change_type == "changed", concat_ws(",", *changed_fields)).alias(
            "changed_fields"
        ),
        moved_km.alias("moved_km"),
    )


def airport_obstacles_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: datetime = datetime(2025, 3, 14, tzinfo=UTC),
) -> DataFrame:
    """Write the airport-obstacle pairs as of ``since``, then apply later messages incrementally.

    Returns the inserts, updates and deletes that were applied.
    """
    topics = read_topics(spark, data_dir, [AIRPORTS, OBSTACLES])
    store = Store(spark, output)
    is_before_cutoff = col("msg_time") < since

    def process_messages(feed: Feed, time_filter) -> DataFrame:
        return build_processed(decode_messages(topics[feed].filter(time_filter)), feed)

    with store.release() as draft:
        draft.replace_all(
            {
                feed.processed: process_messages(feed, is_before_cutoff)
                for feed in topics
            }
        )
        write_gold(draft, [AIRPORT_OBSTACLES])
    with store.release() as draft:
        changes = parallel_map(
            spark,
            lambda feed: merge_processed(
                draft, feed, process_messages(feed, ~is_before_cutoff)
            ),
            topics,
        )
        return refresh_gold(draft, AIRPORT_OBSTACLES, dict(zip(topics, changes)))


def replay_envelopes(store: Store) -> DataFrame:
    """Merge the records from quarantined envelopes into the processed datasets.

    Returns the records that became current for their name. Idempotent: a rerun returns no rows.
    """

    def replay_feed(feed: Feed) -> DataFrame:
        envelopes = draft.read(feed.rejected).filter(col("reason") == "envelope")
        recovered = to_processed_rows(unwrap_envelopes(envelopes), feed)
        action = (
            when(isnull("before"), "inserted").otherwise("replaced").alias("action")
        )
        attribute_cols = ("after.type", "after.country")
        return merge_processed(draft, feed, recovered).rows.select(
            "name", action, "msg_partition", "msg_offset", "record_no", *attribute_cols
        )

    with store.release() as draft:
        changes = parallel_map(store.spark, replay_feed, FEEDS)
    return union_labelled("feed", {feed.name: df for feed, df in zip(FEEDS, changes)})


def envelope_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the processed layer, then recover the records wrapped in pagination envelopes.

    A page published as one message has no name, so the main job quarantines it with all its
    records. Returns the records that became current, marked 'inserted' or 'replaced'.
    """
    store = Store(spark, output)
    with store.release() as draft:
        write_raw(draft, read_topics(spark, data_dir))
        write_processed(draft, FEEDS)
    return replay_envelopes(store)
