"""Raw layer maintenance: file ingestion, offset-based incremental loads, and retention."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    struct,
    unix_micros,
    when,
)

from aerostrata.feeds import FEEDS, OBSTACLES, Feed
from aerostrata.functions.json_text import text_digest
from aerostrata.functions.times import to_microseconds
from aerostrata.layers.processed import get_latest_per_name
from aerostrata.layers.raw import (
    build_raw,
    record_redeliveries,
    read_raw,
    replace_raw,
    filter_new_texts,
)
from aerostrata.layers.records import (
    MESSAGE_ORDER,
    decode_messages,
    extract_named_records,
)
from aerostrata.operators.grouped import union_labelled
from aerostrata.plans.medallion import write_raw
from aerostrata.scratch import checkpoint_with_metrics
from aerostrata.session import parallel_map
from aerostrata.sources.landing import FILE_COLUMNS, read_landing
from aerostrata.sources.store import Store
from aerostrata.sources.tables import MESSAGE_ID, read_messages, read_topics


def ingest_landing_folders(folders: dict[Feed, str], store: Store) -> DataFrame:
    """Overwrite the raw datasets from JSON Lines folders and return them with a ``feed`` column.

    Lines are deduplicated, keeping the latest source file and the occurrence count in ``copies``.
    """

    def read_distinct_lines(feed: Feed) -> DataFrame:
        lines = decode_messages(read_landing(store.spark, folders[feed]), *FILE_COLUMNS)
        return (
            lines.groupBy(text_digest(col("json")).alias("digest"), "json")
            .agg(
                F.max(struct(*MESSAGE_ORDER, *FILE_COLUMNS)).alias("newest"),
                count("*").alias("copies"),
            )
            .select("json", "newest.*", "digest", "copies")
        )

    with store.release() as draft:
        parallel_map(
            store.spark,
            lambda f: replace_raw(draft, f, read_distinct_lines(f)),
            folders,
        )
    return union_labelled("feed", {feed.name: draft.read(feed.raw) for feed in folders})


def append_new_messages(messages: DataFrame, feed: Feed, store: Store) -> None:
    """Append new payloads from messages after the committed offsets, tagged with a ``run_no``.

    Payloads and offsets are committed atomically, so a failed run publishes nothing. End offsets
    are captured first, so messages that arrive during the run are deferred to the next one.
    """
    draft = store.draft()
    progress = draft.progress.get(f"append:{feed.raw}", {"runs": 0, "offsets": []})
    committed_offsets = dict(progress["offsets"])
    pending = messages.filter(~_is_at_or_below_offsets(committed_offsets))
    end_offsets = dict(
        pending.groupBy("msg_partition").agg(F.max("msg_offset")).collect()
    )
    if not end_offsets and feed.raw in draft:
        return

    payloads = build_raw(pending.filter(_is_at_or_below_offsets(end_offsets)))
    if feed.raw in draft:
        batch = checkpoint_with_metrics(payloads)
        record_redeliveries(draft, feed, batch.rows)
        payloads = filter_new_texts(batch, draft, feed)
    run_no = progress["runs"] + 1
    draft.append(feed.raw, payloads.withColumn("run_no", lit(run_no)))
    offsets = sorted((committed_offsets | end_offsets).items())
    draft.progress[f"append:{feed.raw}"] = {"runs": run_no, "offsets": offsets}
    draft.publish()


def _is_at_or_below_offsets(offsets: dict[int, int]) -> Column:
    """Match messages at or below their partition's offset, in a form that allows predicate pushdown."""
    predicates = [
        f"msg_partition = {partition:d} AND msg_offset <= {end:d}"
        for partition, end in offsets.items()
    ]
    return expr(" OR ".join(predicates) or "false")


def raw_incremental_append(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_run_at: datetime = datetime(2025, 3, 10, tzinfo=UTC),
) -> DataFrame:
    """Load the obstacle topic in three incremental runs; return each payload with its ``run_no``.

    The first run reads the topic as of ``first_run_at``, the second reads the remainder, and the
    third finds no new messages.
    """
    messages = read_messages(spark, data_dir, OBSTACLES)
    store = Store(spark, output)
    later_messages = messages.filter(col("msg_time") >= first_run_at)
    end_offsets = dict(
        later_messages.groupBy("msg_partition").agg(F.min("msg_offset") - 1).collect()
    )
    first_snapshot = messages.filter(
        _is_at_or_below_offsets(end_offsets)
        | ~col("msg_partition").isin(list(end_offsets))
    )
    for snapshot in (first_snapshot, messages, messages):
        append_new_messages(snapshot, OBSTACLES, store)
    return store.read(OBSTACLES.raw).select("json", "run_no")


def apply_retention(raw: DataFrame, retention: timedelta) -> DataFrame:
    """Return the raw rows to retain, with a ``reason`` column.

    A payload is 'current' if it contains the latest record for any name. Otherwise it is 'recent'
    if it was sent within ``retention`` of the feed's latest message.
    """
    raw = raw.drop("reason")
    latest_records = get_latest_per_name(
        extract_named_records(raw.select("json", *MESSAGE_ORDER))
    )
    current_ids = latest_records.select(
        *MESSAGE_ID, lit("current").alias("reason")
    ).distinct()
    sent_micros = unix_micros("msg_time")
    is_recent = sent_micros >= raw.select(
        F.max(sent_micros)
    ).scalar() - to_microseconds(retention)
    return (
        raw.join(current_ids, list(MESSAGE_ID), "left")
        .select(
            *raw.columns, coalesce("reason", when(is_recent, "recent")).alias("reason")
        )
        .filter(isnotnull("reason"))
    )


def compact_raw(store: Store, retention: timedelta = timedelta(hours=72)) -> None:
    """Compact the stored raw datasets with ``apply_retention``, regardless of how they were loaded.

    Any stream writing to the store must be stopped first and recreated afterwards.
    """

    def compact_feed(feed: Feed) -> None:
        replace_raw(draft, feed, apply_retention(read_raw(draft, feed), retention))

    with store.release() as draft:
        parallel_map(
            store.spark, compact_feed, [feed for feed in FEEDS if feed.raw in draft]
        )


def raw_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw layer, apply 72-hour retention, and return the retained payloads with reasons.

    The retained payloads produce the same processed layer; see ``apply_retention``.
    """
    store = Store(spark, output)
    with store.release() as draft:
        write_raw(draft, read_topics(spark, data_dir))
    compact_raw(store)
    retained = union_labelled(
        "feed", {feed.name: store.read(feed.raw) for feed in FEEDS}
    )
    return retained.select("feed", "json", "reason")
