"""Streaming jobs that monitor topic throughput and outages.

They use no watermark, because every message must be counted no matter how late it arrives. New
messages in each micro-batch are aggregated and the results are merged into a stored table.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    length,
    lit,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from aerostrata.feeds import FEEDS
from aerostrata.functions.json_text import parse_records, decode_utf8
from aerostrata.functions.times import to_microseconds, period_start
from aerostrata.scratch import cut_lineage, checkpoint_with_metrics
from aerostrata.sources.store import Draft, Store
from aerostrata.sources.tables import MESSAGE_ID
from aerostrata.streaming.copies import first_deliveries
from aerostrata.streaming.replay import backfill
from aerostrata.streaming.sinks import into_store

THROUGHPUT = "feed_throughput"
SESSIONS = "feed_sessions"
_TOPIC_PARTITION_KEYS = ("feed", "msg_partition")


def throughput_stream(
    messages: DataFrame, store: Store, period: timedelta = timedelta(minutes=6)
) -> DataStreamWriter:
    """Maintain counts of messages, bytes, corrupt messages and records per feed and poll period."""
    payload = col("msg_value")
    key = ["feed", "period_start"]
    # A record count ("held") of -1 marks a corrupt message.
    message_sizes = messages.select(
        "feed",
        *MESSAGE_ID,
        "msg_time",
        zeroifnull(length(payload)).alias("bytes"),
        coalesce(
            array_size(parse_records(decode_utf8(payload), ["name"])), lit(-1)
        ).alias("held"),
    )

    def sum_counters(metrics: DataFrame) -> DataFrame:
        counters = metrics.drop(*key).columns
        return metrics.groupBy(*key).agg(
            *(F.sum(counter).alias(counter) for counter in counters)
        )

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        window_start = period_start(col("msg_time"), period).alias("period_start")
        metrics = batch.groupBy("feed", window_start).agg(
            count("*").alias("messages"),
            F.sum("bytes").alias("bytes"),
            count_if(col("held") < 0).alias("corrupt"),
            F.sum(greatest("held", lit(0))).alias("records"),
        )
        if THROUGHPUT in draft:
            incoming = checkpoint_with_metrics(metrics)
            stored = draft.read(THROUGHPUT).join(incoming.for_join, key, "semi")
            metrics = sum_counters(incoming.rows.unionByName(stored))
        draft.upsert(THROUGHPUT, metrics, key)

    return into_store(first_deliveries(message_sizes), store, THROUGHPUT, process_batch)


def merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge sessions within each topic partition that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*_TOPIC_PARTITION_KEYS).orderBy(
        "first_time", "last_time"
    )
    previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_start = unix_micros("first_time") - unix_micros(previous_end) > to_microseconds(
        gap
    )
    return (
        sessions.withColumn("is_start", is_start)
        .withColumn("session", count_if("is_start").over(window))
        .groupBy(*_TOPIC_PARTITION_KEYS, "session")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("messages").alias("messages"),
        )
        .drop("session")
    )


def sessions_stream(
    messages: DataFrame, store: Store, gap: timedelta = timedelta(minutes=30)
) -> DataStreamWriter:
    """Sessionize each topic partition, ending a session after more than ``gap`` of inactivity."""

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        # Messages in the same gap-length window share a session. Pre-aggregating them leaves only
        # a few dozen rows to sort per partition and day, regardless of message volume.
        partial_sessions = batch.groupBy(
            *_TOPIC_PARTITION_KEYS, period_start(col("msg_time"), gap).alias("period")
        ).agg(
            F.min("msg_time").alias("first_time"),
            F.max("msg_time").alias("last_time"),
            count("*").alias("messages"),
        )
        incoming = cut_lineage(partial_sessions.drop("period"))
        combined = (
            incoming.unionByName(draft.read(SESSIONS))
            if SESSIONS in draft
            else incoming
        )
        draft.replace(SESSIONS, merge_sessions(combined, gap))

    message_metadata = messages.select("feed", *MESSAGE_ID, "msg_time")
    return into_store(
        first_deliveries(message_metadata), store, SESSIONS, process_batch
    )


def stream_feed_throughput(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay all three topics and return volume and corrupt message counts per six-minute window.

    Six minutes is the poll period. Each message is counted once, in the window of its timestamp.
    """
    return backfill(spark, data_dir, FEEDS, throughput_stream, output).read(THROUGHPUT)


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay all three topics and return each partition's sessions, separated by outages.

    More than 30 minutes of inactivity ends a session, and a late message may merge two sessions.
    """
    return backfill(spark, data_dir, FEEDS, sessions_stream, output).read(SESSIONS)
