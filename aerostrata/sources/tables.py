"""Readers for the Parquet input tables: archived topics, stored documents and poll responses."""

from pyspark.sql import DataFrame, SparkSession

from aerostrata.feeds import FEEDS, Feed
from aerostrata.operators.grouped import union_labelled

MESSAGE_ID = ("msg_partition", "msg_offset")
MESSAGE_SCHEMA = "msg_partition bigint, msg_offset bigint, msg_time timestamp, msg_key string, msg_value binary"
RESPONSE_SCHEMA = (
    "response_id bigint, poll_id bigint, feed string, fetched_at timestamp, status_code int,"
    " body string"
)
_BASE_DOCUMENT_SCHEMA = "doc_id bigint, name string, country string, type string"
DOCUMENT_SCHEMAS = {
    "airports": f"{_BASE_DOCUMENT_SCHEMA}, lat string, lon string, elevation string",
    "obstacles": f"{_BASE_DOCUMENT_SCHEMA}, latitude string, longitude string, elevation string, height string",
    "airspaces": (
        f"{_BASE_DOCUMENT_SCHEMA}, lowerlimit_value string, lowerlimit_unit int, lowerlimit_referencedatum int,"
        " upperlimit_value string, upperlimit_unit int, upperlimit_referencedatum int,"
        " geometry string"
    ),
}


def read_messages(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's archived topic from the earliest message. May contain duplicates."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(
        f"{data_dir}/{feed.feature}_messages.parquet"
    )


def read_message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream messages from Parquet files as they arrive in a folder."""
    return spark.readStream.schema(MESSAGE_SCHEMA).parquet(folder)


def read_topics(
    spark: SparkSession, data_dir: str, feeds=FEEDS
) -> dict[Feed, DataFrame]:
    """Read the archived topics of the given feeds, keyed by feed."""
    return {feed: read_messages(spark, data_dir, feed) for feed in feeds}


def read_all_messages(spark: SparkSession, data_dir: str, feeds=FEEDS) -> DataFrame:
    """Union the archived topics of the given feeds, adding a ``feed`` column."""
    return union_labelled(
        "feed", {f.name: read_messages(spark, data_dir, f) for f in feeds}
    )


def read_documents(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the raw, flat documents that previous loads wrote for a feed."""
    path = f"{data_dir}/{feed.feature}_docs.parquet"
    return spark.read.schema(DOCUMENT_SCHEMAS[feed.name]).parquet(path)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the provider's poll responses awaiting publication. May contain duplicates."""
    return spark.read.schema(RESPONSE_SCHEMA).parquet(
        f"{data_dir}/poll_responses.parquet"
    )
