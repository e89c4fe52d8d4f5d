"""The raw layer: deduplicated message payloads, stored verbatim.

Incremental loads store each payload only once, but a redelivery can make it current again. Each
load therefore records the latest message position of every redelivered payload in the feed's
narrow ``resent`` dataset, keyed by digest. ``read_raw`` joins the two datasets.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, struct

from aerostrata.feeds import Feed
from aerostrata.functions.json_text import text_digest
from aerostrata.layers.records import MESSAGE_ORDER, decode_messages
from aerostrata.operators.grouped import latest_per_key
from aerostrata.scratch import Measured
from aerostrata.sources.landing import FILE_COLUMNS
from aerostrata.sources.store import Draft, Release


def build_raw(messages: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate payloads, including corrupt and null ones, keeping the latest message position.

    A record can only be current in the latest message that carried it, so deduplication does not
    change the processed layer. Messages read from files also keep the file's path and modification
    time. ``digest`` lets later loads check which payloads are stored without reading them.
    Payloads are deduplicated separately for each combination of ``group_cols`` values.
    """
    file_cols = [column for column in FILE_COLUMNS if column in messages.columns]
    deduped_df = latest_per_key(
        decode_messages(messages, *group_cols, *file_cols),
        [*group_cols, "json"],
        MESSAGE_ORDER,
    )
    return deduped_df.withColumn("digest", text_digest(col("json")))


def filter_new_texts(incoming: Measured, release: Release, feed: Feed) -> DataFrame:
    """Return the ``incoming`` raw rows whose payload is not yet in the stored raw dataset."""
    if feed.raw not in release:
        return incoming.rows
    # Semi-join first to avoid shuffling the stored digests when the incoming batch is small.
    existing_digests = (
        release.read(feed.raw)
        .select("digest")
        .join(incoming.for_join, "digest", "semi")
    )
    return incoming.rows.join(existing_digests, "digest", "anti").select(
        *incoming.rows.columns
    )


def record_redeliveries(draft: Draft, feed: Feed, incoming_df: DataFrame) -> None:
    """Upsert the latest message position of each incoming raw row. Digests must be unique."""
    draft.upsert(
        feed.resent,
        incoming_df.select("digest", *MESSAGE_ORDER),
        ["digest"],
        MESSAGE_ORDER,
    )


def read_raw(release: Release, feed: Feed) -> DataFrame:
    """Read a feed's raw dataset with the latest message position for each payload."""
    raw_df = release.read(feed.raw)
    if feed.resent not in release:
        return raw_df
    position = struct(*MESSAGE_ORDER)
    resent_df = release.read(feed.resent).select("digest", position.alias("_resent"))
    latest_position = {
        column: greatest(position, "_resent")[column] for column in MESSAGE_ORDER
    }
    return (
        raw_df.join(resent_df, "digest", "left")
        .withColumns(latest_position)
        .select(raw_df.columns)
    )


def replace_raw(draft: Draft, feed: Feed, df: DataFrame) -> None:
    """Overwrite a feed's raw dataset. Every row must already have its latest message position."""
    draft.replace(feed.raw, df)
    draft.drop(feed.resent)
    draft.progress[f"replaced:{feed.raw}"] = draft.number


def get_raw_generation(release: Release, feed: Feed) -> int:
    """Return the release number of the feed's last raw overwrite, which may have dropped rows."""
    return release.progress.get(f"replaced:{feed.raw}", 0)
