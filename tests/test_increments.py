"""Tests that incremental runs persist the correct rows with minimal reads and rewrites."""

from pathlib import Path

import pytest

from aerostrata.feeds import AIRPORTS, OBSTACLES
from aerostrata.plans.raw_loads import append_new_messages, compact_raw
from aerostrata.sources.store import Release
from aerostrata.sources.tables import MESSAGE_SCHEMA, read_all_messages
from aerostrata.streaming import alerts
from tests.support.compare import assert_rows_equal
from tests.support.made_up import message, write_tables


@pytest.fixture
def deliver(spark, store, tmp_path_factory):
    """Return a helper that appends topic messages and runs a streaming job from its checkpoint."""
    topic_dir = str(tmp_path_factory.mktemp("topic"))

    def run_increment(job, **messages: list[dict]) -> None:
        folder = write_tables(tmp_path_factory.mktemp("increment"), **messages)
        read_all_messages(spark, folder, [AIRPORTS, OBSTACLES]).write.mode(
            "append"
        ).parquet(topic_dir)
        stream_df = spark.readStream.schema(f"feed string, {MESSAGE_SCHEMA}").parquet(
            topic_dir
        )
        job(stream_df, store).trigger(availableNow=True).start().awaitTermination()

    return run_increment


@pytest.fixture
def datasets_read(monkeypatch) -> set[str]:
    names, original_read = set(), Release.read

    def track_read(release, name, *partitions):
        names.add(name)
        return original_read(release, name, *partitions)

    monkeypatch.setattr(Release, "read", track_read)
    return names


def obstacle(offset: int, name: str, latitude: float) -> dict:
    return message(
        offset, {"name": name, "latitude": latitude, "longitude": 0}, 100 * offset
    )


def airport(offset: int, name: str, latitude: float) -> dict:
    return message(offset, {"name": name, "lat": latitude, "lon": 0}, offset)


def test_moves_stream_reads_history_only_for_late_records(
    store, deliver, datasets_read
):
    deliver(alerts.moves_stream, airport_messages=[airport(0, "a", 1)])
    deliver(alerts.moves_stream, airport_messages=[airport(2, "a", 2)])
    assert alerts.SIGHTINGS not in datasets_read
    assert_rows_equal(store.read(alerts.MOVES).select("msg_offset"), [(2,)])
    deliver(
        alerts.moves_stream, airport_messages=[airport(1, "a", 2), airport(2, "a", 2)]
    )
    assert_rows_equal(store.read(alerts.MOVES).select("msg_offset"), [(1,)])
