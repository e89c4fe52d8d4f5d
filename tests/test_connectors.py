"""Connector tests using Parquet in place of a live broker or database. Addresses are fake."""

import pytest
from pyspark.sql import DataFrameReader

from aerostrata.plans import polls, serving
from aerostrata.plans.medallion import medallion_full_run
from aerostrata.sources.connectors import Broker, DocumentDatabase
from aerostrata.sources.tables import MESSAGE_SCHEMA, read_responses
from tests.support.compare import assert_rows_equal, collect_rows


@pytest.fixture
def broker(tmp_path) -> Broker:
    return Broker(
        "broker.invalid:9092", "test_", {"path": str(tmp_path / "log")}, "parquet"
    )


def test_topic_is_read_from_earliest_offset(spark, broker, monkeypatch):
    spark.sql(
        "SELECT binary('A') AS key, binary('{}') AS value, 3 AS partition, 7L AS offset,"
        " timestamp_seconds(0) AS timestamp"
    ).write.parquet(broker.options["path"])
    captured = {}
    set_options = DataFrameReader.options

    def capture_options(reader, **options):
        captured.update(options)
        return set_options(reader, **options)

    monkeypatch.setattr(DataFrameReader, "options", capture_options)
    messages_df = broker.read(spark, "airports")
    assert (captured["subscribe"], captured["startingOffsets"]) == (
        "test_airports",
        "earliest",
    )
    assert captured["kafka.bootstrap.servers"] == broker.servers
    assert ", ".join(map(" ".join, messages_df.dtypes)) == MESSAGE_SCHEMA
    assert_rows_equal(messages_df.drop("msg_time"), [(3, 7, "A", b"{}")])


def test_outbox_messages_are_delivered_once_despite_compaction(
    spark, odd, store, broker, as_if_huge
):
    responses_df = read_responses(spark, odd.folder)
    for available_df in (responses_df.filter("response_id < 20"), responses_df):
        outbox_df = polls.publish_pages(available_df, store)
        polls.deliver(store, polls.PAGE_OUTBOX, broker)
    polls.deliver(store, polls.PAGE_OUTBOX, broker)
    assert_rows_equal(
        spark.read.parquet(broker.options["path"]),
        [
            (f"test_{topic}", key, value)
            for _, topic, key, value, _ in collect_rows(outbox_df)
        ],
    )


def test_collection_is_overwritten_and_read_without_id_column(spark, tmp_path):
    database = DocumentDatabase(
        "maps", {"path": str(tmp_path / "collection")}, "parquet"
    )
    for name in ("old", "new"):
        database.replace("airports", spark.sql(f"SELECT 1 AS _id, '{name}' AS name"))
    assert_rows_equal(database.read(spark, "airports"), [("new",)])


def test_only_served_datasets_are_mirrored(spark, odd, store, monkeypatch):
    medallion_full_run(spark, odd.folder, store.root)
    written = {}
    monkeypatch.setattr(
        DocumentDatabase, "replace", lambda _, *args: written.update([args])
    )
    serving.mirror_served(store.latest(), DocumentDatabase("maps"))
    assert list(written) == list(serving.SERVED_DATASET_KEYS)
    assert_rows_equal(written["airport_obstacles"], odd.pairs("airport_obstacles"))
