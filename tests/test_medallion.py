from datetime import UTC, datetime

import pytest

from aerostrata.plans import flat, medallion
from aerostrata.sources.store import MissingDataset
from aerostrata.sources.tables import read_topics
from tests.support import plain
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.made_up import message, write_tables
from tests.support.plain import FEEDS, GOLD, group_by_key


def expected_counts(tables, cutoff=None):
    for feed in FEEDS:
        payloads = {
            m.text for m in tables.messages(feed) if not cutoff or m.msg_time < cutoff
        }
        yield f"{feed}_raw", len(payloads)
        yield f"{feed}_processed", len(tables.current(feed, cutoff))
    for dataset in GOLD:
        yield dataset, len(tables.pairs(dataset, cutoff))


def test_full_run_stores_all_layers(spark, tables, store):
    assert_rows_equal(
        medallion.medallion_full_run(spark, tables.folder, store.root),
        tables.all_pairs(),
    )
    rejected = {
        row[0] for row in collect_rows(store.read("airports_rejected").select("json"))
    }
    assert rejected == {
        m.text
        for m in tables.messages("airports")
        if m.objects is None or any(fields.get("name") is None for fields in m.objects)
    }


def test_dataset_row_counts(spark, tables):
    assert_rows_equal(
        medallion.dataset_counts(spark, tables.folder), expected_counts(tables)
    )


def test_counting_missing_dataset_raises(store):
    with pytest.raises(MissingDataset, match="airports_raw"):
        medallion.count_stored_rows(store.latest())


def test_interrupted_run_is_not_visible_until_restart(spark, tables):
    initial_counts = expected_counts(tables, datetime(2025, 3, 10, tzinfo=UTC))
    assert_rows_equal(
        medallion.medallion_restart(spark, tables.folder),
        [("after_stop", *row) for row in initial_counts]
        + [("after_restart", *row) for row in expected_counts(tables)],
    )


def test_empty_topics_produce_empty_datasets_with_schema(spark, store, tmp_path):
    release = medallion.run_medallion(read_topics(spark, write_tables(tmp_path)), store)
    assert_rows_equal(
        medallion.count_stored_rows(release), [(name, 0) for name in medallion.DATASETS]
    )
    assert "elevation_parsed" in release.read("airports_processed").columns


def test_raw_ingest_deduplicates_payloads(spark, tables):
    assert_rows_equal(
        medallion.raw_ingest(spark, tables.folder),
        [
            (feed, payload, max(m.msg_time for m in messages))
            for feed in FEEDS
            for payload, messages in group_by_key(
                tables.messages(feed), lambda m: m.text
            ).items()
        ],
    )


def test_processed_airports_preserve_undeclared_fields(spark, tables, store):
    airports = tables.current("airports")
    assert_rows_equal(
        medallion.airports_processed(spark, tables.folder, store.root),
        [(a.name, a.country, *a.at, *a.elevation) for a in airports],
    )
    stored = collect_rows(store.read("airports_processed").select("name", "record"))
    assert {name: plain.loads(text) for name, text in stored} == {
        a.name: a.fields for a in airports
    }


def test_processed_airspaces(spark, tables):
    assert_rows_equal(
        medallion.airspaces_processed(spark, tables.folder),
        [
            (a.name, a.type, *a.limits, plain.text(a.fields.get("geometry")))
            for a in tables.current("airspaces")
        ],
    )


def test_processed_obstacles(spark, tables):
    assert_rows_equal(
        medallion.obstacles_processed(spark, tables.folder),
        [
            (o.name, o.type, *o.at, *o.elevation, *o.height)
            for o in tables.current("obstacles")
        ],
    )


@pytest.mark.parametrize(
    "job", [medallion.airport_airspaces, medallion.airport_obstacles]
)
def test_gold_matches_brute_force_join(spark, tables, job, any_size):
    assert_rows_equal(job(spark, tables.folder), tables.pairs(job.__name__))


def test_resent_payload_becomes_latest_record(spark, tmp_path):
    first = {"name": "A", "lat": 1, "country": "XA"}
    second = {"name": "A", "lat": 2, "lon": 3}
    messages = [message(0, first, 0), message(1, second, 1), message(2, first, 2)]
    late_message = message(3, {"name": "A", "lat": 9}, hours=1.5)
    folder = write_tables(tmp_path, airport_messages=[*messages, late_message])
    assert_rows_equal(
        medallion.airports_processed(spark, folder), [("A", "XA", 1.0, *[None] * 4)]
    )


def test_flat_run(spark, tables, store):
    expected = []
    for feed in FEEDS:
        corrupt = [
            plain.record(feed, m, 0, {})
            for m in tables.messages(feed)
            if m.objects is None
        ]
        for records in group_by_key(
            tables.records(feed) + corrupt, lambda r: r.name
        ).values():
            r = max(records, key=lambda r: r.order)
            position = (None, None) if feed == "airspaces" else r.at
            expected.append(
                (
                    feed,
                    r.name,
                    r.country,
                    r.type,
                    *position,
                    *r.limits,
                    r.elevation[0],
                    r.height[0],
                )
            )
    assert_rows_equal(flat.flat_raw_run(spark, tables.folder, store.root), expected)
    fields = {
        field for airport in tables.current("airports") for field in airport.fields
    }
    assert fields & {"lat", "runways", "private"} <= set(
        store.read("airports_raw").columns
    )
