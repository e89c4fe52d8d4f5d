from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit, raise_error

from aerostrata.plans import changes
from tests.support import plain
from tests.support.compare import assert_rows_equal
from tests.support.plain import FEEDS


def pair_snapshots(tables, feed):
    old = {d.name: d for d in tables.documents(feed) if d.name is not None}
    new = {r.name: r for r in tables.current(feed)}
    return [(name, old.get(name), new.get(name)) for name in old | new]


def test_upsert_replaces_entire_rows(spark, tables, store):
    expected = []
    for name, *versions in pair_snapshots(tables, "airports"):
        old, new = (v and (v.country, *v.at, *v.elevation[:2]) for v in versions)
        match_status = "unchanged" if old == new else "updated"
        expected.append(
            (
                name,
                *(new or old),
                match_status if old and new else "kept" if old else "inserted",
            )
        )
    assert_rows_equal(
        changes.airports_upsert(spark, tables.folder, store.root), expected
    )
    assert_rows_equal(
        changes.airports_upsert(spark, tables.folder, store.root),
        [(*row[:-1], "kept" if row[-1] == "kept" else "unchanged") for row in expected],
    )


def test_failed_upsert_leaves_target_unchanged(spark, store):
    target_df = store.replace(
        "airports", spark.sql("SELECT 'A' AS name, 'XA' AS country")
    )
    failing_df = target_df.withColumn(
        "country", raise_error(lit("made-up fault")).cast("string")
    )
    with pytest.raises(Exception, match="made-up fault"):
        changes.upsert_by_name(store, "airports", failing_df)
    assert_rows_equal(store.read("airports"), [("A", "XA")])


def test_snapshot_diff(spark, tables):
    field_attrs = {
        "elevation": "elevation_m",
        "height": "height_m",
        "position": "at",
        "type": "type",
    }
    expected = []
    for name, old, new in pair_snapshots(tables, "obstacles"):
        if not (old and new):
            expected.append((name, "removed" if old else "added", None, None))
        elif changed := [
            k for k, v in field_attrs.items() if getattr(old, v) != getattr(new, v)
        ]:
            has_positions = plain.is_valid_position(
                *old.at
            ) and plain.is_valid_position(*new.at)
            moved_km = plain.distance(old, new) if has_positions else None
            expected.append((name, "changed", ",".join(changed), moved_km))
    assert_rows_equal(changes.obstacle_snapshot_diff(spark, tables.folder), expected)


def test_refresh_applies_inserts_updates_and_deletes(spark, tables, store):
    old, new = (
        {
            (airport, obstacle): (country, obstacle_type, km)
            for airport, country, obstacle, obstacle_type, km in tables.pairs(
                "airport_obstacles", cutoff
            )
        }
        for cutoff in (datetime(2025, 3, 14, tzinfo=UTC), None)
    )
    expected = [(*key, "delete", *old[key]) for key in old.keys() - new.keys()]
    expected += [(*key, "insert", *new[key]) for key in new.keys() - old.keys()]
    expected += [
        (*key, "update", *new[key])
        for key in new.keys() & old.keys()
        if old[key][:2] != new[key][:2] or abs(old[key][2] - new[key][2]) > 1e-6
    ]
    assert_rows_equal(
        changes.airport_obstacles_refresh(spark, tables.folder, store.root), expected
    )
    assert_rows_equal(
        store.read("airport_obstacles"), tables.pairs("airport_obstacles")
    )


def test_envelope_replay_is_idempotent(spark, tables, store):
    expected, latest_by_feed = [], {}
    for feed in FEEDS:
        items = [
            plain.record(feed, m, index, item)
            for m in tables.messages(feed)
            if m.is_envelope
            for index, item in enumerate(m.objects[0]["items"])
            if isinstance(item, dict)
        ]
        existing, latest_by_feed[feed] = tables.by_name(feed), plain.latest(
            tables.records(feed) + items
        )
        expected += [
            (
                feed,
                name,
                "replaced" if name in existing else "inserted",
                *r.place,
                r.type,
                r.country,
            )
            for name, r in latest_by_feed[feed].items()
            if r.message.is_envelope
        ]
    assert_rows_equal(
        changes.envelope_replay(spark, tables.folder, store.root), expected
    )
    assert changes.replay_envelopes(store).isEmpty()
    assert_rows_equal(
        store.read("obstacles_processed").select(
            "name", "latitude", "longitude", "height_parsed.*"
        ),
        [(r.name, *r.at, *r.height) for r in latest_by_feed["obstacles"].values()],
    )
