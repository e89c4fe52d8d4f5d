from types import SimpleNamespace

import numpy as np

from aerostrata.feeds import FEEDS
from aerostrata.plans import audits
from tests.support import plain, planar
from tests.support.compare import assert_rows_equal
from tests.support.made_up import write_tables
from tests.support.plain import group_by_key, neighbours


def test_lost_fields(spark, tables):
    expected = []
    for feed in FEEDS:
        for name, records in tables.by_name(feed.name).items():
            for field in feed.fields:
                non_null_records = [
                    r for r in records if r.fields.get(field) is not None
                ]
                if non_null_records and non_null_records[-1] is not records[-1]:
                    value = plain.text(non_null_records[-1].fields[field])
                    expected.append(
                        (feed.name, name, field, value, non_null_records[-1].time)
                    )
    assert_rows_equal(audits.lost_fields(spark, tables.folder), expected)


def verdict_on(message) -> str:
    names = {plain.text(fields.get("name")) for fields in message.objects or ()}
    if not names:
        return "no_records"
    if message.msg_key is None:
        return "no_key"
    return "matches" if names == {message.msg_key} else "differs"


def test_message_keys(spark, tables):
    assert_rows_equal(
        audits.message_key_audit(spark, tables.folder),
        [
            (feed, status, len(messages), sum(len(m.objects or ()) for m in messages))
            for feed in plain.FEEDS
            for status, messages in group_by_key(
                tables.messages(feed), verdict_on
            ).items()
        ],
    )


def test_airspaces_missed_by_gold(spark, tables):
    airports = [a for a in tables.current("airports") if plain.is_valid_position(*a.at)]
    expected = []
    for airspace in tables.current("airspaces"):
        error, polygons = plain.shape(airspace.fields.get("geometry"))
        if error is None:
            for i in np.flatnonzero(
                planar.covers_points([a.at[::-1] for a in airports], polygons)
            ):
                if (km := plain.distance(airports[i], airspace)) >= 30:
                    expected.append((airports[i].name, airspace.name, km))
    assert_rows_equal(audits.airspaces_missed_by_gold(spark, tables.folder), expected)


def test_swapped_coordinates(spark, tables):
    expected = []
    for country, obstacles in group_by_key(
        tables.documents("obstacles"), lambda o: o.country
    ).items():
        matches = neighbours(obstacles, obstacles, 25)
        ids_with_neighbours = {
            o.doc_id for o, nearby in matches if any(n.at != o.at for _, n in nearby)
        }
        swapped = [SimpleNamespace(doc_id=o.doc_id, at=o.at[::-1]) for o in obstacles]
        expected += [
            (o.doc_id, country, *o.at, len(nearby))
            for o, nearby in neighbours(swapped, obstacles, 25)
            if country is not None
            and len(nearby) >= 3
            and o.doc_id not in ids_with_neighbours
        ]
    assert_rows_equal(audits.swapped_coordinates(spark, tables.folder), expected)


def test_detects_swapped_coordinates_per_country_despite_duplicates(spark, tmp_path):
    locations = [("XA", "10", "120")] * 3 + [("XA", "120", "10"), ("XB", "120", "10")]
    locations += (
        [("XC", "10", "60")] * 3 + [("XC", "10.01", "60")] + [("XC", "60", "10")] * 2
    )
    columns = ("doc_id", "country", "latitude", "longitude")
    rows = [
        dict(zip(columns, (doc_id, *location)))
        for doc_id, location in enumerate(locations)
    ]
    actual_df = audits.swapped_coordinates(
        spark, write_tables(tmp_path, obstacle_docs=rows)
    )
    assert_rows_equal(
        actual_df,
        [
            (3, "XA", 10.0, 120.0, 3),
            *((doc_id, "XC", 10.0, 60.0, 4) for doc_id in (9, 10)),
        ],
    )
