from datetime import timedelta
from itertools import groupby

from aerostrata.plans import history
from tests.support.compare import assert_rows_equal
from tests.support.plain import FEEDS, group_by_key


def test_limit_history(spark, tables):
    expected = []
    for name, records in tables.by_name("airspaces").items():
        versions = [
            (state, list(group))
            for state, group in groupby(
                records, lambda r: (r.type, r.lower_m, r.upper_m)
            )
        ]
        end_times = [group[0].time for _, group in versions[1:]] + [None]
        expected += [
            (name, version, *state, group[0].time, valid_to, len(group))
            for version, ((state, group), valid_to) in enumerate(
                zip(versions, end_times), start=1
            )
        ]
    assert_rows_equal(history.airspace_limit_history(spark, tables.folder), expected)


def test_daily_churn(spark, tables):
    events = []
    for name, records in tables.by_name("obstacles").items():
        states = [(r.type, r.at, r.elevation_m, r.height_m) for r in records]
        change_types = ["new"] + [
            "resent" if a == b else "changed" for a, b in zip(states, states[1:])
        ]
        events += [
            (r.time.date(), change_type, name)
            for r, change_type in zip(records, change_types)
        ]
    expected = []
    for day, day_events in group_by_key(events, lambda event: event[0]).items():
        change_types = group_by_key(day_events, lambda event: event[1])
        counts = (
            len(change_types[change_type])
            for change_type in ("new", "changed", "resent")
        )
        expected.append((day, *counts, len(set(change_types["changed"]))))
    assert_rows_equal(history.obstacle_daily_churn(spark, tables.folder), expected)


def test_snapshots_are_rebuilt_independently(spark, tables, store):
    timestamps = history.SNAPSHOT_INSTANTS
    dataset = "airport_airspaces_as_of"
    expected = [
        (ts, *pair)
        for ts in timestamps
        for pair in tables.pairs("airport_airspaces", ts)
    ]
    assert_rows_equal(
        history.airport_airspaces_as_of(spark, tables.folder, store.root), expected
    )

    original_folders = set(store.latest().folders(dataset))
    history.airport_airspaces_as_of(spark, tables.folder, store.root, timestamps[1:2])
    assert len(original_folders - set(store.latest().folders(dataset))) <= 1
    assert_rows_equal(store.read(dataset), expected)


def test_stale_features(spark, tables):
    expected = []
    for feed in FEEDS:
        latest_time = max((m.msg_time for m in tables.messages(feed)), default=None)
        expected += [
            (feed, name, records[0].time, records[-1].time, len(records))
            for name, records in tables.by_name(feed).items()
            if latest_time - records[-1].time > timedelta(hours=168)
        ]
    assert_rows_equal(history.stale_features(spark, tables.folder), expected)
