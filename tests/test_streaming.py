from datetime import timedelta
from itertools import accumulate, pairwise

import pytest
from aerostrata.sources.tables import read_message_stream
from aerostrata.streaming import alerts, monitoring
from tests.support import plain
from tests.support.compare import assert_rows_equal
from tests.support.made_up import START, message, write_tables
from tests.support.plain import FEEDS, group_by_key

DAY = timedelta(hours=24)


def test_each_alert_is_emitted_once(spark, tables):
    tall_obstacles = {
        (r.name, *r.at): r
        for r in tables.records("obstacles")
        if r.name is not None and (r.height_m or 0) >= 100
    }
    neighbours = plain.neighbours(
        tall_obstacles.values(), tables.located("airports"), 5
    )
    assert_rows_equal(
        alerts.stream_obstacle_alerts(spark, tables.folder),
        [
            (r.name, *r.at, airport.doc_id, km)
            for r, matches in neighbours
            for km, airport in matches
        ],
    )


def test_moves_are_corrected_for_late_records(spark, tables, any_size):
    moves = [
        (*curr.place, name, curr.time, prev.time, plain.distance(prev, curr))
        for name, records in tables.by_name("airports").items()
        for prev, curr in pairwise(r for r in records if plain.is_valid_position(*r.at))
    ]
    assert_rows_equal(
        alerts.stream_airport_moves(spark, tables.folder),
        [move for move in moves if move[-1] >= 1],
    )


def test_throughput(spark, tables):
    def get_window_start(m):
        return m.msg_time.replace(
            minute=m.msg_time.minute // 6 * 6, second=0, microsecond=0
        )

    assert_rows_equal(
        monitoring.stream_feed_throughput(spark, tables.folder),
        [
            (
                feed,
                window_start,
                len(window_messages),
                sum(len(m.msg_value or b"") for m in window_messages),
                sum(m.objects is None for m in window_messages),
                sum(len(m.objects or ()) for m in window_messages),
            )
            for feed in FEEDS
            for window_start, window_messages in group_by_key(
                tables.messages(feed), get_window_start
            ).items()
        ],
    )


def test_late_messages_merge_sessions(spark, tables):
    expected = []
    for feed in FEEDS:
        for partition, partition_messages in group_by_key(
            tables.messages(feed), lambda m: m.msg_partition
        ).items():
            sessions = []
            for event_time in sorted(m.msg_time for m in partition_messages):
                if not sessions or event_time - sessions[-1][-1] > timedelta(
                    minutes=30
                ):
                    sessions.append([])
                sessions[-1].append(event_time)
            expected += [
                (feed, partition, times[0], times[-1], len(times)) for times in sessions
            ]
    assert_rows_equal(monitoring.stream_feed_sessions(spark, tables.folder), expected)


def test_redelivered_messages_are_deduplicated_after_restart(spark, store, tmp_path):
    first_batch = [message(offset, "{}") for offset in (0, 1, 1, 2**14, 2**40)]
    # The corrupt payload is synthetic test data.
    second_batch = [*first_batch, message(2, "not json", hours=0.01)]
    topic_dir = tmp_path / "topic"
    topic_dir.mkdir()
    stream_df = read_message_stream(spark, str(topic_dir)).selectExpr(
        "'airports' AS feed", "*"
    )
    for batch_no, rows in enumerate((first_batch, second_batch)):
        write_tables(tmp_path, airport_messages=rows)
        (tmp_path / "airport_messages.parquet").rename(
            topic_dir / f"{batch_no}.parquet"
        )
        writer = monitoring.throughput_stream(stream_df, store).trigger(
            availableNow=True
        )
        writer.start().awaitTermination()
    assert_rows_equal(
        store.read(monitoring.THROUGHPUT), [("airports", START, 5, 16, 1, 4)]
    )
