from collections import Counter
from datetime import date, timedelta
from itertools import accumulate

from pytest import approx

from aerostrata.plans import monitoring
from tests.support import plain
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.plain import FEEDS, group_by_key


def extract_names(rows) -> list[str]:
    names = (fields.get("name") for row in rows for fields in row.objects or ())
    return [plain.text(name) for name in names if name is not None]


def expected_row_and_distinct_counts(rows) -> tuple:
    distinct = ({row.text for row in rows} - {None}, set(extract_names(rows)))
    return (len(rows), *(approx(len(values), rel=0.05, abs=2) for values in distinct))


def test_offset_audit(spark, tables):
    expected = []
    for feed in FEEDS:
        for partition, rows in group_by_key(
            tables.rows(feed), lambda row: row.msg_partition
        ).items():
            offsets, times = zip(
                *sorted({(row.msg_offset, row.msg_time) for row in rows})
            )
            gaps = [b - a - 1 for a, b in zip(offsets, offsets[1:]) if b - a > 1]
            delays = [
                max_ts - ts
                for max_ts, ts in zip(accumulate(times, max), times)
                if max_ts > ts
            ]
            max_delay_ms = max(delays, default=timedelta()) // timedelta(milliseconds=1)
            offset_stats = (
                len(offsets),
                len(rows) - len(offsets),
                offsets[0],
                offsets[-1],
            )
            expected.append(
                (
                    feed,
                    partition,
                    *offset_stats,
                    sum(gaps),
                    len(gaps),
                    len(delays),
                    max_delay_ms,
                )
            )
    assert_rows_equal(monitoring.topic_offset_audit(spark, tables.folder), expected)


def test_distinct_estimates_are_within_tolerance_across_date_ranges(
    spark, tables, store
):
    expected = {
        (feed, None): expected_row_and_distinct_counts(tables.rows(feed))
        for feed in FEEDS
        if tables.rows(feed)
    }
    for feed in FEEDS:
        rows_by_day = group_by_key(tables.rows(feed), lambda row: row.msg_time.date())
        expected |= {
            (feed, day): expected_row_and_distinct_counts(rows)
            for day, rows in rows_by_day.items()
        }
    actual = collect_rows(
        monitoring.feed_distinct_estimates(spark, tables.folder, store.root)
    )
    assert len(actual) == len(expected)
    assert {row[:2]: row[2:] for row in actual} == expected

    start_date = date(2025, 3, 5)
    end_date = date(2025, 3, 9)
    estimates_df = monitoring.estimate_counts_for_days(
        store.read("feed_daily_sketches"), start_date, end_date
    )
    for feed, *counts in collect_rows(estimates_df):
        rows = [
            row
            for row in tables.rows(feed)
            if start_date <= row.msg_time.date() <= end_date
        ]
        assert tuple(counts) == expected_row_and_distinct_counts(rows)


def test_frequent_names(spark, tables):
    actual = group_by_key(
        collect_rows(monitoring.frequent_names(spark, tables.folder)),
        lambda row: row[0],
    )
    for feed in FEEDS:
        counts = Counter(extract_names(tables.rows(feed)))
        frequent = {
            name for name, count in counts.items() if count >= 0.005 * counts.total()
        }
        assert frequent <= {name for _, name, _, _ in actual[feed]}
        for _, name, record_count, total in actual[feed]:
            assert total == counts.total() and counts[name] >= 0.004 * total
            assert abs(record_count - counts[name]) <= 0.001 * total
