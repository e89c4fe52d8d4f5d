import os
from datetime import UTC, datetime, timedelta

import pytest

from aerostrata.feeds import AIRPORTS, OBSTACLES
from aerostrata.layers.processed import build_processed
from aerostrata.plans import raw_loads
from aerostrata.sources.store import Draft
from aerostrata.sources.tables import read_messages
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.made_up import message, write_tables
from tests.support.plain import FEEDS, group_by_key


def test_incremental_runs_append_each_payload_once(spark, tables):
    messages = tables.messages("obstacles")
    first_run_payloads = set()
    for partition_messages in group_by_key(
        messages, lambda m: m.msg_partition
    ).values():
        for m in sorted(partition_messages, key=lambda m: m.msg_offset):
            if m.msg_time >= datetime(2025, 3, 10, tzinfo=UTC):
                break
            first_run_payloads.add(m.text)
    assert_rows_equal(
        raw_loads.raw_incremental_append(spark, tables.folder),
        {(m.text, 1 if m.text in first_run_payloads else 2) for m in messages},
    )


def test_retry_after_failed_publish_does_not_append_duplicates(
    spark, store, tmp_path, monkeypatch
):
    rows = [
        message(0, "a"),
        message(1, "b"),
        message(2, "a"),
        message(0, "c", partition=1),
    ]
    messages_df = read_messages(
        spark, write_tables(tmp_path, obstacle_messages=rows), OBSTACLES
    )
    raw_loads.append_new_messages(
        messages_df.filter("msg_offset + msg_partition = 0"), OBSTACLES, store
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Draft, "publish", lambda draft: 1 / 0)
        raw_loads.append_new_messages(messages_df, OBSTACLES, store)
    raw_loads.append_new_messages(messages_df, OBSTACLES, store)
    assert_rows_equal(
        store.read("obstacles_raw").select("json", "run_no"),
        [("a", 1), ("b", 2), ("c", 2)],
    )


def test_compaction_retains_rows_needed_to_rebuild_processed(spark, tables, store):
    expected = []
    for feed in FEEDS:
        messages = tables.messages(feed)
        latest_time = max((m.msg_time for m in messages), default=None)
        retention_reasons = {
            m.text: "recent"
            for m in messages
            if latest_time - m.msg_time <= timedelta(hours=72)
        }
        retention_reasons |= {
            record.message.text: "current" for record in tables.current(feed)
        }
        expected += [(feed, *entry) for entry in retention_reasons.items()]
    assert_rows_equal(
        raw_loads.raw_compaction(spark, tables.folder, store.root), expected
    )

    raw_loads.compact_raw(store)
    recompacted_df = store.read("airports_raw")
    assert_rows_equal(
        recompacted_df.select("json", "reason"),
        [row[1:] for row in expected if row[0] == "airports"],
    )
    assert_rows_equal(
        build_processed(recompacted_df, AIRPORTS).select(
            "name", "msg_partition", "msg_offset", "record_no"
        ),
        [(airport.name, *airport.place) for airport in tables.current("airports")],
    )


def test_landing_records_are_deduplicated_by_file_mtime_and_line_order(store, tmp_path):
    def make_json_line(name, lat):
        return f'{{"name":"{name}","lat":{lat}}}'

    files = {
        "old.jsonl": [
            make_json_line("A", 9),
            make_json_line("B", 9),
            make_json_line("B", 1),
            "",
            "  ",
            " broken",
        ],
        "new.jsonl": [make_json_line("A", 2), " broken"],
    }
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for file_no, (name, lines) in enumerate(files.items(), start=1):
        (landing_dir / name).write_text("\n".join(lines))
        os.utime(landing_dir / name, (file_no * 1000, file_no * 1000))

    raw_df = raw_loads.ingest_landing_folders({AIRPORTS: str(landing_dir)}, store)
    metadata_by_payload = {
        payload: metadata
        for payload, *metadata in collect_rows(
            raw_df.select("json", "copies", "file_path")
        )
    }
    assert len(metadata_by_payload) == 5
    assert metadata_by_payload[" broken"][0] == 2 and metadata_by_payload[" broken"][
        1
    ].endswith("new.jsonl")
    processed_df = build_processed(store.read("airports_raw"), AIRPORTS)
    assert_rows_equal(processed_df.select("name", "latitude"), [("A", 2.0), ("B", 1.0)])
