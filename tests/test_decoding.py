import json

import pytest

from aerostrata.layers import inference
from aerostrata.plans import decoding, quality
from aerostrata.session import create_literal_df
from tests.support import plain
from tests.support.compare import assert_rows_equal
from tests.support.made_up import message, write_tables
from tests.support.plain import FEEDS, group_by_key


def test_message_records(spark, tables):
    assert_rows_equal(
        decoding.message_records(spark, tables.folder),
        [
            (feed, *r.place, r.time, r.name, r.type, r.country)
            for feed in FEEDS
            for r in tables.records(feed)
        ],
    )


def infer_expected_type(values) -> str:
    types = {
        float if type(v) is int and not -(2**63) <= v < 2**63 else type(v)
        for v in values
    }
    if types == {int, float}:
        return "double"
    type_names = {
        int: "long",
        float: "double",
        bool: "boolean",
        dict: "struct",
        list: "array",
    }
    return type_names.get(types.pop(), "string") if len(types) == 1 else "string"


def test_schema_inference(spark, tables, store):
    expected = []
    for feed in FEEDS:
        entries = [
            (*item, r.time) for r in tables.records(feed) for item in r.fields.items()
        ]
        for field, group in group_by_key(entries, lambda entry: entry[0]).items():
            values = [value for _, value, _ in group if value is not None]
            expected.append(
                (feed, field, infer_expected_type(values), len(values), group[0][2])
            )
    assert_rows_equal(
        decoding.feed_schema_inference(spark, tables.folder, store.root), expected
    )

    stored = store.read("airports_records").toArrow()
    non_null_counts = sorted(
        len(column) - column.null_count for column in stored.columns[4:]
    )
    assert stored.num_rows == len(tables.records("airports"))
    assert non_null_counts == sorted(row[3] for row in expected if row[0] == "airports")


def create_records_df(spark, *texts: str):
    return create_literal_df(spark, [(text,) for text in texts], "record string")


def test_every_field_is_expanded_to_a_column(spark):
    records_df = create_records_df(
        spark, json.dumps({"a": 1, "A": [2]} | {f"f{n}": n for n in range(518)})
    )
    [row] = inference.expand_record_columns(
        records_df, inference.infer_fields(records_df)
    ).collect()
    assert len(row) == 520 and (row.A, row.a_, row.f517) == (["2"], 1, 517)


def test_exceeding_column_limit_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(inference, "WIDEST_TABLE", 2)
    records_df = create_records_df(spark, '{"a":1,"b":2,"c":3,"d":4}')
    with pytest.raises(ValueError, match="4 different fields"):
        inference.expand_record_columns(records_df, inference.infer_fields(records_df))


def test_fields_are_inferred_independently_and_duplicate_keys_count_once(spark):
    records_df = create_records_df(
        spark,
        '{"n":{"a":1,"a":2},"code":"4"}',
        '{"k":"x","k":2}',
        '{"huge":1e400,"none":null}',
    )
    assert_rows_equal(
        inference.infer_fields(records_df),
        [
            ("n", "struct", 1),
            ("code", "string", 1),
            ("k", "long", 1),
            ("huge", "double", 1),
            ("none", "string", 0),
        ],
    )


def test_message_injecting_parser_end_marker_is_quarantined(spark, tmp_path):
    # This payload is crafted to mimic the end of the parser's JSON wrapper.
    forged_message = message(0, '{"name":"x"}]],"end of text":[]}} junk')
    folder = write_tables(tmp_path, airport_messages=[forged_message])
    assert decoding.message_records(spark, folder).isEmpty()
    assert_rows_equal(
        quality.feed_quarantine(spark, folder).select("reason"), [("corrupt",)]
    )


def test_runways(spark, tables):
    def dict_or_empty(value):
        return value if isinstance(value, dict) else {}

    expected = []
    for airport in tables.current("airports"):
        runways = airport.fields.get("runways")
        private = airport.fields.get("private")
        frequency = plain.number(
            dict_or_empty(airport.fields.get("radio")).get("frequency")
        )
        airport_values = (frequency, private if isinstance(private, bool) else None)
        indexed_runways = (
            list(enumerate(map(dict_or_empty, runways)))
            if isinstance(runways, list)
            else []
        )
        for index, runway in indexed_runways or [(None, {})]:
            texts = (
                plain.text(runway.get(field)) for field in ("designator", "surface")
            )
            expected.append(
                (
                    airport.name,
                    index,
                    *texts,
                    plain.number(runway.get("length")),
                    *airport_values,
                )
            )
    assert_rows_equal(decoding.airport_runways(spark, tables.folder), expected)


def test_measures(spark, tables):
    assert_rows_equal(
        decoding.obstacle_measures(spark, tables.folder),
        [
            (o.doc_id, *o.height, o.elevation_m, o.height_m, o.top_m)
            for o in tables.documents("obstacles")
        ],
    )


def test_first_vertex(spark, tables):
    assert_rows_equal(
        decoding.airspace_first_vertex(spark, tables.folder),
        [
            (
                a.doc_id,
                plain.text((plain.as_object(a.fields["geometry"]) or {}).get("type")),
            )
            + a.at[::-1]
            for a in tables.documents("airspaces")
        ],
    )
