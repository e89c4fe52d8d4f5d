from aerostrata.plans import quality
from tests.support import plain
from tests.support.compare import assert_rows_equal
from tests.support.plain import FEEDS, POSITION_FIELDS


def test_quarantine(spark, tables):
    expected = []
    for feed in FEEDS:
        for m in tables.messages(feed):
            if m.objects is None:
                reason = "corrupt" if (m.text or "").strip(" \t\r\n") else "empty"
                expected.append(
                    (feed, m.msg_partition, m.msg_offset, 0, reason, m.text)
                )
        expected += [
            (
                feed,
                *r.place,
                "envelope" if r.message.is_envelope else "no_name",
                r.message.text,
            )
            for r in tables.records(feed)
            if r.name is None
        ]
    assert_rows_equal(quality.feed_quarantine(spark, tables.folder), expected)


def get_violated_rules(feed, doc) -> list[str]:
    rules = {"no_name": not (doc.name or "").strip(" ")}
    if feed == "airspaces":
        rules["no_position"] = not plain.is_valid_position(*doc.at)
        rules["no_limits"] = None in (doc.lower_m, doc.upper_m)
        rules["inverted_limits"] = not rules["no_limits"] and doc.lower_m > doc.upper_m
    else:
        rules["no_position"] = None in doc.at
        rules["out_of_range"] = None not in doc.at and not plain.is_valid_position(
            *doc.at
        )
        rules["zero_position"] = doc.at == (0, 0)
        rules["no_elevation"] = doc.elevation_m is None
        rules["bad_height"] = feed == "obstacles" and (doc.height_m or 0) <= 0
    return [rule for rule, is_violated in rules.items() if is_violated]


def test_each_document_passes_or_is_quarantined(spark, tables, store):
    assert_rows_equal(
        quality.document_validation(spark, tables.folder, store.root),
        [
            (feed, doc.doc_id, rule)
            for feed in FEEDS
            for doc in tables.documents(feed)
            for rule in get_violated_rules(feed, doc)
        ],
    )
    for feed in FEEDS:
        assert_rows_equal(
            store.read(f"{feed}_validated", ["passed"]).select("doc_id"),
            [
                (doc.doc_id,)
                for doc in tables.documents(feed)
                if not get_violated_rules(feed, doc)
            ],
        )


def test_number_field_profile(spark, tables):
    expected = []
    for feed in FEEDS:
        for field in POSITION_FIELDS.get(
            feed, ("lowerLimit_value", "upperLimit_value")
        ):
            values = [r.fields.get(field) for r in tables.records(feed)]
            numbers = [n for n in map(plain.number, values) if n is not None]
            counts = (values.count(None), len(numbers))
            min_max = (min(numbers, default=None), max(numbers, default=None))
            expected.append((feed, field, *counts, len(values) - sum(counts), *min_max))
    assert_rows_equal(quality.number_field_profile(spark, tables.folder), expected)


def test_name_collisions(spark, tables):
    expected = []
    for feed in POSITION_FIELDS:
        for name, records in tables.by_name(feed).items():
            if plain.is_valid_position(*records[-1].at):
                positions = {r.at for r in records if plain.is_valid_position(*r.at)}
                distances_km = [
                    float(plain.haversine_distances(*position, *records[-1].at))
                    for position in positions
                ]
                if max(distances_km) >= 10:
                    expected.append(
                        (
                            feed,
                            name,
                            len(distances_km),
                            sum(km >= 10 for km in distances_km),
                            max(distances_km),
                        )
                    )
    assert_rows_equal(quality.name_collisions(spark, tables.folder), expected)
