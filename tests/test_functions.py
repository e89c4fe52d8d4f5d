"""Edge-case tests for column expressions. Inputs are synthetic, some deliberately malformed."""

import json
import math

from pyspark.sql.functions import col

from aerostrata.functions.fields import measure, number
from aerostrata.functions.json_text import parse_records, decode_utf8
from aerostrata.functions.sphere import haversine_km
from aerostrata.session import create_literal_df
from tests.support import plain
from tests.support.compare import assert_rows_equal, collect_rows


def apply_to_texts(spark, texts, column_fn):
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    return df.select("text", column_fn(col("text")).alias("result"))


def generate_corrupted_variants(text: str) -> set[str]:
    """Return variants of the text truncated at either end or with one character dropped or replaced."""
    splits = [(text[:index], text[index + 1 :]) for index in range(len(text))]
    mutated = {
        head + char + tail for head, tail in splits for char in ["", *'"\\,:[]{} 0-x\t']
    }
    return mutated | {part for split in splits for part in split}


def test_number_parsing(spark):
    valid = {"48.5": 48.5, " -1e2 ": -100.0, "+.5": 0.5, "7.": 7.0, "007": 7.0}
    invalid = [
        None,
        "",
        " ",
        "48,5",
        "1.2.3",
        "NaN",
        "Infinity",
        "1e999",
        "1f",
        "0x10",
        "1\n",
        "٣",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert_rows_equal(apply_to_texts(spark, expected, number), expected.items())


def test_corrupted_measure_parsing_matches_strict_parser(spark):
    texts = generate_corrupted_variants('{"value":-120.5,"unit":1,"referenceDatum":0}')
    assert_rows_equal(
        apply_to_texts(spark, texts, measure).select("text", "result.*"),
        [(text, *plain.measure(text)) for text in texts],
    )


def test_corrupted_message_parsing_matches_strict_parser(spark):
    def parse_expected_names(text: str):
        value = plain.loads(text)
        objects = [value] if isinstance(value, dict) else value
        if isinstance(objects, list) and all(isinstance(obj, dict) for obj in objects):
            return [plain.text(obj.get("name")) for obj in objects]

    record = {
        "name": 'A "b"',
        "lat": 1.5,
        "radio": {"on": True},
        "runways": [{"no": 1}, None],
    }
    texts = generate_corrupted_variants(
        json.dumps(record)
    ) | generate_corrupted_variants(json.dumps([record, {"name": 4}]))
    actual_df = apply_to_texts(
        spark, texts, lambda text: parse_records(text, ["name"])["name"]
    )
    assert dict(collect_rows(actual_df)) == {
        text: parse_expected_names(text) for text in texts
    }


def test_invalid_bytes_become_replacement_characters(spark):
    values = [b"a\xffb", b"cut \xe2\x82", b"\xc0\xaf", "é😀".encode()]
    df = create_literal_df(spark, [(value,) for value in values], "value binary")
    assert_rows_equal(
        df.select(decode_utf8(col("value"))),
        [(v.decode(errors="replace"),) for v in values],
    )


def test_haversine_handles_antipodes_and_missing_coordinates(spark):
    point_pairs = [
        (31.3, 0.0, -31.3, 180.0),
        (1.0, 2.0, 1.0, 2.0),
        (1.0, None, 1.0, 2.0),
    ]
    schema = "a double, b double, c double, d double"
    df = create_literal_df(spark, [*point_pairs, (math.nan, 0.0, 0.0, 0.0)], schema)
    antipodal_km, same_point_km, null_input_km, nan_input_km = (
        km for (km,) in collect_rows(df.select(haversine_km(*"abcd")))
    )
    assert math.isclose(antipodal_km, math.pi * 6371, rel_tol=1e-7)
    assert same_point_km == 0 and null_input_km is None and math.isnan(nan_input_km)
