import unicodedata
from pathlib import Path
from statistics import fmean

from aerostrata.plans import gold_reports
from aerostrata.scratch import get_scratch_root
from aerostrata.session import create_literal_df
from tests.support import plain
from tests.support.compare import assert_rows_equal
from tests.support.plain import GOLD, group_by_key


def test_proximity_profile(spark, tables):
    by_airport = [
        group_by_key(tables.pairs(dataset), lambda pair: pair[0]) for dataset in GOLD
    ]
    expected = []
    for airport in tables.current("airports"):
        row = [airport.name, airport.country]
        for pairs in by_airport:
            neighbours = [
                (km, feature_name) for _, _, feature_name, _, km in pairs[airport.name]
            ]
            row += [len(neighbours), *min(neighbours, default=(None, None))[::-1]]
        expected.append(row)
    assert_rows_equal(
        gold_reports.airport_proximity_profile(spark, tables.folder), expected
    )


def test_airports_without_airspace(spark, tables):
    matched_names = {pair[0] for pair in tables.pairs("airport_airspaces")}
    assert_rows_equal(
        gold_reports.airports_without_airspace(spark, tables.folder),
        [
            (
                a.name,
                a.country,
                "none_in_range" if plain.is_valid_position(*a.at) else "no_position",
            )
            for a in tables.current("airports")
            if a.name not in matched_names
        ],
    )


def test_rollup(spark, tables):
    entries = [
        ((dataset, *key), airport, km)
        for dataset, airport, country, _, feature_type, km in tables.all_pairs()
        for key in [
            ("country_type", country, feature_type),
            ("country", country, None),
            ("type", None, feature_type),
            ("all", None, None),
        ]
    ]
    expected = []
    for key, group in group_by_key(entries, lambda entry: entry[0]).items():
        _, airports, distances = zip(*group)
        expected.append(
            (*key, len(group), len(set(airports)), min(distances), fmean(distances))
        )
    assert_rows_equal(gold_reports.proximity_rollup(spark, tables.folder), expected)


def test_airport_airspace_groups_match_connected_components(spark, tables):
    edges = [
        (("airport", p[0]), ("airspace", p[2]))
        for p in tables.pairs("airport_airspaces")
    ]
    nodes = [("airport", a.name) for a in tables.current("airports")] + [
        dst for _, dst in edges
    ]
    expected = []
    for component in plain.components(nodes, edges):
        names = sorted(name for node_type, name in component if node_type == "airport")
        expected += [
            (name, names[0], len(names), len(component) - len(names)) for name in names
        ]
    assert_rows_equal(
        gold_reports.airport_airspace_groups(spark, tables.folder), expected
    )


def normalize_name(name: str) -> str:
    lowercased = unicodedata.normalize("NFD", name).lower()
    return "".join(
        c for c in lowercased if unicodedata.category(c).startswith(("L", "Nd"))
    )


def within_one_edit(a: str, b: str) -> bool:
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def test_name_variants(spark, tables):
    normalized = {a.name: normalize_name(a.name) for a in tables.current("airports")}
    airports = [a for a in tables.current("airports") if normalized[a.name]]
    assert_rows_equal(
        gold_reports.airport_name_variants(spark, tables.folder),
        [
            (a.name, b.name, int(normalized[a.name] != normalized[b.name]), km)
            for a, neighbours in plain.neighbours(airports, airports, 5)
            for km, b in neighbours
            if a.name < b.name
            and within_one_edit(normalized[a.name], normalized[b.name])
        ],
    )


def test_checkpoint_size_is_linear_in_name_length(spark):
    def list_checkpoint_files() -> set[Path]:
        return set(
            Path(get_scratch_root(spark).removeprefix("file:")).rglob("rdd-*/part-*")
        )

    name = "".join(map(str, range(10_000, 20_000)))
    existing_files = list_checkpoint_files()
    names = [name, name[:30_000] + name[30_001:], f"xx{name}"]
    schema = "name string, latitude double, longitude double"
    features_df = create_literal_df(spark, [(name, 1.0, 1.0) for name in names], schema)
    actual_df = gold_reports.find_name_variants(features_df, 5)
    assert_rows_equal(actual_df, [(*sorted(names[:2]), 1, 0.0)])
    assert sum(
        file.stat().st_size for file in list_checkpoint_files() - existing_files
    ) < 120 * sum(map(len, names))
