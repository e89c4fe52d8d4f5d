from pathlib import Path

import pytest

from aerostrata import feeds
from aerostrata.plans import document_store, serving
from aerostrata.sources.connectors import DocumentFolder
from tests.support import plain
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.made_up import message, write_tables
from tests.support.plain import FEEDS, group_by_key


def expected_serving_rows(tables):
    for feed in FEEDS:
        for r in tables.current(feed):
            latitude = None if feed == "airspaces" else r.at[0]
            yield f"{feed}_processed", r.name, None, latitude, r.limits[1], None
    for dataset, airport, _, other, _, km in tables.all_pairs():
        yield dataset, airport, other, None, None, km


def test_json_export_contains_every_row(spark, tables):
    exported_rows = collect_rows(serving.dataset_json_export(spark, tables.folder))
    assert_rows_equal(
        [row[:-1] for row in exported_rows], expected_serving_rows(tables)
    )
    assert all(row[1] in plain.loads(row[-1]).values() for row in exported_rows)


def test_only_public_datasets_are_served(spark, store):
    store.replace("airports_raw", spark.range(1))
    with pytest.raises(ValueError, match="not served"):
        serving.read_served(store.latest(), "airports_raw")
    with pytest.raises(ValueError, match="not served"):
        serving.export_served(store, ["airports_raw"])


def test_preview_is_in_code_point_order(spark, tables):
    assert_rows_equal(
        serving.dataset_preview(spark, tables.folder),
        [
            (dataset, row_no, *names)
            for dataset, rows in group_by_key(
                expected_serving_rows(tables), lambda row: row[0]
            ).items()
            for row_no, names in enumerate(
                sorted(row[1:3] for row in rows)[:5], start=1
            )
        ],
    )


def test_map_points_include_all_current_airports(spark, tables):
    assert_rows_equal(
        serving.airport_map_points(spark, tables.folder),
        [(*a.at, a.name, a.country) for a in tables.current("airports")],
    )


@pytest.mark.parametrize("size", [7, 1000])
def test_paged_export_is_sorted_by_name(spark, tables, size):
    obstacles = sorted(tables.current("obstacles"), key=lambda o: o.name)
    page_count = -(-len(obstacles) // size)
    assert_rows_equal(
        serving.obstacle_paged_export(spark, tables.folder, page_size=size),
        [
            (o.name, o.type, i // size + 1, i % size, page_count)
            for i, o in enumerate(obstacles)
        ],
    )


def test_document_export_drops_only_doc_id(spark, tables, store):
    assert_rows_equal(
        serving.stored_documents_export(spark, tables.folder, store.root),
        [list(doc.fields.values())[1:] for doc in tables.documents("airports")],
    )
    lines = collect_rows(spark.read.text(store.latest().folders("airport_docs_json")))
    assert not any("doc_id" in plain.loads(line) for (line,) in lines)


def test_undeclared_fields_are_served_with_their_types_and_values(spark, tables):
    json_types = {str: "string", bool: "boolean", list: "array", dict: "object"}
    expected = {
        (feed.name, r.name, field): (
            json_types.get(type(v), "number"),
            v if type(v) is str else None,
            v,
        )
        for feed in feeds.FEEDS
        for r in tables.current(feed.name)
        for field, v in r.fields.items()
        if field not in feed.declared and v is not None
    }
    actual = collect_rows(serving.served_undeclared_fields(spark, tables.folder))
    assert {row[:3]: (*row[3:5], plain.loads(row[5])) for row in actual} == expected
    assert len(actual) == len(expected)


def test_undeclared_fields_are_exported_as_top_level_json_fields(
    spark, tmp_path, store
):
    extra_fields = (
        r'"runways":[{"designator":"09|\"L","length":1.10}],"record":"|1","[é]":1e400'
    )
    payloads = [
        f'{{"name":"A","lat":"1","[é]":0,{extra_fields},"Name":"4|"}}',
        '{"name":"B"}',
    ]
    input_dir = write_tables(
        tmp_path, airport_messages=[message(*entry) for entry in enumerate(payloads)]
    )
    serving.served_undeclared_fields(spark, input_dir, store.root)
    assert_rows_equal(
        store.read("airports_processed_json"),
        [
            (f'{{"name":"A","latitude":1.0,{extra_fields},"Name":"4|"}}',),
            ('{"name":"B"}',),
        ],
    )

    exported_df = serving.export_served(store, ["airports_processed"]).read(
        "airports_processed_json"
    )
    document = plain.loads(min(collect_rows(exported_df))[0])
    assert (
        document["runways"][0]["designator"] == '09|"L'
        and document["record"] == payloads[0]
    )


def test_document_store_contains_all_layers_from_latest_load(spark, tables, store):
    raw_rows = {
        (f"{feed}_raw", m.text, None, None, None)
        for feed in FEEDS
        for m in tables.rows(feed)
    }
    served_rows = [
        (row[0], None, *row[1:3], row[-1]) for row in expected_serving_rows(tables)
    ]
    exported_df = document_store.document_store_run(spark, tables.folder, store.root)
    assert_rows_equal(exported_df, [*raw_rows, *served_rows])

    stored_df = DocumentFolder(f"{store.root}/_collections").documents(
        spark, "obstacles_raw"
    )
    lines = collect_rows(
        spark.read.text(store.latest().folders("obstacles_raw_documents"))
    )
    assert stored_df.select("_id").distinct().count() == len(lines)
    assert not any("_id" in plain.loads(line) for (line,) in lines)


def get_part_files_size(*directories: str) -> int:
    return sum(
        file.stat().st_size
        for directory in directories
        for file in Path(directory).rglob("part-*")
    )


def test_document_ids_are_unique_across_loads_and_stored_compactly(spark, tmp_path):
    database = DocumentFolder(str(tmp_path))
    ids = set()
    for _ in range(2):
        database.replace(
            "masts", spark.range(0, 20_000, 1, 4).selectExpr("'MAST' AS type")
        )
        ids.update(collect_rows(database.documents(spark, "masts").select("_id")))
    assert len(ids) == 40_000 and get_part_files_size(database.root) < 5 * len(ids)


def test_exported_collections_are_compressed_by_default(spark, store, tmp_path):
    database = DocumentFolder(str(tmp_path / "collections"))
    database.replace(
        "masts", spark.range(0, 5000, 1, 2).selectExpr("id", "'MAST' AS type")
    )
    lines = [f'{{"id":{i},"type":"MAST"}}' for i in range(5000)]
    uncompressed_bytes = sum(len(line) + 1 for line in lines)

    def export_and_get_size(**options) -> int:
        release = document_store.export_collections(
            database, ["masts"], store, **options
        )
        assert_rows_equal(
            spark.read.text(release.folders("masts_documents")), zip(lines)
        )
        return get_part_files_size(*release.folders("masts_documents"))

    assert export_and_get_size() < uncompressed_bytes / 4
    assert export_and_get_size(compression="none") == uncompressed_bytes
