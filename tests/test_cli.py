import json
import shutil

import pytest

from aerostrata.cli import main
from tests.support.compare import assert_rows_equal
from tests.support.plain import FEEDS


def test_landing_files_are_processed_shown_and_exported(store, tmp_path, capsys):
    records = {
        "airports": {"name": "Alpha", "country": "XA", "lat": "48.5", "lon": 2.1},
        "airspaces": {
            "name": "Zone",
            "geometry": {"type": "Point", "coordinates": [2.1, 48.9]},
        },
        "obstacles": {
            "name": "Mast",
            "type": "MAST",
            "latitude": 48.5,
            "longitude": 2.1,
        },
    }
    for feed, record in records.items():
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "one.jsonl").write_text(json.dumps(record))

    main(
        [
            "run",
            "--landing",
            str(tmp_path),
            "--store",
            store.root,
            "--airspace-km",
            "50",
        ]
    )
    assert_rows_equal(
        store.read("airport_obstacles"), [("Alpha", "XA", "Mast", "MAST", 0.0)]
    )
    main(["show", "airport_airspaces", "--store", store.root])
    assert "Zone" in capsys.readouterr().out
    main(["export", "--store", store.root])
    main(["show", "--store", store.root])
    assert "|airport_obstacles_json|1|" in capsys.readouterr().out.replace(" ", "")


def test_flat_mode_skips_gold_layer(odd, store):
    main(["run", "--flat", "--data", odd.folder, "--store", store.root])
    expected_datasets = {
        f"{feed}_{layer}" for feed in FEEDS for layer in ("raw", "processed")
    }
    assert set(store.latest().datasets) == expected_datasets


def test_stream_resumes_from_checkpoint(odd, store, tmp_path):
    for feed in FEEDS:
        (tmp_path / feed).mkdir()
    for feed in ("airports", "obstacles"):
        shutil.copy(f"{odd.folder}/{feed[:-1]}_messages.parquet", tmp_path / feed)
        main(["stream", "raw", "--folder", str(tmp_path), "--store", store.root])
    payloads = {(message.text,) for message in odd.messages("airports")}
    assert_rows_equal(store.read("airports_raw").select("json"), payloads)


def test_job_accepts_parameters_and_writes_result(spark, odd, tmp_path):
    result_path = str(tmp_path / "result")
    main(
        [
            "job",
            "map_tile_counts",
            "--data",
            odd.folder,
            "--set",
            "max_zoom=0",
            "--result",
            result_path,
        ]
    )
    assert_rows_equal(
        spark.read.parquet(result_path).select("feed", "points"),
        [(feed, len(odd.located(feed))) for feed in ("airports", "obstacles")],
    )


def test_run_requires_exactly_one_source():
    with pytest.raises(SystemExit):
        main(["run", "--store", "unused", "--data", "a", "--landing", "b"])
