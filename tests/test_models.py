import json
import math
from collections import Counter
from statistics import fmean, median

import numpy as np
import pytest
from pytest import approx

from aerostrata.models import regions
from aerostrata.models.countries import airport_country_fill
from aerostrata.models.heights import obstacle_height_model
from aerostrata.models.obstacle_types import obstacle_type_model
from aerostrata.models.regions import airport_map_regions
from tests.support import plain
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.made_up import write_tables
from tests.support.plain import Tables, group_by_key


def validate_and_group_splits(result_df, labels: dict) -> dict:
    """Validate labels and split assignments, then return the rows grouped by split."""
    rows = collect_rows(result_df)
    assert_rows_equal(
        [row[:3] for row in rows],
        [
            (
                doc_id,
                label,
                "unlabelled" if label is None else "train" if doc_id % 5 else "test",
            )
            for doc_id, label in labels.items()
        ],
    )
    splits = group_by_key(rows, lambda row: row[2])
    assert all((row[3] is None) == (not splits["train"]) for row in rows)
    return splits | {"all": rows}


def test_height_model_beats_median_baseline(spark, tables, store):
    obstacles = tables.documents("obstacles")
    labels = {
        o.doc_id: o.height_m if (o.height_m or 0) > 0 else None for o in obstacles
    }
    splits = validate_and_group_splits(
        obstacle_height_model(spark, tables.folder, store.root), labels
    )
    assert all(row[3] is None or 0 < row[3] < math.inf for row in splits["all"])
    if len(splits["test"]) >= 200:
        baseline = median(row[1] for row in splits["train"])
        mae = fmean(abs(row[1] - row[3]) for row in splits["test"])
        assert mae <= 0.55 * fmean(abs(row[1] - baseline) for row in splits["test"])
        assert_rows_equal(
            store.read("obstacle_height_score"), [(len(splits["test"]), mae)]
        )


def test_type_model_beats_majority_class_baseline(spark, tables, store):
    labels = {
        o.doc_id: (o.type or "").upper() or None for o in tables.documents("obstacles")
    }
    splits = validate_and_group_splits(
        obstacle_type_model(spark, tables.folder, store.root), labels
    )
    class_counts = Counter(row[1] for row in splits["train"])
    assert {row[3] for row in splits["all"]} <= {None, *class_counts}
    if len(splits["test"]) >= 200:
        baseline = class_counts.most_common(1)[0][0]
        accuracy = fmean(row[1] == row[3] for row in splits["test"])
        assert accuracy >= 0.25 + fmean(row[1] == baseline for row in splits["test"])
        assert_rows_equal(
            store.read("obstacle_type_score"), [(len(splits["test"]), accuracy)]
        )


def test_country_is_imputed_from_nearest_training_airport(spark, tables, store):
    airports = tables.located("airports")
    labels = {a.doc_id: (a.country or "").strip(" ").upper() or None for a in airports}
    splits = validate_and_group_splits(
        airport_country_fill(spark, tables.folder, store.root), labels
    )
    training = [a for a in airports if labels[a.doc_id] and a.doc_id % 5]
    nearest = {
        a.doc_id: b.doc_id
        for a, neighbours in plain.nearest(airports, training)
        for _, b in neighbours
    }
    assert all(row[3] == labels.get(nearest.get(row[0])) for row in splits["all"])
    assert_rows_equal(
        store.read("airports_country_filled")
        .filter("is_filled")
        .select("doc_id", "country"),
        [(row[0], row[3]) for row in splits["unlabelled"] if row[3]],
    )


@pytest.mark.parametrize(
    "job, field, value",
    [
        (obstacle_height_model, "height", '{"value":999,"unit":0}'),
        (obstacle_type_model, "type", "BALLOON"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, odd, tmp_path, job, field, value
):
    rows = [
        d if d["doc_id"] % 5 else d | {field: value} for d in odd.table("obstacle_docs")
    ]
    before, after = (
        {row[0]: row[3] for row in collect_rows(job(spark, folder))}
        for folder in (odd.folder, write_tables(tmp_path, obstacle_docs=rows))
    )
    assert before == after


@pytest.mark.parametrize(
    "job", [obstacle_height_model, obstacle_type_model, airport_country_fill]
)
def test_predictions_are_null_without_training_rows(spark, tmp_path, job):
    held_out = {"doc_id": 5, "type": "MAST", "country": "XA", "lat": "1", "lon": "2"}
    folder = write_tables(tmp_path, obstacle_docs=[held_out], airport_docs=[held_out])
    assert [row[3] for row in collect_rows(job(spark, folder))] == [None]


def check_regions(spark, tables):
    airports = tables.located("airports")
    actual = sorted(collect_rows(airport_map_regions(spark, tables.folder)))
    assert [row[0] for row in actual] == [airport.doc_id for airport in airports]
    if not airports:
        return

    def to_unit_vectors(positions):
        lat, lon = np.radians(positions).T
        return np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    positions = [airport.at for airport in airports]
    vectors = to_unit_vectors(positions)
    region_ids, first_indices, assignments = np.unique(
        [row[1] for row in actual], return_index=True, return_inverse=True
    )
    assert len(region_ids) == min(len(set(positions)), 12)
    assert region_ids.tolist() == [airports[i].doc_id for i in first_indices]
    assert len(set(zip(positions, assignments))) == len(set(positions))

    centroids = np.array(
        [vectors[assignments == i].mean(axis=0) for i in range(len(region_ids))]
    )
    unit_centroids = centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
    assert to_unit_vectors([row[2:] for row in actual]) == approx(
        unit_centroids[assignments], abs=1e-9
    )
    sq_distances = np.square(vectors[:, None] - centroids).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(vectors)), assignments]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_sq_distances.sum()
        <= 0.2 * np.square(vectors - vectors.mean(axis=0)).sum()
    )


def test_regions_are_compact(spark, tables):
    check_regions(spark, tables)


@pytest.mark.parametrize("positions, step", [(5, 1), (13, 1), (40, 0.001)])
def test_regions_handle_heavily_duplicated_positions(spark, tmp_path, positions, step):
    longitudes = [step * min(i, positions - 1) for i in range(300)]
    rows = [
        {"doc_id": i, "lat": "1", "lon": str(lon)} for i, lon in enumerate(longitudes)
    ]
    check_regions(spark, Tables(write_tables(tmp_path, airport_docs=rows)))


def test_region_clustering_raises_if_not_converged(spark, odd, monkeypatch):
    monkeypatch.setattr(regions, "MOST_REFINEMENTS", 0)
    with pytest.raises(RuntimeError, match="did not settle"):
        airport_map_regions(spark, odd.folder)


def test_type_model_handles_high_cardinality_labels(spark, tmp_path):
    def to_metres_json(value: int) -> str:
        return json.dumps({"value": value, "unit": 0})

    rows = [
        {
            "doc_id": i,
            "type": f"T{k}",
            "height": to_metres_json(k // 11),
            "elevation": to_metres_json(k % 11),
        }
        for i, k in enumerate(list(range(121)) * 10)
    ]
    actual = collect_rows(
        obstacle_type_model(spark, write_tables(tmp_path, obstacle_docs=rows))
    )
    assert len({label for _, label, _, predicted in actual if predicted == label}) > 110
