"""Check physical plans for column pruning, filter pushdown, few shuffles and no Python UDFs."""

import re

import pytest

from aerostrata.feeds import FEEDS, OBSTACLES
from aerostrata.layers.documents import read_geolocated_documents
from aerostrata.layers.processed import build_processed_and_rejected
from aerostrata.layers.raw import build_raw
from aerostrata.plans import maps, serving
from aerostrata.sources.tables import read_messages
from tests.support.compare import get_physical_plan


def get_scanned_columns(df) -> set[str]:
    return set(
        re.findall(
            r"(\w+):", get_physical_plan(df).split("ReadSchema: ")[1].splitlines()[0]
        )
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_raw_and_processed_use_one_shuffle_each_and_no_python_udfs(
    spark, odd, store, feed
):
    raw_df = build_raw(read_messages(spark, odd.folder, feed))
    for layer_df in (
        raw_df,
        build_processed_and_rejected(store.replace(feed.raw, raw_df), feed),
    ):
        plan = get_physical_plan(layer_df)
        assert (
            plan.count("Exchange") == 1
            and "partial_max" in plan
            and "Python" not in plan
        )


def test_selecting_coordinates_prunes_other_columns(spark, odd):
    points_df = read_geolocated_documents(spark, odd.folder, OBSTACLES).select(
        "latitude", "longitude"
    )
    assert get_scanned_columns(points_df) == {"latitude", "longitude"}


def test_measurement_filter_parses_json_only_once(spark, odd):
    tall_obstacles_df = read_geolocated_documents(
        spark, odd.folder, OBSTACLES, "height"
    ).filter("height_m > 100")
    assert get_physical_plan(tall_obstacles_df).count("from_json") == 1


def test_map_points_scan_only_required_columns(spark, odd):
    points_df = serving.airport_map_points(spark, odd.folder)
    assert get_scanned_columns(points_df) == {
        "name",
        "country",
        "latitude",
        "longitude",
    }


def test_viewport_filter_is_pushed_down_to_every_layer_scan(spark, odd, store):
    maps.map_viewport(spark, odd.folder, store.root)
    plan = get_physical_plan(
        maps.features_in_view(store.latest(), maps.VIEWPORTS["city"])
    )
    assert len(re.findall(r"PushedFilters: \[\w+\(box\.", plan)) == len(FEEDS)
    assert "Exchange" not in plan
