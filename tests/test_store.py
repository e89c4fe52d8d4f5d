from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, rand, repeat, struct, to_json, when

from aerostrata import limits
from aerostrata.scratch import checkpoint_with_metrics, get_scratch_root
from aerostrata.sources.store import DELETED, MissingDataset
from tests.support.compare import assert_rows_equal, get_physical_plan


def test_failed_release_is_not_visible_to_readers(spark, store):
    store.replace("a", spark.range(1))
    with pytest.raises(ZeroDivisionError), store.release() as draft:
        draft.replace("a", spark.range(5))
        draft.replace("b", spark.range(5))
        draft.replace("c", spark.range(1 // 0))
    assert_rows_equal(store.read("a"), [(0,)])
    with pytest.raises(MissingDataset):
        store.read("b")


def test_reader_snapshot_is_isolated_from_later_releases(spark, store):
    store.replace("a", spark.range(1))
    previous_release = store.latest()
    store.replace("a", spark.range(2))
    assert (previous_release.read("a").count(), store.read("a").count()) == (1, 2)
    assert store.unreferenced() == previous_release.folders("a")


def test_concurrent_writer_cannot_overwrite_published_release(spark, store):
    stale_draft = store.draft()
    stale_draft.replace("a", spark.range(9))
    store.replace("a", spark.range(1))
    with pytest.raises(FileExistsError):
        stale_draft.publish()
    assert store.read("a").count() == 1


def test_route_writes_rows_to_target_datasets_with_selected_columns(spark, store):
    df = spark.range(3).withColumn("double", col("id") * 2)
    target_dataset = when(col("id") == 1, "odd").otherwise("even")
    columns_by_dataset = {"odd": ["id"], "even": ["id", "double"], "neither": ["id"]}
    for _ in range(2):
        with store.release() as draft:
            draft.route(df, target_dataset, columns_by_dataset, append=True)
    assert_rows_equal(store.read("odd"), [(1,)] * 2)
    assert_rows_equal(store.read("even"), [(0, 0), (2, 4)] * 2)
    assert store.read("neither").isEmpty() and not store.unreferenced()


def test_small_appends_are_compacted_without_rewriting_large_files(
    spark, store, monkeypatch
):
    monkeypatch.setattr(limits, "FOLD_EVERY", 4)
    store.replace("a", spark.range(20_000))
    [base_dir] = store.latest().folders("a")
    for value in range(20_000, 20_007):
        with store.release() as draft:
            assert_rows_equal(
                draft.append("a", spark.range(value, value + 1)), [(value,)]
            )
    assert len(draft.folders("a")) == 2 and base_dir in draft.folders("a")
    assert_rows_equal(store.read("a"), [(value,) for value in range(20_007)])


def test_small_upserts_avoid_base_rewrite_and_keep_change_log_bounded(
    spark, store, monkeypatch
):
    def upsert_range(start: int, end: int, label: str, is_deleted: bool = False):
        with store.release() as draft:
            columns = {"v": lit(label), DELETED: lit(is_deleted)}
            draft.upsert(
                "a", spark.range(start, end, 1, 1).withColumns(columns), ["id"]
            )
        assert len(draft.datasets["a"].get("changes", [])) < 3
        return draft.folders("a")

    monkeypatch.setattr(limits, "FOLD_EVERY", 3)
    base_dirs = upsert_range(0, 40_000, "first")
    for change in [
        (0, 10, "second"),
        (5, 20, "", True),
        (8, 9, "back"),
        (40_000, 40_001, "new"),
    ]:
        assert upsert_range(*change) == base_dirs
    expected = [("first", 39_980), ("second", 5), ("back", 1), ("new", 1)]
    assert_rows_equal(store.read("a").groupBy("v").count(), expected)

    assert upsert_range(50_000, 90_000, "many") != base_dirs
    assert_rows_equal(
        store.read("a").groupBy("v").count(), [*expected, ("many", 40_000)]
    )


@pytest.mark.parametrize("order", [[], ["place"]])
def test_merge_on_read_prunes_unused_columns(spark, store, order):
    def upsert_range(start: int, end: int, place_expr: str) -> None:
        df = spark.range(start, end).selectExpr(
            "id", f"{place_expr} AS place", "'long' AS remarks"
        )
        with store.release() as draft:
            draft.upsert("a", df, ["id"], order)

    upsert_range(0, 3, "15L")
    upsert_range(1, 4, "id * 10")
    projected_df = store.read("a").select("id", "place")
    assert "remarks" not in get_physical_plan(projected_df)
    assert_rows_equal(
        projected_df, [(0, 15), (1, 15 if order else 10), (2, 20), (3, 30)]
    )


@pytest.mark.parametrize("is_sliced", [False, True])
def test_stored_json_compresses_better_than_snappy(spark, store, tmp_path, is_sliced):
    record = struct(col("id").alias("name"), F.round(rand(0) * 90, 5).alias("latitude"))
    json_df = spark.range(0, 20_000, 1, 1).select(to_json(record).alias("json"))
    json_df.write.parquet(str(tmp_path / "snappy"), compression="snappy")
    stored_df = store.replace("a", json_df, slice_by=lit(0) if is_sliced else None)
    assert_rows_equal(stored_df, json_df.collect())
    assert store.files.size(store.root) < 0.7 * store.files.size(
        str(tmp_path / "snappy")
    )


def test_latest_release_is_found_across_directories(store):
    for release_no in (999, 1000, 1_000_001):
        draft = store.draft()
        draft.number = release_no
        draft.publish()
        assert store.latest().number == release_no


def test_checkpoint_metrics_report_row_count_and_byte_size(spark):
    checkpoint = checkpoint_with_metrics(
        spark.range(10).select(array(repeat(lit("é"), 1000)).alias("texts"))
    )
    assert checkpoint.count == 10 and 20_000 <= checkpoint.size < 21_000


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
        chosen=checkpoint_dirs,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_directory():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert get_scratch_root(session) == "hdfs:///shared"
    assert session.sparkContext.chosen == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_directory(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_fake_session(master, {}))


def test_local_session_uses_temporary_directory():
    assert Path(get_scratch_root(make_fake_session("local[2]", {}))).is_dir()
