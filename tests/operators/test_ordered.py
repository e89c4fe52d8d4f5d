import random

from pyspark.sql.functions import col

from aerostrata.operators.grouped import top_n_per_key, latest_per_key
from aerostrata.operators.ordered import with_running_aggregates, with_row_index
from aerostrata.session import create_literal_df
from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.plain import group_by_key

_RNG = random.Random(0)
ROWS = [
    (
        _RNG.choice(["hot", "hot", None, f"k{step % 20}"]),
        step,
        _RNG.choice([None, *range(50)]),
    )
    for step in _RNG.sample(range(600), 600)
]


def frame(spark):
    return create_literal_df(spark, ROWS, "key string, step bigint, value bigint")


def test_running_aggregates_continue_across_chunks(spark, any_size, uncoalesced):
    expected = []
    for rows in group_by_key(
        sorted(ROWS, key=lambda row: row[1]), lambda row: row[0]
    ).values():
        for i, row in enumerate(rows):
            preceding_values = [value for _, _, value in rows[:i] if value is not None]
            expected.append(
                (*row, sum(preceding_values), max(preceding_values, default=None))
            )
    value = col("value")
    actual_df = with_running_aggregates(
        frame(spark), ["key"], ["step"], sums={"a": value}, maxima={"b": value}
    )
    assert_rows_equal(actual_df, expected)


def test_row_index_continues_across_partitions(spark, uncoalesced):
    indexed_df, row_count = with_row_index(frame(spark), ["step"])
    assert row_count == 600
    assert_rows_equal(
        indexed_df.select("step", "row_index"), [(i, i) for i in range(600)]
    )


def test_latest_per_key_returns_full_row_regardless_of_partitioning(spark):
    expected = [
        max(rows, key=lambda r: r[1])
        for rows in group_by_key(ROWS, lambda r: r[0]).values()
    ]
    for num_partitions in (1, 7):
        df = frame(spark).repartition(num_partitions)
        assert_rows_equal(latest_per_key(df, ["key"], ["step"]), expected)


def test_latest_and_top_n_reduce_map_side_before_shuffle(spark):
    assert "partial_max" in get_physical_plan(
        latest_per_key(frame(spark), ["key"], ["step"])
    )
    assert "3, Partial" in get_physical_plan(
        top_n_per_key(frame(spark), ["key"], ["step"], 3)
    )
