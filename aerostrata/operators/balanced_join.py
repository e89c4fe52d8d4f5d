"""Skew-aware equi-join that distributes hot keys across tasks.

Adaptive query execution (AQE) splits partitions by size in bytes. The cost of a spatial join
grows with the *product* of a cell's row counts on both sides, so even a modest cell can cause a
straggler task that runs for hours. This join broadcasts the right side if its measured size is
small, which avoids shuffling the left. Otherwise it shuffles both sides and salts skewed keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from aerostrata import limits
from aerostrata.scratch import Measured, checkpoint_with_metrics
from aerostrata.session import shuffle_partitions, create_literal_df

# Caps the broadcast table of salt counts. Any omitted key accounts for under 0.001% of the work.
_MAX_SKEWED_KEYS = 100_000


def balanced_join(
    left: DataFrame | Measured,
    right: DataFrame | Measured,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Compute ``left.join(right, on, how)`` with skew handling, for 'inner' or 'left' joins.

    Pass the side expected to be smaller as ``right``.
    """
    right = checkpoint_with_metrics(right)
    if right.is_small:
        left_df = left.rows if isinstance(left, Measured) else left
        return left_df.join(right.for_join, list(on), how)

    left, right = (
        side.rows.withColumn("_key", xxhash64(*on))
        for side in (checkpoint_with_metrics(left), right)
    )
    join_keys = ["_key", *on]
    num_partitions = shuffle_partitions(left.sparkSession)
    # Left joins cannot salt the right side: a left row must see every right row for its key to
    # be identified as unmatched.
    salt_counts = _find_skewed_keys(
        left, right, num_partitions, num_partitions if how == "inner" else 1
    )
    if salt_counts is not None:
        join_keys += ["_left", "_right"]
        left = _salt_and_replicate(left, salt_counts, "_left", "_right").repartition(
            num_partitions, *join_keys
        )
        right = _salt_and_replicate(right, salt_counts, "_right", "_left").repartition(
            num_partitions, *join_keys
        )
    # Force a sort-merge join. Spark's size estimates ignore the fan-out of rows across cells and
    # could trigger an oversized broadcast.
    return left.join(right.hint("merge"), join_keys, how).drop(
        "_key", "_left", "_right"
    )


def repartition_evenly(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` (all columns by default) before expensive per-row work.

    Without an explicit partition count, AQE would coalesce a few megabytes of rows into one task.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *(keys or df.columns))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row via a join, avoiding a window's single task per group."""
    checkpointed = checkpoint_with_metrics(df)
    return balanced_join(
        checkpointed, checkpointed.rows.groupBy(*keys).agg(*aggregates), keys
    )


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, max_left_salts: int, max_right_salts: int
) -> DataFrame | None:
    """Estimate each skewed key's salt count per side from a sample; return None without skew."""
    fraction = min(limits.SAMPLED_ROWS / limits.TILE_ROWS, 1.0)
    sample = (
        left.select("_key", lit(True).alias("is_left"))
        .union(right.select("_key", lit(False)))
        .sample(fraction, seed=0)
    )

    def salt_count(is_left: bool, max_salts: int) -> Column:
        estimated_rows = count_if(col("is_left") == is_left) / fraction
        return least(floor(estimated_rows / limits.TILE_ROWS) + 1, lit(max_salts))

    skewed_keys = (
        sample.groupBy("_key")
        .agg(
            salt_count(True, max_left_salts).alias("_left"),
            salt_count(False, max_right_salts).alias("_right"),
        )
        .filter("_left > 1 OR _right > 1")
        .orderBy((col("_left") * col("_right")).desc())
        .limit(_MAX_SKEWED_KEYS)
        .collect()
    )
    schema = "_key bigint, _left bigint, _right bigint"
    return (
        create_literal_df(left.sparkSession, skewed_keys, schema)
        if skewed_keys
        else None
    )


def _salt_and_replicate(
    df: DataFrame, salt_counts: DataFrame, salt_col: str, other_salt_col: str
) -> DataFrame:
    """Assign each row a salt and replicate it for every salt value on the other side."""
    salt = when(col(salt_col) > 1, pmod(xxhash64(*df.columns), salt_col)).otherwise(0)
    other_salts = sequence(lit(0), coalesce(other_salt_col, lit(1)) - 1)
    return df.join(broadcast(salt_counts), "_key", "left").select(
        *df.columns, salt.alias(salt_col), explode(other_salts).alias(other_salt_col)
    )
