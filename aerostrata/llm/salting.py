"""Salted joins and group aggregations for skewed keys.

Each row gets a salt and is shuffled by key and salt. The lookup side is replicated only for the
salts that occur with each key, so rare keys add no overhead and hot keys are spread across all tasks.
The input is scanned twice, so it should be a materialized table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from aerostrata.scratch import checkpoint_with_metrics
from aerostrata.session import shuffle_partitions


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a salted 'inner' or 'left' join with a lookup table that has few rows per key."""
    salted = _with_salt(df, salt_by)
    replicated_lookup = (
        salted.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted.join(replicated_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast the lookup table if it is small, to avoid shuffling wide rows; otherwise use ``salted_join``."""
    checkpoint = checkpoint_with_metrics(lookup_df)
    if checkpoint.is_small:
        return df.join(checkpoint.for_join, list(keys), how)
    return salted_join(df, checkpoint.rows, keys, salt_by, how)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    *,
    sums: Mapping[str, Column | str] | None = None,
    minima: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add per-group sums and minima to each row. The grouping keys must not be null."""
    sums, minima = sums or {}, minima or {}
    agg_funcs = {name: F.sum for name in sums} | {name: F.min for name in minima}
    input_cols = {**sums, **minima}
    salted = _with_salt(df, salt_by)
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *(agg(input_cols[name]).alias(name) for name, agg in agg_funcs.items())
    )
    group_window = Window.partitionBy(*keys)
    group_aggs = partial_aggs.withColumns(
        {name: agg(name).over(group_window) for name, agg in agg_funcs.items()}
    )
    return salted.join(group_aggs.hint("merge"), [*keys, "_salt"]).drop("_salt")


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    n_salts = shuffle_partitions(df.sparkSession)
    return df.withColumn("_salt", pmod(xxhash64(salt_by), lit(n_salts)))
