"""Per-key row selection. Each task reduces its rows before the shuffle, so hot keys are cheap."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` values.

    Null is a valid key. Ties are broken by the greatest values in the remaining columns, so the
    result does not depend on partitioning.
    """
    other_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    # The aggregation sorts by key; a leading hash avoids comparing long, similar strings.
    latest = df.groupBy(xxhash64(*keys), *keys).agg(
        F.max(struct(*order_by, *other_columns)).alias("row")
    )
    return latest.select(
        *(name if name in keys else f"row.{name}" for name in df.columns)
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_column``.

    For ``n`` up to 1000, Spark applies the limit in every task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(label_column: str, dfs: Mapping[str | bool, DataFrame]) -> DataFrame:
    """Union like ``union_all``, prepending a ``label_column`` with each row's source key."""
    return union_all(
        df.select(lit(key).alias(label_column), "*") for key, df in dfs.items()
    )
