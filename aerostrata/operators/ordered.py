"""Running aggregates over ordered groups of any size.

A window function processes each group in a single task. Inputs too large for one task are instead
range-partitioned by both the key and the sort columns, which splits large groups into chunks. Each
chunk evaluates its own window and combines the result with the totals of the preceding chunks.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from aerostrata import limits
from aerostrata.scratch import Measured, cut_lineage, checkpoint_with_metrics
from aerostrata.session import create_literal_df

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def range_partition(
    df: DataFrame, num_partitions: int, order_by: Sequence[str]
) -> DataFrame:
    """Range-partition by ``order_by`` into ``num_partitions`` (at least one) of similar size."""
    return (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions > 1
        else df.coalesce(1)
    )


def with_running_aggregates(
    df: DataFrame | Measured,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima per key, excluding the current row.

    On the first row of each key, sums are 0 and maxima are null.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_funcs = {name: F.sum for name in sums} | {name: F.max for name in maxima}
    values = {**sums, **maxima}

    checkpointed = checkpoint_with_metrics(df)
    if checkpointed.count <= limits.TASK_ROWS:
        window = (
            Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(*_PRECEDING_FRAME)
        )
        running = {
            name: agg(values[name]).over(window) for name, agg in agg_funcs.items()
        }
        return checkpointed.rows.withColumns(
            running | {name: zeroifnull(running[name]) for name in sums}
        )
    return with_running_aggregates_chunked(
        checkpointed.rows, keys, order_by, sums=sums, maxima=maxima
    )


def with_running_aggregates_chunked(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Like ``with_running_aggregates``, but always chunk large groups. Scans the data twice."""
    sums, maxima = sums or {}, maxima or {}
    agg_funcs = {name: F.sum for name in sums} | {name: F.max for name in maxima}
    values = {**sums, **maxima}

    # Range boundaries are randomly sampled, so materialise the chunks before reading them twice.
    chunked = cut_lineage(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_chunk", spark_partition_id()
        )
    ).withColumn("_group", struct(*keys))
    chunk_totals = chunked.groupBy("_chunk", "_group").agg(
        *(agg(values[name]).alias(name) for name, agg in agg_funcs.items())
    )
    chunk_window = (
        Window.partitionBy("_group").orderBy("_chunk").rowsBetween(*_PRECEDING_FRAME)
    )
    preceding_totals = chunk_totals.select(
        "_chunk",
        "_group",
        count("*").over(chunk_window).alias("_earlier"),
        *(
            agg(name).over(chunk_window).alias(f"_{name}")
            for name, agg in agg_funcs.items()
        ),
    ).filter(col("_earlier") > 0)

    row_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(*order_by)
        .rowsBetween(*_PRECEDING_FRAME)
    )
    running_columns = [
        (zeroifnull(F.sum(value).over(row_window)) + zeroifnull(f"_{name}")).alias(name)
        for name, value in sums.items()
    ] + [
        greatest(F.max(value).over(row_window), f"_{name}").alias(name)
        for name, value in maxima.items()
    ]
    # Safe to broadcast: only a chunk's first group can continue from an earlier chunk, so there
    # is at most one row per partition.
    joined = chunked.join(broadcast(preceding_totals), ["_chunk", "_group"], "left")
    return joined.select(*df.columns, *running_columns)


def with_previous_row(
    df: DataFrame | Measured,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's ``order_by`` and ``columns`` values.

    The struct is null on the first row of each key.
    """
    return with_running_aggregates(
        df, keys, order_by, maxima={"previous": struct(*order_by, *columns)}
    )


def with_row_index(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Add a global 0-based ``row_index`` in sort order; return the result and its row count."""
    chunked = cut_lineage(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_chunk": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    chunk_stats = sorted(
        chunked.groupBy("_chunk").agg(F.min("_id"), count("*")).collect()
    )
    start_indexes = list(accumulate((size for _, _, size in chunk_stats), initial=0))
    offsets = create_literal_df(
        df.sparkSession,
        [
            (chunk, start - first_id)
            for (chunk, first_id, _), start in zip(chunk_stats, start_indexes)
        ],
        "_chunk int, _shift bigint",
    )
    # IDs are consecutive within a partition, so one offset per partition is enough.
    indexed = chunked.join(broadcast(offsets), "_chunk")
    return (
        indexed.selectExpr(*df.columns, "_id + _shift AS row_index"),
        start_indexes[-1],
    )
