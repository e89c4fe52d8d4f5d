"""Spatial outlier detection based on the exact median of each point's neighbours."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    when,
    zeroifnull,
)

from aerostrata.functions.sphere import POSITION_COLUMNS
from aerostrata.operators.balanced_join import balanced_join
from aerostrata.operators.cell_tree import BLOCK, CellTree
from aerostrata.operators.grouped import union_all
from aerostrata.scratch import checkpoint_with_metrics

# Values more than this many bins from zero are clamped to the outermost bin to cap histogram size.
MAX_BINS = 500
# Sub-bins per refinement, and the refinement limit. A power of two makes the bins nest exactly.
NUM_SUB_BINS = 32
MAX_REFINEMENTS = 8


def find_median_outliers(
    points: DataFrame, value_column: str, radius_km: float, threshold: float
) -> DataFrame:
    """Return points whose value differs from their neighbours' median by at least ``threshold``.

    Neighbours are all other points strictly less than ``radius_km`` away. The result adds their
    ``median`` and their count, ``neighbours``. Points without a valid position are ignored.

    Neighbourhoods are never materialised, since a leave-one-out median depends only on the three
    middle values. The first pass builds a coarse histogram per distinct position, which bounds
    those values tightly enough to rule out most positions. For the rest, later passes refine only
    the bins containing the three values until each is known exactly.
    """
    tree = CellTree(points.filter(isnotnull(value_column)), radius_km, fine=True)
    members = tree.members().select(*BLOCK, col(value_column).alias("level"))
    positions = tree.points.groupBy(*POSITION_COLUMNS).agg(
        F.min(value_column).alias("own_lowest"),
        F.max(value_column).alias("own_highest"),
    )
    coarse_bins = _histogram(
        tree, positions, members.withColumn("part", _bin_index(threshold, 0))
    )

    position_window = Window.partitionBy(*positions.columns)
    max_deviation = expr("greatest(highest - own_lowest, own_highest - lowest)")
    target_ranks = (
        coarse_bins.withColumn("neighbours", F.sum("count").over(position_window) - 1)
        .withColumn("place", explode(lit([0, 1, 2])))
        .withColumn("rank", expr("(neighbours - 1) DIV 2 + place"))
    )
    candidates = (
        _select_rank_bin(target_ranks.filter(col("neighbours") > 0))
        .withColumn("gap", F.max(max_deviation).over(position_window))
        .filter(col("gap") >= threshold)
    )
    middle_values = array(
        *(F.max(when(col("place") == i, col("lowest"))) for i in range(3))
    )
    middle_values_df = (
        _refine_bins(tree, candidates, members, threshold)
        .groupBy(*POSITION_COLUMNS, "neighbours")
        .agg(middle_values.alias("middle"))
    )

    def leave_one_out_value(rank: Column) -> Column:
        """Return the middle value at ``rank`` after excluding the point's own value."""
        current, following = (get("middle", rank + offset) for offset in (0, 1))
        return when(current < col(value_column), current).otherwise(following)

    median = (
        leave_one_out_value(lit(0)) + leave_one_out_value(1 - col("neighbours") % 2)
    ) / 2
    return (
        balanced_join(tree.points, middle_values_df, POSITION_COLUMNS)
        .select(*points.columns, median.alias("median"), "neighbours")
        .filter(F.abs(col(value_column) - col("median")) >= threshold)
    )


def _refine_bins(
    tree: CellTree, rank_bins: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Refine the bin containing each ``rank`` until ``lowest`` is its only distinct value."""
    probe_columns = [*POSITION_COLUMNS, "neighbours", "place", "rank", "band"]
    is_unresolved = col("lowest") < col("highest")
    resolved_dfs = []
    while True:
        checkpointed = checkpoint_with_metrics(
            rank_bins.select(*probe_columns, "count", "lowest", "highest"),
            fullest=zeroifnull(F.max(when(is_unresolved, col("count")))),
        )
        resolved_dfs.append(checkpointed.rows.filter(~is_unresolved))
        if not checkpointed.metrics["fullest"]:
            return union_all(resolved_dfs)
        # Group by exact value once bins hold few values or their width nears rounding error.
        is_last_pass = (
            checkpointed.metrics["fullest"] <= NUM_SUB_BINS
            or len(resolved_dfs) > MAX_REFINEMENTS
        )
        sub_bin = (
            col("level") if is_last_pass else _bin_index(threshold, len(resolved_dfs))
        )
        binned_members = members.withColumns(
            {"band": _bin_index(threshold, len(resolved_dfs) - 1), "part": sub_bin}
        )
        probes = checkpointed.rows.filter(is_unresolved).select(*probe_columns)
        rank_bins = _select_rank_bin(_histogram(tree, probes, binned_members, "band"))


def _bin_index(threshold: float, num_refinements: int) -> Column:
    """Return the bin index of ``level``. Unrefined bins have width ``threshold / 2``."""
    scaled = col("level") / (threshold / 2)
    clamped = least(greatest(scaled, lit(-MAX_BINS)), lit(MAX_BINS))
    return floor(clamped * float(NUM_SUB_BINS**num_refinements))


def _histogram(
    tree: CellTree, probes: DataFrame, members: DataFrame, *on: str
) -> DataFrame:
    """Build a histogram of the values near each probe.

    Each bin (``part``) has a ``count``, a value range and the total count of lower bins (``before``).
    """
    block_stats = members.groupBy(*BLOCK, *on, "part").agg(
        count("*").alias("count"),
        F.min("level").alias("lowest"),
        F.max("level").alias("highest"),
    )
    range_aggs = (F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
    cumulative_window = Window.partitionBy(*probes.columns).orderBy("part")
    return (
        tree.blocks_within(probes, block_stats, on=on)
        .groupBy(*probes.columns, "part")
        .agg(F.sum("count").alias("count"), *range_aggs)
        .withColumn("before", F.sum("count").over(cumulative_window) - col("count"))
    )


def _select_rank_bin(bins: DataFrame) -> DataFrame:
    """Select the bin containing each probe's ``rank`` as its ``band``; make ``rank`` relative to it."""
    rebased = bins.withColumns(
        {"rank": col("rank") - col("before"), "band": col("part")}
    )
    return rebased.filter((col("rank") >= 0) & (col("rank") < col("count")))
