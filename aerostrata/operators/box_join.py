"""Spatial intersection join for longitude-latitude bounding boxes of widely varying sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    log2,
    sequence,
    struct,
    when,
)

from aerostrata.functions.planar import boxes_intersect
from aerostrata.operators.balanced_join import balanced_join
from aerostrata.scratch import Measured, checkpoint_with_metrics

# Cell width at grid level 0, in degrees. The width quadruples at each subsequent level.
MIN_CELL_DEGREES = 2.0**-10
# Enough levels for a bounding box with global extent.
_LEVELS = 10


def prepare_boxes(df: DataFrame) -> Measured:
    """Assign each ``box`` a grid level, checkpoint, and record the levels used for ``box_join``."""
    with_level = df.withColumn("_own", _level(col("box")))
    return checkpoint_with_metrics(
        with_level, levels=expr("coalesce(bit_or(shiftleft(1, _own)), 1)")
    )


def box_join(left: Measured, right: Measured, on: Sequence[str] = ()) -> DataFrame:
    """Join two ``prepare_boxes`` results, returning each intersecting pair exactly once.

    The right box is renamed to ``other_box``. Pairs must also match on the ``on`` columns.

    Each box is assigned the grid level whose cell size is closest to its own, and pairs are
    matched at the coarser of their two levels. This limits the number of cells per box and avoids
    comparing small boxes with each other in large cells.
    """
    left_box = col("box")
    right_box = col("other_box")
    right = right.derive(lambda df: df.withColumnRenamed("box", "other_box"))
    levels_by_side = {
        is_left: [
            level for level in range(_LEVELS) if side.metrics["levels"] >> level & 1
        ]
        for is_left, side in ((True, left), (False, right))
    }
    # Each grid is keyed by level and owning side. Same-level pairs are matched in the left grid.
    grids = [
        struct(lit(level).alias("_level"), lit(is_left).alias("_is_left"))
        for is_left, levels in levels_by_side.items()
        for level in levels
        if level >= min(levels_by_side[not is_left])
    ]

    def assign_cells(side: Measured, bbox: Column, is_left: bool) -> Measured:
        def uses_grid(grid: Column) -> Column:
            box_level = col("_own")
            grid_level = grid["_level"]
            should_probe = (
                box_level < grid_level if is_left else box_level <= grid_level
            )
            return when(grid["_is_left"] == is_left, box_level == grid_level).otherwise(
                should_probe
            )

        def explode_to_cells(df: DataFrame) -> DataFrame:
            df = df.select("*", inline(F.filter(array(*grids), uses_grid))).drop("_own")
            for index_col, *bounds in (
                ("_column", "west", "east"),
                ("_row", "south", "north"),
            ):
                df = df.withColumn(
                    index_col,
                    explode(sequence(*(_cell_index(bbox[bound]) for bound in bounds))),
                )
            return df

        # A box spans up to nine cells in its own grid and in each grid it probes on the other side.
        num_probed_grids = sum(
            level >= min(levels_by_side[is_left])
            for level in levels_by_side[not is_left]
        )
        return side.derive(explode_to_cells, copies=9 * (1 + num_probed_grids))

    cell_keys = ("_level", "_is_left", "_column", "_row")
    # Deduplicate by reference point: only the cell containing the south-west corner of the
    # intersection emits the pair.
    is_reference_cell = (
        _cell_index(greatest(left_box["west"], right_box["west"])) == col("_column")
    ) & (_cell_index(greatest(left_box["south"], right_box["south"])) == col("_row"))
    sides = sorted(
        [assign_cells(left, left_box, True), assign_cells(right, right_box, False)],
        key=lambda side: -side.size,
    )
    candidates = balanced_join(*sides, [*cell_keys, *on])
    return candidates.filter(
        boxes_intersect(left_box, right_box) & is_reference_cell
    ).drop(*cell_keys)


def _level(bbox: Column) -> Column:
    """Return the finest grid level at which the box spans at most three cells per axis."""
    extent = greatest(bbox["east"] - bbox["west"], bbox["north"] - bbox["south"])
    return ceil(log2(greatest(extent / (2 * MIN_CELL_DEGREES), lit(1.0))) / 2).cast(
        "int"
    )


def _cell_index(degrees: Column) -> Column:
    return floor(degrees / (expr("shiftleft(1, 2 * _level)") * MIN_CELL_DEGREES))
