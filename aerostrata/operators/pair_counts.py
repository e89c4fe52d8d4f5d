"""Cardinality estimation for a distance join, without running the join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from aerostrata.functions.sphere import km_to_chord
from aerostrata.operators.balanced_join import balanced_join
from aerostrata.operators.cubes import (
    CUBE_COLUMNS,
    VECTOR_COLUMNS,
    cube_index,
    containing_cube,
    vector_length,
)
from aerostrata.operators.grouped import union_labelled
from aerostrata.scratch import Measured, cut_lineage, checkpoint_with_metrics

# Refinement stops once unresolved pairs can change the estimate by at most this fraction.
TOLERANCE = 0.08
# Unresolved cube pairs whose weight is below this fraction of the confirmed count are sampled and
# reweighted. This adds a standard error of at most the square root of the fraction (1%).
SAMPLING_FRACTION = 1e-4

_BRANCHING_FACTOR = 4
_MOST_LEVELS = 20
_SIDES = ("left", "right")


def estimate_pairs(
    left: DataFrame, right: DataFrame, radii_km: Sequence[float]
) -> list[float]:
    """Estimate the number of left-right pairs within each radius.

    Both inputs need ``VECTOR_COLUMNS``, and the radii must be positive.

    Points on both sides are counted per cube. A cube pair entirely within the radius contributes
    the product of its counts, and one entirely outside contributes nothing. The rest are subdivided
    until the estimate is within ``TOLERANCE``, so the error bound holds regardless of skew.
    """
    chord_radii = lit([km_to_chord(radius) for radius in radii_km])
    points = union_labelled(
        "side",
        {"left": left.select(*VECTOR_COLUMNS), "right": right.select(*VECTOR_COLUMNS)},
    )
    points = points.select("*", posexplode(chord_radii).alias("radius", "reach"))

    confirmed_counts = [0.0] * len(radii_km)
    estimates = [0.0] * len(radii_km)
    pending = list(range(len(radii_km)))
    pairs = _top_level_pairs(_aggregate_cubes(points, 0))
    for level in range(1, _MOST_LEVELS):
        classified = _classify_pairs(pairs, pending)
        for i in pending:
            confirmed_counts[i] += classified.metrics[f"within{i}"]
            estimates[i] = confirmed_counts[i] + classified.metrics[f"open{i}"] / 2
        pending = [
            i for i in pending if estimates[i] > confirmed_counts[i] * (1 + TOLERANCE)
        ]
        if not pending:
            return estimates
        unresolved = classified.rows.filter(
            col("radius").isin(pending) & ~col("is_within")
        )
        pairs = _refine_pairs(
            _sample_pairs(unresolved, confirmed_counts, level), points, level
        )
    unconverged_radii = [radii_km[i] for i in pending]
    raise RuntimeError(
        f"too many pairs lie right at the radii {unconverged_radii} to be estimated"
    )


def _cube_key(level: int) -> Column:
    """Return the key of the cube containing a point. At level 0, cube size equals the radius."""
    indexes = containing_cube(col("reach") / float(_BRANCHING_FACTOR**level))
    return struct(*(index.alias(name) for name, index in indexes.items()))


def _aggregate_cubes(points: DataFrame, level: int) -> list[Measured]:
    """Aggregate each side into per-cube structs of key, point count and bounding box at ``level``."""
    bbox_sql = ", ".join(
        f"{agg}({axis}) AS {agg}{axis}"
        for axis in VECTOR_COLUMNS
        for agg in ("min", "max")
    )
    cubes = checkpoint_with_metrics(
        points.groupBy("side", "radius", "reach", _cube_key(level).alias("key"))
        .agg(expr(f"struct(key, count(*) AS points, {bbox_sql}) AS cube"))
        .drop("key")
    )

    def select_side(side: str) -> Measured:
        select_exprs = ["radius", "reach", f"cube AS {side}"]
        return cubes.derive(
            lambda df: df.filter(col("side") == side).selectExpr(*select_exprs)
        )

    return [select_side(side) for side in _SIDES]


def _top_level_pairs(cubes: list[Measured]) -> DataFrame:
    """Join each left cube to the right cubes in range of its bounding box."""
    left, chord_radius = cubes[0].rows, col("reach")
    for index, axis in zip(CUBE_COLUMNS, VECTOR_COLUMNS):
        first = cube_index(col(f"left.min{axis}") - chord_radius, chord_radius)
        last = cube_index(col(f"left.max{axis}") + chord_radius, chord_radius)
        left = left.withColumn(index, explode(sequence(first, last)))
    # Most candidate cubes miss the surface of the unit sphere and hold no points, so prune them.
    min_norm = vector_length(
        f"greatest({i} * reach - 1, 1 - ({i} + 1) * reach, 0)" for i in CUBE_COLUMNS
    )
    max_norm = vector_length(
        f"greatest(1 - {i} * reach, ({i} + 1) * reach - 1)" for i in CUBE_COLUMNS
    )
    left = left.filter((min_norm <= 1 + 1e-9) & (max_norm >= 1 - 1e-9))
    right = cubes[1].derive(lambda df: df.select("radius", "right", "right.key.*"))
    return balanced_join(left, right, ["radius", *CUBE_COLUMNS]).withColumn(
        "scale", lit(1.0)
    )


def _classify_pairs(pairs: DataFrame, radius_indexes: Sequence[int]) -> Measured:
    """Drop out-of-range cube pairs and flag those entirely within their radius.

    The metrics hold the total weight per radius of confirmed (``within``) and unresolved (``open``)
    pairs.
    """
    min_distance = vector_length(
        f"greatest(left.min{a} - right.max{a}, right.min{a} - left.max{a}, 0)"
        for a in VECTOR_COLUMNS
    )
    max_distance = vector_length(
        f"greatest(left.max{a} - right.min{a}, right.max{a} - left.min{a})"
        for a in VECTOR_COLUMNS
    )
    classified = pairs.filter(min_distance < col("reach")).select(
        "radius",
        "scale",
        *(col(f"{side}.key").alias(f"{side}_parent") for side in _SIDES),
        expr("scale * left.points * right.points").alias("weight"),
        (max_distance < col("reach")).alias("is_within"),
    )
    totals = {
        f"{status}{i}": expr(
            f"zeroifnull(sum(if(radius = {i} AND {predicate}, weight, 0)))"
        )
        for i in radius_indexes
        for status, predicate in (("within", "is_within"), ("open", "NOT is_within"))
    }
    return checkpoint_with_metrics(classified, **totals)


def _sample_pairs(
    pairs: DataFrame, confirmed_counts: Sequence[float], seed: int
) -> DataFrame:
    """Keep high-weight cube pairs and sample the rest with inverse probability weighting."""
    weight_threshold = lit(
        [max(count * SAMPLING_FRACTION, 1.0) for count in confirmed_counts]
    )[col("radius")]
    probability = least(col("weight") / weight_threshold, lit(1.0))
    pair_keys = ("radius", "left_parent", "right_parent")
    uniform_hash = xxhash64(*pair_keys, lit(seed)) / 2.0**64 + 0.5
    scale = (col("scale") / probability).alias("scale")
    return cut_lineage(
        pairs.filter(uniform_hash <= probability).select(*pair_keys, scale)
    )


def _refine_pairs(pairs: DataFrame, points: DataFrame, level: int) -> DataFrame:
    """Expand unresolved cube pairs into child cube pairs, counting only the points they contain."""
    parent_exprs = (
        f"struct('{side}' AS side, {side}_parent AS parent)" for side in _SIDES
    )
    parents = pairs.select("radius", inline(array(*map(expr, parent_exprs)))).distinct()
    points = points.withColumn("parent", _cube_key(level - 1))
    parent_key = struct(
        *(floor(col(i) / _BRANCHING_FACTOR).alias(i) for i in CUBE_COLUMNS)
    )
    for side, cubes in zip(
        _SIDES, _aggregate_cubes(balanced_join(points, parents, parents.columns), level)
    ):
        children = cubes.for_join.select("*", f"{side}.key.*").withColumn(
            f"{side}_parent", parent_key
        )
        pairs = pairs.drop("reach").join(
            children.drop(*CUBE_COLUMNS), ["radius", f"{side}_parent"]
        )
    return pairs
