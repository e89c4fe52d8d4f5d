"""Hierarchical spatial index for radius and nearest-neighbour searches over dense points.

A distance join enumerates every pair, which is quadratic in dense areas. Jobs that only count,
rank or select neighbours can use pre-aggregated cubes instead::

    tree = CellTree(obstacles, radius_km=5)
    max_heights = tree.members().groupBy(*BLOCK).agg(F.max("height_m").alias("height_m"))
    tree.blocks_within(airports, max_heights).groupBy("airport_id").max("height_m")

The tree is a table of nested cubes. Only dense cubes are subdivided, so its depth adapts to the
data. A search runs one join per level and expands a cube only if it can be neither included in
full nor pruned.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from aerostrata import limits
from aerostrata.functions.binding import add_codegen_barrier
from aerostrata.functions.sphere import (
    POSITION_COLUMNS,
    chord_to_km,
    km_to_chord,
    haversine_km,
    unit_vector,
)
from aerostrata.operators.balanced_join import balanced_join, repartition_evenly
from aerostrata.operators.cubes import (
    CENTRE_COLUMNS,
    CUBE_COLUMNS,
    EPSILON,
    VECTOR_COLUMNS,
    bounding_ball,
    chord_distance,
    explode_to_nearby_cubes,
    is_within,
    with_vector,
)
from aerostrata.operators.grouped import top_n_per_key
from aerostrata.scratch import Measured, cut_lineage, checkpoint_with_metrics

# A dense cube is subdivided into 2^2 parts along each axis.
BITS_PER_LEVEL = 2
# At this depth, cubes are about a centimetre wide even if the root encloses the whole Earth.
MAX_LEVELS = 15
# Preferred top-level cube width, clamped to TOP_SIDE_RADII multiples of the search radius. Wide
# cubes reduce the replication of probes to adjacent cubes in sparse areas.
TOP_SIDE_KM = 16.0
TOP_SIDE_RADII = (4, 64)

_SITE = ("_site_lat", "_site_lon")
# Key columns that identify a block. All are non-null.
BLOCK = ("_cube", *_SITE)


class CellTree:
    """Spatial index that groups points into nested *blocks* for searches within ``radius_km``.

    A block is a *site* (all points at one position) or a *part* (a child of a dense cube). The
    string column ``by`` partitions the index: points with different values never share a block,
    and a probe only matches points with the same value. Without a radius, searches are global.
    A ``fine`` tree takes longer to build but tests fewer individual sites at the search boundary.
    """

    def __init__(
        self,
        points: DataFrame,
        radius_km: float = float("inf"),
        by: str | None = None,
        fine: bool = False,
    ):
        self.radius_km = radius_km
        self._by = [by] if by else []
        self._reach = km_to_chord(radius_km) + EPSILON
        self._is_global = self._reach > 0.5
        min_side, max_side = (self._reach * factor for factor in TOP_SIDE_RADII)
        self._top_side = (
            2 + EPSILON
            if self._is_global
            else min(max(km_to_chord(TOP_SIDE_KM), min_side), max_side)
        )

        self._points = cut_lineage(with_vector(points))
        self.points = self._points.drop(*VECTOR_COLUMNS)
        default_leaf_sites = (
            limits.GLOBAL_LEAF_SITES if self._is_global else limits.RADIUS_LEAF_SITES
        )
        self._crowded = self._crowded_cubes(
            limits.FINE_LEAF_SITES if fine else default_leaf_sites
        )
        self.depth: int = self._crowded.metrics["depth"]
        self._parts = self._parts_of_crowded_cubes() if self.depth else None

    def members(self) -> DataFrame:
        """Return one row per point and containing block. Group by ``BLOCK`` to aggregate blocks."""
        if not self.depth:
            return self._at_sites()
        block_key = (_cube_block_key("_part"), lit(0.0), lit(0.0))
        return self._at_sites().union(
            self._in_parts().select(*block_key, *self.points.columns)
        )

    def blocks_within(
        self,
        probes: DataFrame,
        summary: DataFrame,
        ring_km: float | None = None,
        on: Sequence[str] = (),
    ) -> DataFrame:
        """Join each probe to the ``summary`` rows of the blocks within its search radius.

        A probe's blocks cover every point strictly within the radius exactly once, and no other
        points. ``distance_km`` is the distance to the site or to the centre of the part. If
        ``ring_km`` is set, that distance and all of the block's points fall in a single distance
        ring of that width. The ``on`` columns are additional equi-join keys.
        """
        min_distance, max_distance = _distance_bounds()
        is_contained = max_distance < km_to_chord(self.radius_km)
        if ring_km:
            is_contained &= floor(chord_to_km(min_distance) / ring_km) == floor(
                chord_to_km(max_distance) / ring_km
            )

        probe_vectors = with_vector(
            repartition_evenly(probes) if self.depth else probes
        )
        frontier = self._start(probe_vectors).withColumn(
            "_to_whole", lit(None).cast("double")
        )
        for level in range(self.depth):
            expanded = self._open(frontier, level, lit(self._reach))
            # Give fully contained parts their block key so that later levels do not expand them.
            cube_key = when(col("_is_whole"), _cube_block_key("_part")).otherwise(
                col("_cube")
            )
            frontier = add_codegen_barrier(
                expanded.withColumn("_is_whole", is_contained).select(
                    *probe_vectors.columns,
                    cube_key.alias("_cube"),
                    expr("if(_is_whole, _to_part, _to_whole) AS _to_whole"),
                )
            )

        site_distance = chord_distance(VECTOR_COLUMNS, CENTRE_COLUMNS)
        is_in_radius = is_within(
            site_distance, haversine_km(*POSITION_COLUMNS, *_SITE), self.radius_km
        )
        distance_km = chord_to_km(coalesce("_to_whole", site_distance))
        return (
            balanced_join(frontier, _with_centre(summary), ["_cube", *on])
            .filter(isnotnull("_to_whole") | is_in_radius)
            .select(
                *probes.columns,
                *summary.drop(*on).columns,
                distance_km.alias("distance_km"),
            )
        )

    def count_within(self, probes: DataFrame, *probe_keys: str) -> DataFrame:
        """Count the points strictly within the radius of each probe, omitting probes with none."""
        block_counts = self.members().groupBy(*BLOCK).count()
        matches = self.blocks_within(probes, block_counts)
        return matches.groupBy(*probe_keys).agg(F.sum("count").alias("count"))

    def nearest(
        self,
        probes: DataFrame,
        probe_id: str,
        point_id: str,
        count: int = 1,
        min_km: float = 0.0,
    ) -> DataFrame:
        """Join each probe to its ``count`` nearest points that are at least ``min_km`` away.

        Adds ``distance_km`` and the 1-based rank ``place``. Ties go to the lowest ``point_id``.

        The sites in a probe's own cube give an initial upper bound on the search distance. Each
        level tightens it using the maximum distance to any part that has enough points.
        """
        point_columns = self.points.drop(*POSITION_COLUMNS, *self._by).columns
        top_per_site = top_n_per_key(self._at_sites(), BLOCK, [point_id], count)
        sites = _with_centre(top_per_site.select(*BLOCK, *point_columns))

        min_distance, max_distance = _distance_bounds()
        has_enough_points = (col("_points") >= count) & (
            min_distance >= km_to_chord(min_km)
        )
        upper_bound = F.min(when(has_enough_points, max_distance)).over(
            Window.partitionBy(probe_id)
        )
        probe_vectors = repartition_evenly(with_vector(probes), probe_id)
        frontier = self._start(
            self._with_first_bound(probe_vectors, sites, count, min_km)
        )
        for level in range(self.depth):
            frontier = (
                self._open(frontier, level, col("_bound"))
                .select(*frontier.columns, "_to_part", "_radius", "_points")
                .withColumn("_bound", least("_bound", upper_bound))
                .filter(
                    (min_distance <= col("_bound"))
                    & ~(max_distance < km_to_chord(min_km)).eqNullSafe(True)
                )
                .select(*frontier.columns)
            )

        candidates = (
            balanced_join(frontier, sites, ["_cube"])
            .filter(chord_distance(VECTOR_COLUMNS, CENTRE_COLUMNS) <= col("_bound"))
            .select(
                *probes.columns,
                *point_columns,
                haversine_km(*POSITION_COLUMNS, *_SITE).alias("distance_km"),
            )
            .filter(
                (col("distance_km") >= min_km) & (col("distance_km") < self.radius_km)
            )
        )
        return top_n_per_key(candidates, [probe_id], ["distance_km", point_id], count)

    def _crowded_cubes(self, max_leaf_sites: int) -> Measured:
        """Find dense cubes to subdivide. Sampling affects the tree's shape, never query results."""
        fraction = min(limits.SAMPLED_ROWS / max_leaf_sites, 1.0)
        sample = (
            self._points.sample(fraction, seed=0)
            .select(*self._by, *VECTOR_COLUMNS)
            .distinct()
        )
        return checkpoint_with_metrics(
            self._in_levels(sample, MAX_LEVELS)
            .groupBy("_cube", "_level")
            .count()
            .filter(col("count") > max_leaf_sites * fraction)
            .select("_cube", col("_level").alias("_crowded_level")),
            depth=zeroifnull(F.max("_crowded_level") + 1),
        )

    def _parts_of_crowded_cubes(self) -> Measured:
        """Compute the point count and bounding ball of each ``_part`` of each dense ``_cube``."""
        parts = self._in_parts().groupBy("_part", "_cube", "_level")
        return checkpoint_with_metrics(
            parts.agg(F.count("*").alias("_points"), *bounding_ball()),
            **{
                f"at{level}": count_if(col("_level") == level)
                for level in range(self.depth)
            },
        )

    def _key(self, level: str, indexes: Sequence[str]) -> Column:
        return expr(f"concat_ws(' ', {', '.join([*indexes, level, *self._by])})")

    def _own_cube(self, level: str) -> Column:
        # Multiplying by a power of two is exact, so the cubes of all levels nest exactly.
        scale = f"{self._top_side!r}D * shiftleft(1L, {BITS_PER_LEVEL} * ({level}))"
        return self._key(
            level, [f"floor(({axis} + 1) / {scale})" for axis in VECTOR_COLUMNS]
        )

    def _in_levels(self, df: DataFrame, num_levels: int) -> DataFrame:
        """Replicate each row per ``_level`` and add its containing ``_cube`` at that level."""
        exploded = df.withColumn(
            "_level", expr(f"explode(sequence(0, {num_levels - 1}))")
        )
        return exploded.withColumn("_cube", self._own_cube("_level"))

    def _in_parts(self) -> DataFrame:
        """Return one row per point and containing dense ``_cube``, with its child ``_part``."""
        exploded = self._in_levels(self._points, self.depth)
        dense_points = balanced_join(exploded, self._crowded, ["_cube"]).drop(
            "_crowded_level"
        )
        return dense_points.withColumn("_part", self._own_cube("_level + 1"))

    def _at_sites(self) -> DataFrame:
        """Return each point with its site's ``BLOCK`` key: the leaf cube and the position."""
        leaves = self._points.select(
            self._own_cube("0").alias("_cube"), *self.points.columns
        )
        if self.depth:
            candidates = leaves.union(
                self._in_parts().select("_part", *self.points.columns)
            )
            flagged = balanced_join(candidates, self._crowded, ["_cube"], "left")
            leaves = flagged.filter(isnull("_crowded_level"))
        site_columns = (
            col(axis).alias(name) for axis, name in zip(POSITION_COLUMNS, _SITE)
        )
        return leaves.select("_cube", *site_columns, *self.points.columns)

    def _start(self, probe_vectors: DataFrame) -> DataFrame:
        """Pair each probe with every top-level ``_cube`` within its search range."""
        if self._is_global:
            return probe_vectors.withColumn("_cube", self._own_cube("0"))
        frontier = explode_to_nearby_cubes(probe_vectors, self._reach, self._top_side)
        return frontier.withColumn("_cube", self._key("0", CUBE_COLUMNS)).drop(
            *CUBE_COLUMNS
        )

    def _open(
        self, frontier: DataFrame, level: int, search_radius: Column
    ) -> DataFrame:
        """Expand each dense ``_cube`` at ``level`` into its parts within ``search_radius``.

        ``_to_part`` is the distance to a part's centre, or null for rows that were not expanded.
        """
        parts = self._parts
        if not parts.is_small:
            # Filter to this level: even in a huge tree, upper levels are small enough to broadcast.
            count = parts.metrics[f"at{level}"]
            level_df = parts.rows.filter(col("_level") == level)
            parts = replace(
                parts,
                rows=level_df,
                count=count,
                size=parts.size * count // parts.count,
            )
        expanded = balanced_join(frontier, parts, ["_cube"], "left").withColumns(
            {
                "_cube": coalesce("_part", "_cube"),
                "_to_part": chord_distance(VECTOR_COLUMNS, CENTRE_COLUMNS),
            }
        )
        return expanded.filter(_distance_bounds()[0] <= search_radius)

    def _with_first_bound(
        self, probe_vectors: DataFrame, sites: Measured, count: int, min_km: float
    ) -> DataFrame:
        """Add an initial ``_bound`` covering ``count`` eligible sites in each probe's own cube.

        Sites are hashed into ``count`` buckets so that per-bucket minimums replace a sort. The
        bound falls back to the search radius if any bucket is empty.
        """
        distance = chord_distance(VECTOR_COLUMNS, CENTRE_COLUMNS)
        candidates = balanced_join(
            self._in_levels(probe_vectors, self.depth + 1), sites, ["_cube"], "left"
        )
        candidates = candidates.select(
            *probe_vectors.columns,
            when(
                greatest(distance - EPSILON, lit(0.0)) >= km_to_chord(min_km), distance
            ).alias("_length"),
            pmod(xxhash64(*_SITE), lit(count)).alias("_class"),
        )
        bucket_mins = (
            expr(f"min(if(_class = {bucket}, _length, NULL))")
            for bucket in range(count)
        )
        bounds = (
            least(bucket_min + EPSILON, lit(self._reach)) for bucket_min in bucket_mins
        )
        return candidates.groupBy(*probe_vectors.columns).agg(
            greatest(*bounds, lit(0.0)).alias("_bound")
        )


def _cube_block_key(cube_col: str) -> Column:
    """Return the block key for an entire cube. The unprefixed key refers to its sites."""
    return concat(lit("*"), cube_col)


def _distance_bounds() -> tuple[Column, Column]:
    """Return (lower, upper) distance bounds from a probe to a part, or (0, null) without one."""
    margin = col("_radius") + EPSILON
    return greatest(col("_to_part") - margin, lit(0.0)), col("_to_part") + margin


def _with_centre(summary: DataFrame) -> Measured:
    return checkpoint_with_metrics(
        summary.withColumns(dict(zip(CENTRE_COLUMNS, unit_vector(*_SITE))))
    )
