"""Multi-source shortest paths with a maximum leg (edge) length.

The edge list is never materialised. Points are partitioned into tiles of bounded size. In each
iteration, the frontier (points whose routes just improved) sends candidate routes, or ``offers``,
to the tiles in range, and each tile propagates them through its own points. The iteration count
therefore equals the number of tiles a route crosses, unreachable areas cost nothing, and only
improved routes are written.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from aerostrata import limits
from aerostrata.functions.sphere import EARTH_RADIUS_KM, POSITION_COLUMNS, km_to_chord
from aerostrata.kernels.graphs import improved_routes
from aerostrata.operators.balanced_join import balanced_join, repartition_evenly
from aerostrata.operators.cubes import (
    CENTRE_COLUMNS,
    CUBE_COLUMNS,
    EPSILON,
    VECTOR_COLUMNS,
    bounding_ball,
    chord_distance,
    explode_to_nearby_cubes,
    containing_cube,
    with_vector,
)
from aerostrata.operators.grouped import union_all
from aerostrata.operators.ordered import with_row_index
from aerostrata.scratch import Measured, checkpoint_with_metrics, write_scratch_table

# Vector of the predecessor of a route's last point.
_VIA_COLUMNS = ("via_x", "via_y", "via_z")
_ROUTE_SCHEMA = "tile long, by_legs boolean, node long, " + ", ".join(
    f"{name} double" for name in ("cost", *VECTOR_COLUMNS, *_VIA_COLUMNS)
)


def shortest_routes(sources: DataFrame, targets: DataFrame, leg_km: float) -> DataFrame:
    """Return the minimum ``legs`` and ``km`` to each reachable ``node``, minimised independently.

    Both inputs need a ``node`` and a position. ``sources`` also provides its own final ``legs``
    and ``km``. A leg connects any two points strictly less than ``leg_km`` apart.
    """
    points = _assign_tiles(with_vector(union_all([sources, targets])))
    chord_radius = km_to_chord(leg_km) + EPSILON
    target_bounds = checkpoint_with_metrics(
        points.filter(isnull("km"))
        .withColumns(containing_cube(2 * chord_radius))
        .groupBy("tile", *CUBE_COLUMNS)
        .agg(*bounding_ball())
    )
    # Search both metrics at once, using separate rows with their own ``cost`` for each.
    cost = when(col("by_legs"), col("legs")).otherwise(col("km"))
    frontier = (
        points.filter(isnotnull("km"))
        .withColumn("by_legs", explode(lit([True, False])))
        .select("tile", "by_legs", "node", cost.alias("cost"), *VECTOR_COLUMNS)
        .withColumns(dict.fromkeys(_VIA_COLUMNS, lit(None).cast("double")))
    )
    route_dfs = [frontier]
    while not frontier.isEmpty():
        offers = checkpoint_with_metrics(
            _expand_frontier(frontier, target_bounds, chord_radius)
        )
        if not offers.count:
            break
        frontier = write_scratch_table(
            _improvements(offers.rows, points, union_all(route_dfs), leg_km)
        )
        route_dfs.append(frontier)

    min_legs, min_km = (
        F.min(when(col("by_legs") == by_legs, col("cost"))) for by_legs in (True, False)
    )
    return (
        union_all(route_dfs)
        .groupBy("node")
        .agg(min_legs.cast("int").alias("legs"), min_km.alias("km"))
    )


def _assign_tiles(points: DataFrame) -> DataFrame:
    """Add a ``tile`` ID that groups nearby points. Sources and targets never share a tile."""
    nested_cubes = (
        index
        for level in range(1, 9)
        for index in containing_cube(4.0**-level).values()
    )
    keyed = points.withColumns(
        {"is_start": isnotnull("km"), "place": array(*nested_cubes)}
    )
    indexed, _ = with_row_index(
        keyed.drop(*POSITION_COLUMNS), ["is_start", "place", "node"]
    )
    tile = expr(f"2 * (row_index DIV {limits.TILE_ROWS}) + int(is_start)")
    return write_scratch_table(
        indexed.select(tile.alias("tile"), "node", "legs", "km", *VECTOR_COLUMNS)
    )


def _expand_frontier(
    frontier: DataFrame, target_bounds: Measured, chord_radius: float
) -> DataFrame:
    """Replicate each frontier route to every other ``tile`` whose routes it may improve."""

    def distance_to_centre(vector: tuple[str, ...]) -> Column:
        return chord_distance(vector, CENTRE_COLUMNS)

    # A detour through this point cannot improve targets its predecessor reaches directly. Pruning
    # them avoids redundant candidate routes within dense areas.
    is_covered = (
        distance_to_centre(_VIA_COLUMNS) + col("_radius") < chord_radius - 2 * EPSILON
    )
    exploded = explode_to_nearby_cubes(
        frontier.withColumnRenamed("tile", "origin"), chord_radius, 2 * chord_radius
    )
    return (
        balanced_join(exploded, target_bounds, CUBE_COLUMNS)
        .filter((col("tile") != col("origin")) & ~is_covered.eqNullSafe(True))
        .filter(distance_to_centre(VECTOR_COLUMNS) - col("_radius") <= chord_radius)
        .select("tile", "by_legs", "origin", "cost", *VECTOR_COLUMNS)
        .distinct()
    )


def _improvements(
    offers: DataFrame, points: DataFrame, routes: DataFrame, leg_km: float
) -> DataFrame:
    """Return the routes improved by ``offers``, running one search per tile, metric and origin."""
    search_keys = ["tile", "by_legs"]
    active_tiles = offers.select(*search_keys).distinct()
    costs = (
        routes.join(active_tiles, search_keys)
        .groupBy(*search_keys, "node")
        .agg(F.min("cost").alias("cost"))
    )
    tiles = (
        points.join(active_tiles, "tile")
        .join(costs, [*search_keys, "node"], "left")
        .groupBy(*search_keys)
        .agg(collect_list(struct("node", "cost", *VECTOR_COLUMNS)).alias("points"))
    )
    grouped_offers = offers.groupBy(*search_keys, "origin").agg(
        collect_list(struct("cost", *VECTOR_COLUMNS)).alias("offers")
    )
    search_inputs = repartition_evenly(
        grouped_offers.join(tiles, search_keys), *search_keys, "origin"
    )
    improved = search_inputs.mapInArrow(
        partial(improved_routes, leg_km, EARTH_RADIUS_KM), _ROUTE_SCHEMA
    )
    best = F.min(struct("cost", *VECTOR_COLUMNS, *_VIA_COLUMNS)).alias("best")
    return (
        improved.groupBy(*search_keys, "node")
        .agg(best)
        .select(*search_keys, "node", "best.*")
    )
