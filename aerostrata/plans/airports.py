"""Spatial queries between stored airports, and between airports and nearby obstacles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, isnotnull

from aerostrata.feeds import AIRPORTS, INTERNATIONAL_AIRPORT_TYPE, OBSTACLES, Feed
from aerostrata.functions.sphere import POSITION_COLUMNS, haversine_km
from aerostrata.layers.documents import read_geolocated_documents
from aerostrata.operators.balanced_join import balanced_join
from aerostrata.operators.cell_tree import BLOCK, CellTree
from aerostrata.operators.cubes import with_vector
from aerostrata.operators.distance_join import distance_join
from aerostrata.operators.grouped import top_n_per_key
from aerostrata.operators.pair_counts import estimate_pairs
from aerostrata.operators.routes import shortest_routes
from aerostrata.scratch import cut_lineage, checkpoint_with_metrics
from aerostrata.session import parallel_map, create_literal_df
from aerostrata.sources.tables import read_documents


def _points(
    spark: SparkSession, data_dir: str, feed: Feed, *measures: str
) -> DataFrame:
    """Read the ``<feature>_id``, position and measures in metres of each geolocated document."""
    documents = read_geolocated_documents(spark, data_dir, feed, *measures)
    measure_cols = (f"{field}_m" for field in measures)
    return documents.select(
        col("doc_id").alias(f"{feed.feature}_id"), *POSITION_COLUMNS, *measure_cols
    )


def airport_neighbours(
    spark: SparkSession, data_dir: str, radius_km: float = 50.0
) -> DataFrame:
    """Return all pairs of stored airports strictly less than ``radius_km`` apart.

    Each pair appears once, with the lower id as ``doc_id_a``. Documents are not deduplicated by
    name or position.
    """
    airports = _points(spark, data_dir, AIRPORTS)
    left, right = (
        airports.withColumnRenamed("airport_id", f"doc_id_{suffix}") for suffix in "ab"
    )
    pairs = distance_join(left, right, radius_km).filter(
        col("doc_id_a") < col("doc_id_b")
    )
    return pairs.select("doc_id_a", "doc_id_b", "distance_km")


def airport_alternates(
    spark: SparkSession, data_dir: str, count: int = 3, min_km: float = 1.0
) -> DataFrame:
    """Return each airport's ``count`` nearest alternates for a diversion, with no distance limit.

    ``min_km`` excludes the airport itself and its duplicates. ``place`` is the 1-based rank, with
    ties broken by lowest id.
    """
    airports = _points(spark, data_dir, AIRPORTS)
    tree = CellTree(airports.withColumnRenamed("airport_id", "alternate_id"))
    nearest = tree.nearest(airports, "airport_id", "alternate_id", count, min_km)
    return nearest.select("airport_id", "place", "alternate_id", "distance_km")


def obstacle_nearest_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored obstacle to its nearest airport for reporting, with no distance limit.

    Ties are broken by lowest id. Obstacles without a valid position get nulls.
    """
    tree = CellTree(_points(spark, data_dir, AIRPORTS))
    nearest = tree.nearest(
        _points(spark, data_dir, OBSTACLES), "obstacle_id", "airport_id"
    )
    obstacles = read_documents(spark, data_dir, OBSTACLES).selectExpr(
        "doc_id AS obstacle_id"
    )
    assigned = obstacles.join(nearest, "obstacle_id", "left")
    return assigned.select("obstacle_id", "airport_id", "distance_km")


def airport_hub_routes(
    spark: SparkSession, data_dir: str, leg_km: float = 50.0
) -> DataFrame:
    """Return the minimum leg count and distance from each airport to an international hub.

    Both are null if no hub is reachable using legs shorter than ``leg_km``.
    """
    airports = cut_lineage(
        read_geolocated_documents(spark, data_dir, AIRPORTS).select(
            "doc_id",
            col("type").eqNullSafe(INTERNATIONAL_AIRPORT_TYPE).alias("is_hub"),
            *POSITION_COLUMNS,
        )
    )
    node_keys = ["is_hub", *POSITION_COLUMNS]
    nodes = cut_lineage(airports.groupBy(*node_keys).agg(F.min("doc_id").alias("node")))
    hubs, non_hubs = (
        nodes.filter(condition).drop("is_hub") for condition in ("is_hub", "NOT is_hub")
    )

    # A direct leg to the nearest hub is always the shortest route. Resolve those airports first
    # to avoid enumerating the many legs between them in dense areas.
    tree = CellTree(hubs.withColumnRenamed("node", "hub"), leg_km)
    direct_routes = cut_lineage(
        tree.nearest(non_hubs, "node", "hub").selectExpr(
            "node", *POSITION_COLUMNS, "1 AS legs", "distance_km AS km"
        )
    )
    routes = shortest_routes(
        direct_routes, non_hubs.join(direct_routes, "node", "anti"), leg_km
    )
    routes = routes.union(hubs.selectExpr("node", "0", "0D"))
    return balanced_join(
        airports, nodes.join(routes, "node"), node_keys, "left"
    ).selectExpr("doc_id", "legs AS min_legs", "km AS min_km")


def tallest_obstacles_per_airport(
    spark: SparkSession, data_dir: str, radius_km: float = 5.0, count: int = 3
) -> DataFrame:
    """Return the ``count`` tallest obstacles of known height within ``radius_km`` of each airport.

    ``place`` is the 1-based rank, with ties broken by lowest id. Unmatched airports are omitted.
    """
    obstacles = _points(spark, data_dir, OBSTACLES, "height").filter(
        isnotnull("height_m")
    )
    tree = CellTree(obstacles, radius_km)
    order_by = [desc("height_m"), "obstacle_id"]
    tallest_per_block = top_n_per_key(
        tree.members(), BLOCK, order_by, count
    ).selectExpr(
        *BLOCK, "obstacle_id", "height_m", "latitude AS lat", "longitude AS lon"
    )
    candidates = tree.blocks_within(
        _points(spark, data_dir, AIRPORTS), tallest_per_block
    )
    return top_n_per_key(candidates, ["airport_id"], order_by, count).select(
        "airport_id",
        "place",
        "obstacle_id",
        "height_m",
        haversine_km(*POSITION_COLUMNS, "lat", "lon").alias("distance_km"),
    )


def obstacle_distance_rings(
    spark: SparkSession, data_dir: str, rings: int = 15
) -> DataFrame:
    """Count the obstacles around each airport per 1 km ring, with a running total.

    The running total, ``obstacles_within``, helps with choosing a radius for the gold layer.
    Empty rings are omitted.
    """
    airports = cut_lineage(_points(spark, data_dir, AIRPORTS))
    tree = CellTree(_points(spark, data_dir, OBSTACLES, "height"), rings, fine=True)
    blocks = tree.members().groupBy(*BLOCK)
    block_stats = blocks.agg(
        F.count("*").alias("size"), F.max("height_m").alias("tallest")
    )
    ring_window = Window.partitionBy(*POSITION_COLUMNS).orderBy("ring_km")
    ring_stats = (
        tree.blocks_within(
            airports.select(*POSITION_COLUMNS).distinct(), block_stats, ring_km=1.0
        )
        .groupBy(*POSITION_COLUMNS, floor("distance_km").cast("int").alias("ring_km"))
        .agg(F.sum("size").alias("obstacles"), F.max("tallest").alias("max_height_m"))
        .withColumn("obstacles_within", F.sum("obstacles").over(ring_window))
    )
    return balanced_join(airports, ring_stats, POSITION_COLUMNS).select(
        "airport_id", "ring_km", "obstacles", "obstacles_within", "max_height_m"
    )


def obstacle_slope_breaches(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = 5.0,
    metres_per_km: float = 20.0,
) -> DataFrame:
    """Find obstacles that penetrate a nearby airport's clearance slope by more than 1 mm.

    The slope starts at the airport's elevation and models the clearance aircraft need to climb.
    ``excess_m`` is the height of the obstacle's top above it. Pairs with an unknown elevation or
    height are excluded.
    """
    airports = _points(spark, data_dir, AIRPORTS, "elevation").filter(
        isnotnull("elevation_m")
    )
    obstacles = _points(spark, data_dir, OBSTACLES, "elevation", "height").selectExpr(
        "obstacle_id", *POSITION_COLUMNS, "elevation_m + height_m AS top_m"
    )
    max_allowed_top_m = col("elevation_m") + col("distance_km") * metres_per_km
    return (
        distance_join(airports, obstacles.filter(isnotnull("top_m")), radius_km)
        .withColumn("excess_m", col("top_m") - max_allowed_top_m)
        .filter(col("excess_m") > 0.001)
        .select("airport_id", "obstacle_id", "distance_km", "top_m", "excess_m")
    )


def proximity_pair_estimate(
    spark: SparkSession,
    data_dir: str,
    radii_km: tuple[int, ...] = (5, 30, 100, 500, 10_000),
) -> DataFrame:
    """Estimate the airport-obstacle join cardinality for each radius before running the join.

    Points are clustered, so density does not predict the count. ``estimate_pairs`` is accurate to
    about 10% for any spatial distribution. The ``airports`` and ``obstacles`` counts are exact.
    """
    airports, obstacles = parallel_map(
        spark,
        lambda feed: checkpoint_with_metrics(
            with_vector(_points(spark, data_dir, feed))
        ),
        [AIRPORTS, OBSTACLES],
    )
    radii = sorted(set(radii_km))
    rows = []
    pair_count = 0
    for radius, estimate in zip(
        radii, estimate_pairs(airports.rows, obstacles.rows, radii)
    ):
        pair_count = min(
            max(pair_count, round(estimate)), airports.count * obstacles.count
        )
        rows.append((radius, airports.count, obstacles.count, pair_count))
    return create_literal_df(
        spark, rows, "radius_km int, airports bigint, obstacles bigint, pairs bigint"
    )
