"""Reports on the processed airports and the features paired with them in the gold datasets.

Dense areas produce very many pairs, so the reports avoid materializing them where possible.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_distinct,
    explode,
    grouping_id,
    levenshtein,
    lit,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from aerostrata.feeds import AIRPORTS, Feed
from aerostrata.functions.sphere import POSITION_COLUMNS, is_valid_position
from aerostrata.kernels.text import deletion_hashes, fold_names
from aerostrata.layers.gold import (
    AIRPORT_AIRSPACES,
    GOLD_DATASETS,
    ProximityDataset,
    get_current_locations,
)
from aerostrata.layers.processed import get_current_features
from aerostrata.operators.balanced_join import balanced_join, with_group_aggregates
from aerostrata.operators.cell_tree import BLOCK, CellTree
from aerostrata.operators.components import connected_components
from aerostrata.operators.distance_join import distance_join
from aerostrata.operators.grouped import union_labelled
from aerostrata.scratch import cut_lineage
from aerostrata.session import parallel_map, run_concurrently
from aerostrata.sources.tables import read_messages


def _places(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's current locations, renaming ``name`` to ``airport_name``, ``airspace_name``, etc."""
    locations = get_current_locations(read_messages(spark, data_dir, feed), feed)
    return locations.withColumnRenamed("name", f"{feed.feature}_name")


def _load_airports_and_trees(
    spark: SparkSession, data_dir: str, datasets: Sequence[ProximityDataset]
) -> list:
    """Return the current airports, followed by a ``CellTree`` for each gold dataset's other feed."""

    def build_tree(dataset: ProximityDataset) -> CellTree:
        other_locations = _places(spark, data_dir, dataset.other)
        return CellTree(
            other_locations.select(dataset.other_name, *POSITION_COLUMNS),
            dataset.radius_km,
        )

    airports, trees = run_concurrently(
        spark,
        lambda: cut_lineage(_places(spark, data_dir, AIRPORTS)),
        lambda: parallel_map(spark, build_tree, datasets),
    )
    return [airports, *trees]


def airport_proximity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one dashboard row per airport with nearby airspace and obstacle counts and the nearest of each.

    Nearby means paired in the gold datasets. An airport without pairs gets counts of 0 and nulls
    for the nearest feature. Distance ties are broken by ascending name.
    """
    airports, *trees = _load_airports_and_trees(spark, data_dir, GOLD_DATASETS)
    query_points = airports.select("airport_name", *POSITION_COLUMNS)

    def summarise_nearby(dataset: ProximityDataset) -> DataFrame:
        tree = trees[GOLD_DATASETS.index(dataset)]
        counts, nearest = run_concurrently(
            spark,
            lambda: tree.count_within(query_points, "airport_name"),
            lambda: tree.nearest(query_points, "airport_name", dataset.other_name),
        )
        return counts.join(nearest, "airport_name").select(
            "airport_name",
            col("count").alias(dataset.other.name),
            col(dataset.other_name).alias(f"nearest_{dataset.other.feature}"),
            col("distance_km").alias(f"{dataset.other.feature}_km"),
        )

    profile = airports.select("airport_name", "country")
    for summary in parallel_map(spark, summarise_nearby, GOLD_DATASETS):
        profile = profile.join(summary, "airport_name", "left")
    return profile.fillna(0, [dataset.other.name for dataset in GOLD_DATASETS])


def airports_without_airspace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airports missing from ``airport_airspaces``, with reason 'no_position' or 'none_in_range'."""
    airports, tree = _load_airports_and_trees(spark, data_dir, [AIRPORT_AIRSPACES])
    matched = tree.count_within(airports, "airport_name")
    reason = (
        when(is_valid_position(), "none_in_range")
        .otherwise("no_position")
        .alias("reason")
    )
    return airports.join(matched, "airport_name", "anti").select(
        "airport_name", "country", reason
    )


def proximity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both gold datasets by country and type, by country, by type, and overall.

    ``level`` identifies a row's grouping set, since a null country or type is also a valid group.
    ``airports`` is an exact count of distinct names.
    """
    airports = cut_lineage(_places(spark, data_dir, AIRPORTS).drop("type"))

    def build_weighted_pairs(dataset: ProximityDataset) -> DataFrame:
        # The mean needs every distance, but features with the same type and position have the
        # same distances, so they can be pre-aggregated.
        other_locations = _places(spark, data_dir, dataset.other).withColumnRenamed(
            "type", "other_type"
        )
        location_counts = other_locations.groupBy(
            "other_type", *POSITION_COLUMNS
        ).count()
        return distance_join(airports, location_counts, dataset.radius_km)

    names = [dataset.name for dataset in GOLD_DATASETS]
    group_cols = ("dataset", "country", "other_type")
    # Pre-aggregate to one row per airport and type before expanding into the four grouping sets.
    per_airport = (
        union_labelled(
            "dataset",
            dict(zip(names, parallel_map(spark, build_weighted_pairs, GOLD_DATASETS))),
        )
        .groupBy(*group_cols, "airport_name")
        .agg(
            F.sum("count").alias("pairs"),
            F.min("distance_km").alias("min_km"),
            F.sum(col("distance_km") * col("count")).alias("sum_km"),
        )
    )
    level = lit(["country_type", "country", "type", "all"])[grouping_id().cast("int")]
    grouping_sets = [
        group_cols,
        ("dataset", "country"),
        ("dataset", "other_type"),
        ("dataset",),
    ]
    summary = per_airport.groupingSets(grouping_sets, *group_cols).agg(
        level.alias("level"),
        F.sum("pairs").alias("pairs"),
        count_distinct("airport_name").alias("airports"),
        F.min("min_km").alias("min_km"),
        (F.sum("sum_km") / F.sum("pairs")).alias("mean_km"),
    )
    return summary.select("dataset", "level", *summary.drop("dataset", "level").columns)


def airport_airspace_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into terminal areas: connected components linked by shared airspaces.

    The group name is its minimum airport name. An airport without airspaces forms its own group.
    """
    airports, tree = _load_airports_and_trees(spark, data_dir, [AIRPORT_AIRSPACES])
    airspace_blocks = cut_lineage(tree.members().select(*BLOCK, "airspace_name"))
    blocks_in_range = tree.blocks_within(
        airports, airspace_blocks.select(*BLOCK).distinct()
    )

    # Represent each block by the minimum airport name in range (``host``) and each airspace by the
    # minimum host of its blocks (``owner``), so that the graph only needs airport nodes.
    airport_blocks = with_group_aggregates(
        blocks_in_range.select(*BLOCK, "airport_name"),
        BLOCK,
        F.min("airport_name").alias("host"),
    )
    block_hosts = airport_blocks.filter("airport_name = host").select(*BLOCK, "host")
    airspace_hosts = (
        balanced_join(airspace_blocks, block_hosts, BLOCK)
        .select("airspace_name", "host")
        .distinct()
    )
    # An airspace is in at most one block per tree level, so each window partition is tiny.
    owner = F.min("host").over(Window.partitionBy("airspace_name"))
    host_owner_edges = cut_lineage(airspace_hosts.select("host", owner.alias("owner")))
    edges = (
        airport_blocks.select("airport_name", "host")
        .union(host_owner_edges)
        .toDF("src", "dst")
    )
    components = connected_components(edges.filter("src != dst").distinct())

    airspace_counts = (
        host_owner_edges.filter("host = owner")
        .groupBy(col("owner").alias("node"))
        .count()
    )
    airport_components = (
        airports.select(col("airport_name").alias("node"))
        .join(components, "node", "left")
        .join(airspace_counts, "node", "left")
        .selectExpr("node AS airport_name", "coalesce(root, node) AS root", "count")
    )
    return with_group_aggregates(
        airport_components,
        ["root"],
        F.min("airport_name").alias("group_name"),
        count("*").alias("airports"),
        zeroifnull(F.sum("count")).alias("airspaces"),
    ).select("airport_name", "group_name", "airports", "airspaces")


def find_name_variants(features: DataFrame, radius_km: float) -> DataFrame:
    """Find feature pairs under ``radius_km`` apart whose normalised names differ by at most one edit.

    Uses symmetric delete matching: two such names become equal after deleting at most one
    character from each. Adding these deletion variants to the join key avoids an all-pairs name
    comparison in dense areas. The join carries variant hashes and feature IDs instead of strings,
    so its cost is linear in name length. Names are joined back only for the candidate pairs.
    """
    normalised_name = arrow_udf(fold_names, "string")("name").alias("folded")
    named_features = cut_lineage(
        features.filter(is_valid_position()).select(
            monotonically_increasing_id().alias("no"),
            "name",
            normalised_name,
            *POSITION_COLUMNS,
        )
    ).filter(col("folded") != "")
    variant_hash = explode(arrow_udf(deletion_hashes, "array<bigint>")("folded"))
    left, right = (
        named_features.select(
            col("no").alias(f"no_{side}"),
            *POSITION_COLUMNS,
            variant_hash.alias("shortened"),
        )
        for side in "ab"
    )
    pairs = (
        distance_join(left, right, radius_km, on=["shortened"], cube_radii=32)
        .filter("no_a != no_b")
        .select("no_a", "no_b", "distance_km")
        .distinct()
    )
    for side in "ab":
        name_lookup = named_features.select(
            [col(c).alias(f"{c}_{side}") for c in ("no", "name", "folded")]
        )
        pairs = balanced_join(pairs, name_lookup, [f"no_{side}"])
    return (
        pairs.filter(col("name_a") < col("name_b"))
        .withColumn("edits", levenshtein("folded_a", "folded_b", 1))
        .filter(col("edits") >= 0)
        .select("name_a", "name_b", "edits", "distance_km")
    )


def airport_name_variants(
    spark: SparkSession, data_dir: str, radius_km: float = 5.0
) -> DataFrame:
    """Find current airports that are duplicated under different spellings.

    The processed layer matches names exactly, so it treats each spelling as a separate airport.
    This report ignores case, spacing, punctuation and accents, and ``edits`` is 0 or 1.
    """
    messages = read_messages(spark, data_dir, AIRPORTS)
    return find_name_variants(
        get_current_features(messages, AIRPORTS, AIRPORTS.position), radius_km
    )
