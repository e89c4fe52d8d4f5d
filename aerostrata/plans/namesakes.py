"""Entity resolution for distinct airports or obstacles that share a name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, struct

from aerostrata.feeds import AIRPORTS, OBSTACLES, Feed
from aerostrata.functions.sphere import POSITION_COLUMNS, is_valid_position
from aerostrata.layers.processed import cast_fields
from aerostrata.layers.records import (
    RECORD_ORDER,
    decode_messages,
    extract_named_records,
)
from aerostrata.operators.grouped import union_labelled
from aerostrata.operators.ordered import with_running_aggregates
from aerostrata.operators.point_clusters import single_linkage_clusters
from aerostrata.scratch import cut_lineage
from aerostrata.session import parallel_map
from aerostrata.sources.store import Store
from aerostrata.sources.tables import read_messages


def resolve_namesakes(messages: DataFrame, feed: Feed, link_km: float) -> DataFrame:
    """Return one row per feature, using single-linkage clustering of records with the same name.

    Records under ``link_km`` apart are linked. They are first aggregated to one row per name and
    position, so resent records add no clustering cost.
    """
    fields = ("country", "type", *feed.position)
    records = cast_fields(
        extract_named_records(decode_messages(messages), fields), feed
    ).filter(is_valid_position())
    locations = cut_lineage(
        records.distinct()
        .groupBy("name", *POSITION_COLUMNS)
        .agg(
            F.min(struct(*RECORD_ORDER)).alias("earliest"),
            F.max(struct(*RECORD_ORDER, "country", "type", *POSITION_COLUMNS)).alias(
                "latest"
            ),
            count("*").alias("records"),
        )
    )
    # Use each location's earliest record as its unique key, and hash the name as it may be long.
    points = locations.select(
        "earliest", sha2("name", 256).alias("namesake"), *POSITION_COLUMNS
    )
    features = (
        locations.join(
            single_linkage_clusters(points, "earliest", link_km, on=["namesake"]),
            "earliest",
        )
        .groupBy("name", "cluster")
        .agg(
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
            F.sum("records").alias("records"),
        )
    )
    return with_running_aggregates(
        features, ["name"], ["earliest"], sums={"older": lit(1)}
    ).select(
        "name",
        (col("older") + 1).alias("feature_no"),
        *(f"latest.{field}" for field in ("country", "type", *POSITION_COLUMNS)),
        col("latest.msg_time").alias("last_seen"),
        "records",
    )


def namesake_resolution(
    spark: SparkSession, data_dir: str, output: str | None = None, link_km: float = 0.2
) -> DataFrame:
    """Write the current airports and obstacles, keeping distinct features with the same name separate.

    The processed layer deduplicates by name, so it drops all but one of them. Here each feature
    gets a row in ``<feed>_features``, numbered oldest first within its name, with attributes from
    its latest record. A position jump of ``link_km`` or more counts as a separate feature.
    """

    def resolve_and_write(feed: Feed) -> DataFrame:
        features = resolve_namesakes(
            read_messages(spark, data_dir, feed), feed, link_km
        )
        return draft.replace(f"{feed.name}_features", features)

    feeds = (AIRPORTS, OBSTACLES)
    with Store(spark, output).release() as draft:
        feature_dfs = parallel_map(spark, resolve_and_write, feeds)
    return union_labelled(
        "feed", {feed.name: df for feed, df in zip(feeds, feature_dfs)}
    )
