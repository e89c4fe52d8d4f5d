"""Cluster airports into compact regions using k-means on unit vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, expr, max_by, struct

from aerostrata.feeds import AIRPORTS
from aerostrata.functions.sphere import POSITION_COLUMNS, vector_to_lat_lon
from aerostrata.layers.documents import read_geolocated_documents
from aerostrata.operators.cubes import VECTOR_COLUMNS, with_vector
from aerostrata.scratch import cut_lineage, checkpoint_with_metrics
from aerostrata.sources.store import Store

# Refinement has converged when at most this fraction of points would be reassigned.
CONVERGENCE_THRESHOLD = 0.01
MOST_REFINEMENTS = 200


def _nearest_centroid(centroids: list) -> Column:
    """Return a struct of the nearest centroid's squared distance and ``region`` index."""

    def candidate_sql(region: int, centroid) -> str:
        squared_diffs = (
            f"pow({axis} - ({float(value)!r}D), 2)"
            for axis, value in zip(VECTOR_COLUMNS, centroid)
        )
        return f"struct({' + '.join(squared_diffs)} AS gap, {region} AS region)"

    return expr(
        f"array_min(array({', '.join(map(candidate_sql, range(len(centroids)), centroids))}))"
    )


def fit_regions(points: DataFrame, count: int) -> Column:
    """Fit ``count`` non-empty clusters on ``VECTOR_COLUMNS`` and return the assignment expression.

    If there are at most ``count`` distinct positions, each becomes its own region. Raises
    ``RuntimeError`` if clustering does not converge.
    """
    features = array_to_vector(array(*map(F.min, VECTOR_COLUMNS))).alias("features")
    sites = checkpoint_with_metrics(
        points.groupBy(*POSITION_COLUMNS).agg(features, F.count("*").alias("weight"))
    )
    if sites.count <= count:
        return struct(*POSITION_COLUMNS)
    kmeans = KMeans(k=count, maxIter=10, tol=0.0, seed=0, weightCol="weight")
    centroids = kmeans.fit(sites.rows).clusterCenters()

    # Run Lloyd iterations until convergence, reseeding empty clusters with the farthest point.
    for _ in range(MOST_REFINEMENTS):
        region = _nearest_centroid(centroids)["region"]
        new_centroids = [
            row[1:]
            for row in sorted(points.groupBy(region).avg(*VECTOR_COLUMNS).collect())
        ]
        is_reassigned = (_nearest_centroid(new_centroids)["region"] != region).cast(
            "double"
        )
        farthest_point = max_by(
            array(*VECTOR_COLUMNS), _nearest_centroid(new_centroids)["gap"]
        )
        reassigned_fraction, outlier = points.agg(
            avg(is_reassigned), farthest_point
        ).first()
        if len(new_centroids) == count and reassigned_fraction <= CONVERGENCE_THRESHOLD:
            return region
        centroids = (new_centroids + [outlier])[:count]
    raise RuntimeError(f"{count} regions did not settle in {MOST_REFINEMENTS} passes")


def airport_map_regions(
    spark: SparkSession, data_dir: str, output: str | None = None, count: int = 12
) -> DataFrame:
    """Cluster geolocated airports into regions for preset map views and store the centroids.

    Each region is identified by its minimum ``doc_id`` and may cross the antimeridian.
    """
    airports = read_geolocated_documents(spark, data_dir, AIRPORTS).select(
        "doc_id", *POSITION_COLUMNS
    )
    points = cut_lineage(with_vector(airports))
    assignments = points.withColumn("region", fit_regions(points, count))
    latitude, longitude = vector_to_lat_lon(*map(avg, VECTOR_COLUMNS))
    regions = assignments.groupBy("region").agg(
        F.min("doc_id").alias("region_id"),
        latitude.alias("centre_lat"),
        longitude.alias("centre_lon"),
        F.count("*").alias("airports"),
    )
    # Safe to broadcast: there are at most ``count`` regions.
    stored = broadcast(Store(spark, output).replace("airport_regions", regions))
    return assignments.join(stored, "region").select(
        "doc_id", "region_id", "centre_lat", "centre_lon"
    )
