"""Random forest classifier that predicts obstacle types from size and neighbourhood features."""

import uuid

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hypot,
    lit,
    nullif,
    struct,
    transform,
    try_divide,
    upper,
    when,
)

from aerostrata.feeds import OBSTACLES
from aerostrata.functions.sphere import grid_cell_id
from aerostrata.layers.documents import read_point_documents
from aerostrata.models.holdout import (
    compute_holdout_metric,
    select_training_rows,
    with_split,
)
from aerostrata.operators.balanced_join import with_group_aggregates
from aerostrata.scratch import cut_lineage
from aerostrata.session import shuffle_partitions
from aerostrata.sources.store import Draft, Release, Store

MODEL = "obstacle_type_model"
GRID_CELL_DEGREES = 0.05
# Sentinel for missing or out-of-range features. All retained values are greater than it.
_MISSING_VALUE = -100_000.0


def with_features(obstacles: DataFrame) -> DataFrame:
    """Add a ``features`` vector of obstacle size and per-grid-cell count, heights and spread.

    Neighbourhood statistics help separate types: wind farms have many obstacles of equal height,
    power lines are spread out, and masts are isolated.
    """
    grid_cell = struct(grid_cell_id(GRID_CELL_DEGREES).alias("number"))
    cell_aggregates = {
        "neighbours": count("square.number"),
        "lowest_m": F.min("height_m"),
        "highest_m": F.max("height_m"),
        "height_ratio": try_divide(F.min("height_m"), F.max("height_m")),
        "spread": hypot(
            *(F.max(axis) - F.min(axis) for axis in ("latitude", "longitude"))
        ),
    }
    enriched = with_group_aggregates(
        obstacles.withColumn("square", grid_cell),
        ["square"],
        *(aggregate.alias(name) for name, aggregate in cell_aggregates.items()),
    )
    spacing = try_divide("spread", col("neighbours") - 1)
    features = transform(
        array("height_m", "elevation_m", *cell_aggregates, spacing),
        lambda value: when(F.abs(value) < -_MISSING_VALUE, value).otherwise(
            _MISSING_VALUE
        ),
    )
    return enriched.select(
        *obstacles.columns, array_to_vector(features).alias("features")
    )


def train_type_model(training_df: DataFrame, draft: Draft) -> None:
    """Train on the ``features`` and ``label`` of all input rows and save the model to the draft."""
    indexer = StringIndexer(inputCol="label", outputCol="class").fit(training_df)
    labels = list(indexer.labels)
    model_dir = f"_models/{MODEL}/{uuid.uuid4().hex}"
    if len(labels) > 1:
        # Each class needs its own leaves, so use entropy for balanced splits, scale depth with the
        # class count (Spark's limit is 30), and sample enough features per node to split well.
        classifier = RandomForestClassifier(
            labelCol="class",
            numTrees=10,
            maxDepth=min(max(8, 2 * len(labels).bit_length()), 30),
            impurity="entropy",
            featureSubsetStrategy="0.75",
            seed=0,
        )
        classifier.fit(indexer.transform(training_df)).save(
            f"{draft.store.root}/{model_dir}"
        )
    draft.progress[MODEL] = {"labels": labels, "folder": model_dir}


def predict_types(obstacles: DataFrame, release: Release) -> DataFrame:
    """Add ``predicted_type`` by scoring ``features`` with the model saved in the release."""
    labels, model_dir = (release.progress[MODEL][key] for key in ("labels", "folder"))
    if len(labels) < 2:
        return obstacles.withColumn(
            "predicted_type", lit(min(labels, default=None)).cast("string")
        )
    model = RandomForestClassificationModel.load(f"{release.store.root}/{model_dir}")
    predicted_type = lit(labels)[col("prediction").cast("int")].alias("predicted_type")
    return model.transform(obstacles).select(*obstacles.columns, predicted_type)


def obstacle_type_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the classifier, then predict a type for every stored obstacle.

    Holdout accuracy is written to ``obstacle_type_score``.
    """
    documents = read_point_documents(spark, data_dir, OBSTACLES, "elevation", "height")
    labelled = documents.withColumn("label", nullif(upper("type"), lit("")))
    features_df = with_features(
        with_split(labelled, "label").drop("name", "country", "type")
    )
    # Bootstrap sampling depends on row position, so fix partitioning and order for reproducibility.
    obstacles = cut_lineage(
        features_df.select("doc_id", "label", "split", "features")
        .repartition(shuffle_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id")
    )
    with Store(spark, output).release() as draft:
        train_type_model(select_training_rows(obstacles), draft)
        predictions = predict_types(obstacles, draft).drop("features")
        stored = draft.replace("obstacle_type_suggestions", predictions)
        is_correct = col("predicted_type") == col("label")
        draft.replace(
            "obstacle_type_score",
            compute_holdout_metric(stored, "accuracy", is_correct),
        )
    return stored
