"""Estimate obstacle heights from their type and from nearby obstacles of the same type.

Turbines in one wind farm, or pylons on one line, have similar heights. The model is therefore a
lookup table of median heights at several grouping levels, and each obstacle gets the median of its
most specific available group. Medians minimise absolute error and are robust to unit errors.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    inline,
    least,
    lit,
    log,
    percentile,
    struct,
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
from aerostrata.operators.balanced_join import balanced_join
from aerostrata.scratch import cut_lineage
from aerostrata.sources.store import Release, Store

MODEL_NAME = "obstacle_height_model"
# Ordered from most to least specific.
GROUPING_LEVELS = {"type_nearby": ("kind", "square"), "type": ("kind",), "all": ()}
GRID_CELL_DEGREES = 0.1


def _group(level: str) -> Column:
    features = {"kind": upper("type"), "square": grid_cell_id(GRID_CELL_DEGREES)}
    key_fields = (
        when(lit(name in GROUPING_LEVELS[level]), features[name]).alias(name)
        for name in features
    )
    return struct(*key_fields)


def fit_heights(training: DataFrame) -> DataFrame:
    """Fit the model by computing the median ``height_m`` per ``level`` and ``group``."""
    # Binning heights in 1% steps keeps cardinality low, so exact medians need little memory.
    log_height_bin = F.round(least(log("height_m"), lit(700.0)), 2)
    groups = array(
        *(
            struct(lit(level).alias("level"), _group(level).alias("group"))
            for level in GROUPING_LEVELS
        )
    )
    bins = training.select(inline(groups), log_height_bin.alias("step")).groupBy(
        "level", "group", "step"
    )
    median = F.round(exp(percentile("step", 0.5, col("count"))), 4)
    return bins.count().groupBy("level", "group").agg(median.alias("median_m"))


def predict_heights(obstacles: DataFrame, release: Release) -> DataFrame:
    """Add ``predicted_m`` using the model stored in ``release``."""
    scored = obstacles
    for level in GROUPING_LEVELS:
        medians = release.read(MODEL_NAME, [level]).select(
            "group", col("median_m").alias(f"_{level}")
        )
        if GROUPING_LEVELS[level]:
            scored = balanced_join(
                scored.withColumn("group", _group(level)), medians, ["group"], "left"
            )
        else:
            scored = scored.withColumn(
                f"_{level}", medians.select(f"_{level}").scalar()
            )
    predicted = coalesce(*(f"_{level}" for level in GROUPING_LEVELS)).alias(
        "predicted_m"
    )
    return scored.select(*obstacles.columns, predicted)


def obstacle_height_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the height model, then predict the height of every stored obstacle.

    Writes the mean absolute error on the holdout set to ``obstacle_height_score``.
    """
    height = col("height_m")
    obstacles = read_point_documents(spark, data_dir, OBSTACLES, "height").drop(
        "name", "country"
    )
    obstacles = obstacles.withColumn("height_m", when(height > 0, height))
    obstacles = cut_lineage(with_split(obstacles, "height_m"))
    with Store(spark, output).release() as release:
        release.replace(
            MODEL_NAME,
            fit_heights(select_training_rows(obstacles)),
            slice_by=col("level"),
        )
        scored = predict_heights(obstacles, release).select(
            "doc_id", height, "split", "predicted_m"
        )
        stored = release.replace("obstacle_height_estimates", scored)
        error = F.abs(col("predicted_m") - height)
        release.replace(
            "obstacle_height_score",
            compute_holdout_metric(stored, "mean_error_m", error),
        )
    return stored
