"""Impute missing airport countries from coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, nullif, trim, upper, when

from aerostrata.feeds import AIRPORTS
from aerostrata.functions.sphere import POSITION_COLUMNS
from aerostrata.layers.documents import read_geolocated_documents
from aerostrata.models.holdout import (
    compute_holdout_metric,
    select_training_rows,
    with_split,
)
from aerostrata.operators.cell_tree import CellTree
from aerostrata.sources.store import Store


def airport_country_fill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each geolocated airport's country from its nearest neighbour in the training set.

    Writes ``airports_country_filled``, where ``is_filled`` flags imputed countries, and writes
    the holdout accuracy to ``airport_country_score``.
    """
    label = nullif(upper(trim("country")), lit(""))
    airports = read_geolocated_documents(spark, data_dir, AIRPORTS).withColumn(
        "label", label
    )
    airports = with_split(airports, "label")
    training = select_training_rows(airports).selectExpr(
        "doc_id AS known_id", "label AS predicted_country", *POSITION_COLUMNS
    )
    nearest = CellTree(training).nearest(
        airports.select("doc_id", *POSITION_COLUMNS), "doc_id", "known_id"
    )
    is_filled = isnull("label") & isnotnull("predicted_country")
    country = when(is_filled, col("predicted_country")).otherwise(col("country"))
    scored = airports.join(
        nearest.select("doc_id", "predicted_country"), "doc_id", "left"
    )
    imputed = scored.withColumns({"country": country, "is_filled": is_filled})
    with Store(spark, output).release() as release:
        stored = release.replace("airports_country_filled", imputed)
        is_correct = col("predicted_country") == col("label")
        release.replace(
            "airport_country_score",
            compute_holdout_metric(stored, "accuracy", is_correct),
        )
    return stored.select("doc_id", "label", "split", "predicted_country")
