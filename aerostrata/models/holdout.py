"""Train/test split and holdout evaluation shared by all models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, isnull, when

# Labelled documents whose id is divisible by this value are held out for testing.
TEST_SPLIT_MODULUS = 5


def with_split(documents: DataFrame, label_col: str) -> DataFrame:
    """Add ``split``: 'unlabelled' for null labels, otherwise 'test' or 'train' by ``doc_id``."""
    labelled_split = when(col("doc_id") % TEST_SPLIT_MODULUS == 0, "test").otherwise(
        "train"
    )
    return documents.withColumn(
        "split", when(isnull(label_col), "unlabelled").otherwise(labelled_split)
    )


def select_training_rows(documents: DataFrame) -> DataFrame:
    """Return the training split. Models must be fitted only on these rows' labels."""
    return documents.filter(col("split") == "train")


def compute_holdout_metric(
    scored: DataFrame, metric_name: str, row_metric: Column
) -> DataFrame:
    """Return one row with the test split's row count and mean ``row_metric`` as ``metric_name``."""
    test_rows = scored.filter(col("split") == "test")
    return test_rows.agg(
        count("*").alias("test_rows"), avg(row_metric.cast("double")).alias(metric_name)
    )
