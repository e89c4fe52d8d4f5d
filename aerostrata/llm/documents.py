"""Build document keys and apply keep/drop decisions to the source table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, struct, to_json, xxhash64

from aerostrata.llm.text import text_or_empty
from aerostrata.operators.grouped import top_n_per_key
from aerostrata.scratch import checkpoint_with_metrics


def document_key() -> Column:
    """Build the ``doc`` key from the id and a hash of the text. It is non-null and sorts by id.

    Rows with null or duplicate ids remain distinct documents unless their texts also match.
    """
    return struct("doc_id", xxhash64(text_or_empty("text")).alias("text_hash")).alias(
        "doc"
    )


def select_retained_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row, with all original columns, for each document marked as kept.

    ``decisions`` has the columns ``doc``, ``kept`` and ``repeats`` (the document's row count).
    Only dropped documents are joined back, so the texts are not shuffled if few are dropped.
    """
    exceptions = checkpoint_with_metrics(
        decisions.filter("NOT kept OR repeats > 1").select("doc", "kept", "repeats"),
        repeated=count_if(col("repeats") > 1),
    )
    keyed = docs.select(struct("*").alias("row"), document_key())
    if exceptions.metrics["repeated"]:
        keyed = top_n_per_key(keyed, ["doc"], [xxhash64(to_json("row"))], 1)
    dropped = exceptions.derive(lambda df: df.filter("NOT kept"))
    return keyed.join(dropped.for_join, "doc", "left_anti").select("row.*")
