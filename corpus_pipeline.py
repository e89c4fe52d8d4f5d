"""Five-stage pipeline that turns raw documents into training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and uses only ``docs``. Its output is materialized to
shared storage and read back by the next, so losing an executor only reruns current-stage tasks.

All stages but the last return input rows unchanged, preserving all columns regardless of name.
Null texts are treated as empty, long texts are never truncated, IDs and sources may be null, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from aerostrata.llm.exact_dedup import drop_exact_duplicates
from aerostrata.llm.language_id import filter_by_language_score, train_language_model
from aerostrata.llm.mixing import weight_round_robin, mix
from aerostrata.llm.packing import pack, build_chunk_index
from aerostrata.llm.queries import SOURCE_WEIGHTS, read_table
from aerostrata.llm.simhash import drop_near_duplicates
from aerostrata.scratch import write_scratch_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or no confidently identified language.

    The model is trained on rows with a ``lang`` label, but unlabelled rows can also pass the
    filter. Duplicate rows get the same result.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace. Keep the longest, breaking ties by smallest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights. Each row keeps its ID and appears up to three times."""
    return mix(docs, weight_round_robin(SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences and return them with token ``ids``."""
    return build_chunk_index(pack(docs), "ids")


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir))
    return docs
