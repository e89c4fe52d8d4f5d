"""Queries that run each operator with production settings on a full table in a corpus directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic)
for a subset of them, ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    crc32,
    length,
    lower,
    lpad,
    regexp_extract,
    sha2,
)

from aerostrata.llm.chat_threads import thread_messages
from aerostrata.llm.documents import document_key
from aerostrata.llm.exact_dedup import find_exact_duplicates, normalise_text
from aerostrata.llm.html_extraction import extract_articles
from aerostrata.llm.language_id import train_language_model, predict_language
from aerostrata.llm.lm_scoring import cross_entropy_difference, train_bigram_models
from aerostrata.llm.mixing import allocate_copies, weight_round_robin
from aerostrata.llm.packing import pack, build_chunk_index
from aerostrata.llm.quality import assess_quality, fit_log_ratios
from aerostrata.llm.salting import salted_join
from aerostrata.llm.simhash import find_near_duplicates
from aerostrata.llm.text import url_path
from aerostrata.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from aerostrata.scratch import checkpoint_with_metrics

SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
# Language identification is evaluated on one of four folds and trained on the others.
FOLDS, HELD_OUT_FOLD = 4, 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical id after exact deduplication and its normalised text's SHA-256."""
    docs = read_table(spark, data_dir, "documents")
    digests = docs.select(
        document_key(), sha2(normalise_text("text"), 256).alias("text_sha256")
    )
    groups = find_exact_duplicates(docs).join(digests.distinct().hint("merge"), "doc")
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its character count."""
    articles = extract_articles(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return articles.select("page_id", "url", "text", n_chars, "template_blocks")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the size of the corpus."""
    allocations = allocate_copies(
        read_table(spark, data_dir, "documents"), weight_round_robin(SOURCE_WEIGHTS)
    )
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by ``URL_RULES``, falling back to its path template.

    The last number in a page's path is the id of the document it displays. The page inherits that
    document's label, if any.
    """
    doc_id = regexp_extract(url_path("url"), r"(?<!\d)(\d++)\D*+$", 1).try_cast("long")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    labelled_pages = salted_join(
        pages, _read_quality_labels(spark, data_dir), ["doc_id"], "page_id", "left"
    )
    return classify_urls(labelled_pages, URL_RULES)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans with a model trained without the ``held_out`` fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    is_held_out = fold.eqNullSafe(HELD_OUT_FOLD)
    prediction = predict_language(
        "text", train_language_model(docs.filter(~is_held_out))
    )
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


def threaded_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages in reply order, stripped of quotes and formatted for training."""
    return thread_messages(read_table(spark, data_dir, "conversations"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into training sequences of power-of-two length and return the chunk index."""
    return build_chunk_index(pack(read_table(spark, data_dir, "documents")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate cluster."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by the cross-entropy difference between the trusted and full-corpus models."""
    docs = read_table(spark, data_dir, "documents")
    return cross_entropy_difference(
        docs, train_bigram_models(_read_trusted_documents(spark, data_dir), docs)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, trusted-to-raw log-ratio and filter decision."""
    docs = read_table(spark, data_dir, "documents")
    return assess_quality(
        docs, fit_log_ratios(_read_trusted_documents(spark, data_dir), docs)
    )


def _read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an ``is_good`` flag per labelled document: good quality and not labelled toxic."""
    is_good = (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    labels = read_table(spark, data_dir, "labels")
    return labels.groupBy("doc_id").agg(bool_and(is_good).alias("is_good"))


def _read_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    trusted_ids = checkpoint_with_metrics(
        _read_quality_labels(spark, data_dir).filter("is_good").select("doc_id")
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.join(trusted_ids.for_join, "doc_id", "left_semi")
