"""Build training sequences by power-of-two decomposition.

Each document is split into as many maximum-length sequences as possible, and the remainder into one
sequence per set bit of its length, longest first. Sequences are bucketed by length, and each
training batch takes a fixed number of tokens from one bucket. There is no padding or truncation,
and no sequence crosses a document boundary.

Tokens are written once, directly to their buckets, and are never shuffled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    concat,
    count,
    crc32,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    substring,
    when,
)

from aerostrata.functions.binding import once
from aerostrata.llm.tokens import ID_BYTES, tokenize_documents
from aerostrata.scratch import new_scratch_path

MAX_LENGTH = 2048
EOS_TOKEN_ID = 1
BATCH_TOKENS = 256 * MAX_LENGTH


def pack(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_length: int = MAX_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
    batch_tokens: int = BATCH_TOKENS,
    folder: str | None = None,
) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``), append ``eos_token_id`` and split into sequences.

    Returns one row per sequence: ``sequence_id`` (contiguous from 0), ``length``, ``batch`` (batch
    index within the bucket), ``doc_id``, ``start`` (token offset within the document),
    ``doc_tokens`` and ``ids``. Buckets are written as ``length=<n>`` partitions under ``folder``,
    which must not exist yet and defaults to shared scratch storage. Sequences are numbered in
    input partition order, so shuffle the documents first to get randomized batches.

    Null or empty text yields only the EOS token, and long texts are not truncated. Every row is
    packed, so duplicate rows yield duplicate sequences with distinct sequence ids. Document ids may
    be null or non-unique. Other columns are ignored, and empty input returns an empty result.
    """
    if max_length < 1 or max_length.bit_count() != 1 or batch_tokens < max_length:
        raise ValueError(
            "max_length must be a power of two, and no more than batch_tokens"
        )
    ids_with_eos = concat("ids", lit(eos_token_id.to_bytes(ID_BYTES, "little")))
    tokenized_docs = tokenize_documents(docs, tokenizer_file).select(
        "doc_id", once(ids=ids_with_eos)
    )
    chunks = _split_into_chunks(tokenized_docs, max_length)
    return _bucket_by_length(
        chunks, folder or new_scratch_path(docs.sparkSession, "buckets")
    ).select(
        "sequence_id",
        "length",
        expr(f"place DIV ({batch_tokens} DIV length)").alias("batch"),
        "doc_id",
        "start",
        "doc_tokens",
        "ids",
    )


def build_chunk_index(sequences: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each document chunk's location, a checksum of its token ids and any ``extra_cols``.

    Each chunk is a whole sequence, so its ``offset`` in the sequence is always 0.
    """
    return sequences.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("long").alias("offset"),
        "batch",
        *extra_cols,
    )


def _split_into_chunks(tokenized_docs: DataFrame, max_length: int) -> DataFrame:
    n_tokens = col("doc_tokens")
    candidate_lengths = concat(
        array_repeat(lit(max_length), expr(f"int(doc_tokens DIV {max_length})")),
        lit([max_length >> shift for shift in range(1, max_length.bit_length() + 1)]),
    )
    length = col("length").cast("long")
    # A remainder chunk's offset is the document length with the chunk's bit and all lower bits cleared.
    start = when(length == max_length, col("number") * length).otherwise(
        n_tokens - n_tokens % (2 * length)
    )
    return (
        tokenized_docs.withColumn("doc_tokens", expr(f"length(ids) DIV {ID_BYTES}"))
        .select("*", posexplode(candidate_lengths).alias("number", "length"))
        .filter((length == max_length) | (n_tokens.bitwiseAND(length) > 0))
        .select(
            "doc_id",
            start.alias("start"),
            length.alias("length"),
            "doc_tokens",
            substring("ids", start * ID_BYTES + 1, length * ID_BYTES).alias("ids"),
        )
    )


def _bucket_by_length(chunks: DataFrame, folder: str) -> DataFrame:
    """Write chunks partitioned by length, then add ``place`` (index in the bucket) and ``sequence_id``."""
    # Sort so that chunks of the same length get consecutive ids within each partition.
    numbered_chunks = chunks.sortWithinPartitions(
        "length", "doc_id", "start"
    ).withColumns(
        {"task": spark_partition_id(), "serial": monotonically_increasing_id()}
    )
    numbered_chunks.write.partitionBy("length").parquet(folder)
    stored_chunks = chunks.sparkSession.read.schema(numbered_chunks.schema).parquet(
        folder
    )

    # One row per task and length, regardless of input size.
    id_ranges = stored_chunks.groupBy("length", "task").agg(
        F.min("serial").alias("first"), count("*").alias("pieces")
    )
    bucket_window = Window.partitionBy("length").orderBy("task")
    global_window = Window.orderBy(desc("length"), "task")
    range_end = col("first") + col("pieces")
    offsets = id_ranges.select(
        "length",
        "task",
        (F.sum("pieces").over(bucket_window) - range_end).alias("to_place"),
        (F.sum("pieces").over(global_window) - range_end).alias("to_id"),
    )
    return stored_chunks.join(broadcast(offsets), ["length", "task"]).selectExpr(
        "*", "serial + to_place AS place", "serial + to_id AS sequence_id"
    )
