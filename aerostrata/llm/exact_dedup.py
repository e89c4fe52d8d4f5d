"""Exact deduplication using deterministic block naming.

Each text is split into fixed-size blocks, which are sorted so that equal blocks get the same
integer id (the ``name`` column). Adjacent ids are paired and the pairs are assigned ids in the same
way, level by level, until one id remains. Two texts end with the same id at the same level if and
only if they are equal: hashes are only used to partition blocks, so collisions cannot merge texts.

The texts are shuffled once, and only built-in Spark operators are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    expr,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from aerostrata import limits
from aerostrata.functions.binding import once
from aerostrata.llm.documents import document_key, select_retained_documents
from aerostrata.llm.salting import with_group_aggregates
from aerostrata.llm.text import ASCII_WHITESPACE, replaced, text_or_empty
from aerostrata.operators.grouped import union_all
from aerostrata.scratch import write_scratch_table
from aerostrata.session import shuffle_partitions

BLOCK_BYTES = 4096
# Number of independently sorted buckets per task.
_BUCKETS_PER_TASK = 64
# Fraction of rows sampled to detect hot values. Affects load balancing only, never the result.
_SKEW_SAMPLE_FRACTION = 0.02


def normalise_text(text: Column | str) -> Column:
    """Return the text's UTF-8 bytes with ASCII whitespace removed, for comparison."""
    return replaced(text_or_empty(text), ASCII_WHITESPACE).cast("binary")


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose texts are identical apart from whitespace.

    Returns one row per document: ``doc_id``, its group's ``keep_id``, ``group_size``, ``kept`` and
    the group's ``identity``, plus ``doc`` and ``repeats`` for ``select_retained_documents``. Each
    group keeps the document with the longest original text, breaking ties by smallest id.

    Null, empty and blank texts are all equal, and texts are never truncated. Rows with the same id
    and text count as one document. Null ids are valid and sort first. Other columns are ignored,
    and empty input produces an empty result.
    """
    documents = write_scratch_table(assign_content_ids(docs, block_bytes))
    sort_key = struct((-col("length")).alias("shortness"), "doc")
    groups = with_group_aggregates(
        documents,
        ["identity"],
        "doc",
        sums={"group_size": lit(1)},
        minima={"best": sort_key},
    )
    return groups.select(
        "doc.doc_id",
        col("best.doc.doc_id").alias("keep_id"),
        "group_size",
        (col("best.doc") == col("doc")).alias("kept"),
        "identity",
        "doc",
        "repeats",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the retained row of each ``find_exact_duplicates`` group, with all its columns."""
    return select_retained_documents(docs, find_exact_duplicates(docs, block_bytes))


def assign_content_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return each ``doc`` with its ``length``, ``repeats`` and content id (``identity``).

    Content ids are only comparable within this result.
    """
    texts = docs.select("doc_id", "text")
    max_hot_values = limits.BROADCAST_BYTES // (block_bytes + 64)
    sampled_blocks = _split_into_blocks(
        texts.sample(_SKEW_SAMPLE_FRACTION, seed=0), block_bytes
    )
    levels = [
        _assign_value_ids(
            _split_into_blocks(texts, block_bytes), sampled_blocks, max_hot_values
        )
    ]
    max_block_index = levels[0].agg(F.max("last_place")).first()[0] or 0
    for _ in range(max_block_index.bit_length()):
        pairs = _pair_adjacent_ids(levels[-1].filter(col("last_place") > 0))
        levels.append(
            _assign_value_ids(
                pairs, pairs.sample(_SKEW_SAMPLE_FRACTION, seed=0), max_hot_values
            )
        )

    root_ids = union_all(
        ids.filter(col("last_place") == 0).withColumn("level", lit(level))
        for level, ids in enumerate(levels)
    )
    content_id = struct("level", "name").alias("identity")
    return root_ids.groupBy("doc", "length", content_id).agg(
        F.sum("repeats").alias("repeats")
    )


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Split texts into blocks (``value``) indexed by ``place``. Empty text is one empty block."""
    normalised = texts.select(
        once(
            doc=document_key(),
            length=length(text_or_empty("text")),
            content=normalise_text("text"),
        )
    ).withColumn(
        "last_place", expr(f"int(greatest(length(content) - 1, 0) DIV {block_bytes})")
    )
    return normalised.withColumn(
        "place", explode(sequence(lit(0), "last_place"))
    ).select(
        "doc",
        "length",
        "last_place",
        "place",
        lit(1).cast("long").alias("repeats"),
        substring("content", col("place") * block_bytes + 1, block_bytes).alias(
            "value"
        ),
    )


def _pair_adjacent_ids(ids: DataFrame) -> DataFrame:
    """Combine each pair of adjacent ids into one ``value``, padding a leftover id with null."""
    is_left = col("place") % 2 == 0
    pair_indices = (
        shiftright(column, 1).alias(column) for column in ("last_place", "place")
    )
    left, right = (F.max(when(side, col("name"))) for side in (is_left, ~is_left))
    return ids.groupBy("doc", "length", *pair_indices).agg(
        F.sum(when(is_left, col("repeats"))).alias("repeats"),
        struct(left.alias("left"), right.alias("right")).alias("value"),
    )


def _assign_value_ids(
    df: DataFrame, sample_df: DataFrame, max_hot_values: int
) -> DataFrame:
    """Replace each distinct ``value`` with a unique integer id (``name``) and materialize the rows.

    An id combines the value's hash bucket with its rank in that bucket. To avoid skew, hot values
    get negative ids from a bounded lookup table instead, and their rows are spread across buckets.
    """
    hot_values = (
        sample_df.groupBy("value")
        .count()
        .filter(col("count") > 1)
        .orderBy(desc("count"))
        .limit(max_hot_values)
        .select("value", (-1 - monotonically_increasing_id()).alias("listed"))
    )
    num_buckets = lit(_BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession)).cast(
        "long"
    )
    is_rare = isnull("listed")
    bucket_hash = when(is_rare, xxhash64("value")).otherwise(xxhash64("doc", "place"))
    bucketed = df.join(broadcast(hot_values), "value", "left").withColumns(
        {"lane": pmod(bucket_hash, num_buckets), "value": when(is_rare, col("value"))}
    )
    rank = dense_rank().over(Window.partitionBy("lane").orderBy("value"))
    with_ids = bucketed.withColumn(
        "name", coalesce("listed", rank * num_buckets + col("lane"))
    )
    return write_scratch_table(with_ids.drop("value", "listed", "lane"))
