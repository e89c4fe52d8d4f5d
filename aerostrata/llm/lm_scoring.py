"""Score documents by the cross-entropy difference between two bigram language models.

The target model is trained on target texts and the background model on the whole corpus. Both use
the same vocabulary, n-gram order and smoothing, and the larger model's counts are scaled to the size
of the smaller. A document's score is its mean per-token loss under the target model minus that under
the background model, so lower scores are closer to the target domain (Moore and Lewis, 2010).

    P(word | context) = (weight(context, word) + PRIOR * P(word)) / (weight(context) + PRIOR)

A bigram's weight is its count minus one, multiplied by the model's scale factor. This leave-one-out
discount stops a training text from predicting itself and allows singleton bigrams to be pruned.

The vocabulary and bigram tables grow with the corpus and stay distributed. Frequent entries are
broadcast to avoid join skew; the rest are looked up with shuffle joins.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    shiftright,
    when,
    zeroifnull,
)

from aerostrata import limits
from aerostrata.llm.batches import (
    limit_arrow_batch_size,
    iter_chunk_slices,
    prefix_sums,
)
from aerostrata.llm.sharing import broadcast
from aerostrata.llm.text import to_valid_utf8
from aerostrata.llm.vocabulary import (
    BOUNDARY,
    FIRST_WORD,
    UNKNOWN,
    TokenBatch,
    Vocabulary,
    count_words,
)
from aerostrata.scratch import write_scratch_table
from aerostrata.session import create_literal_df

# Minimum count in the target corpus, regardless of its size, for a word to enter the vocabulary.
# Out-of-vocabulary words all map to a single unknown token.
MIN_WORD_COUNT = 2
# Strength of the unigram prior, in pseudo-counts per context. With a much lower value, the background
# model memorizes duplicated documents, which then score like low-quality text.
PRIOR = 10_000.0
MODEL_NAMES = ("target", "background")
# Size of a broadcast bigram entry: one key and two floats.
_ENTRY_BYTES = 16
# Size of a word's id and unigram probabilities in a broadcast join, including hash table overhead.
_SHARES_BYTES = 64


@dataclass(frozen=True)
class ModelPair:
    """Target and background models, one table column each, in bits. Token ids are below ``size``.

    ``vocabulary`` holds each token's unigram loss plus its backoff penalty as a context. A text's
    loss is the sum of its token losses minus the matching gains in ``bigrams``.
    """

    vocabulary: DataFrame
    size: int
    bigrams: DataFrame
    background_tokens: int


def train_bigram_models(target: DataFrame, background: DataFrame) -> ModelPair:
    """Train both models on the ``text`` column of all rows, including duplicates.

    Text is lowercased and split on whitespace. With no target text, every word is out of vocabulary.
    """
    limit_arrow_batch_size(background.sparkSession)
    text_dfs = [
        docs.select(to_valid_utf8("text").alias("text"))
        for docs in (target, background)
    ]
    word_counts = _aggregate_counts(
        *(df.mapInArrow(_count_words, "key string, n long") for df in text_dfs)
    )
    unigrams, vocab_size, totals = _build_vocabulary(word_counts)
    scales = {
        model: min(totals) / max(total, 1) for model, total in zip(MODEL_NAMES, totals)
    }
    unigram_probs = {
        m: (col(m) * scale + 1) / (min(totals) + vocab_size)
        for m, scale in scales.items()
    }
    unigrams = unigrams.select(
        "word",
        "id",
        (col("target") + col("background")).alias("count"),
        *(prob.alias(f"{model}_share") for model, prob in unigram_probs.items()),
    )

    def count_bigrams(tokens: TokenBatch) -> pa.RecordBatch:
        keys, counts = np.unique(_bigram_keys(tokens, vocab_size), return_counts=True)
        return pa.record_batch([keys, counts], ["key", "n"])

    id_lookup = Vocabulary(unigrams.select("word", "count", "id"))
    bigram_counts = _aggregate_counts(
        *(
            id_lookup.map_tokens(df, count_bigrams, "key long, n long")
            for df in text_dfs
        ),
        min_count=2,
    )
    weights = {m: greatest(col(m) - 1, lit(0)) * scale for m, scale in scales.items()}
    bigram_weights = bigram_counts.withColumns({"count": col("background"), **weights})
    vocabulary = write_scratch_table(
        _compute_token_losses(bigram_weights, unigrams, vocab_size)
    )
    return ModelPair(
        vocabulary,
        vocab_size,
        _compute_bigram_gains(bigram_weights, unigrams, vocab_size, sum(totals)),
        totals[1],
    )


def cross_entropy_difference(docs: DataFrame, models: ModelPair) -> DataFrame:
    """Score documents (``doc_id``, ``text``), in bits per token.

    Returns one row per id: ``doc_id``, ``n_tokens`` (words plus the end token), ``target_entropy``,
    ``background_entropy`` and ``score``, their difference.

    Null, empty or blank text contains only the end token, and long texts are not truncated. Rows
    with the same id, including null, are aggregated, so duplicate rows increase the token count
    without changing the score. Other columns are ignored, and empty input returns an empty result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    # At most ``max_entries`` bigrams can have a background frequency above ``1 / max_entries``.
    max_entries = limits.BROADCAST_BYTES // _ENTRY_BYTES
    is_frequent = col("count").cast("double") * max_entries > models.background_tokens
    frequent_bigrams = (
        models.bigrams.where(is_frequent).select("key", *MODEL_NAMES).toArrow()
    )
    scorer = _BigramScorer(
        models.size,
        pd.Index(frequent_bigrams["key"].to_numpy()),
        np.array(
            [
                np.append(frequent_bigrams[model].to_numpy(), np.float32(0))
                for model in MODEL_NAMES
            ]
        ),
    )
    broadcast_scorer = broadcast(docs.sparkSession, scorer)

    def score_batch(tokens: TokenBatch) -> pa.RecordBatch:
        return broadcast_scorer.value.score(tokens)

    texts = docs.select(
        docs["doc_id"].cast("long"), to_valid_utf8("text").alias("text")
    )
    schema = (
        "doc_id long, n_tokens long, target double, background double, rare array<long>"
    )
    partial_losses = write_scratch_table(
        Vocabulary(models.vocabulary).map_tokens(texts, score_batch, schema)
    )
    corrections = (
        partial_losses.select("doc_id", explode("rare").alias("key"))
        .join(models.bigrams.where(~is_frequent).hint("merge"), "key")
        .select(
            "doc_id", lit(0), *(-col(model).cast("double") for model in MODEL_NAMES)
        )
    )
    entropies = (
        (F.sum(m) / F.sum("n_tokens")).alias(f"{m}_entropy") for m in MODEL_NAMES
    )
    return (
        partial_losses.drop("rare")
        .union(corrections)
        .groupBy("doc_id")
        .agg(F.sum("n_tokens").alias("n_tokens"), *entropies)
        .withColumn("score", col("target_entropy") - col("background_entropy"))
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"]):
            yield pa.record_batch(
                list(count_words(batch["text"][chunk_slice])), ["key", "n"]
            )


def _aggregate_counts(
    target_counts: DataFrame, background_counts: DataFrame, min_count: int = 1
) -> DataFrame:
    """Sum the partial counts ``n`` by ``key`` for each model and write them to a scratch table."""
    return write_scratch_table(
        target_counts.selectExpr("key", "n AS target", "0L AS background")
        .union(background_counts.selectExpr("key", "0L", "n"))
        .groupBy("key")
        .agg(*(F.sum(model).alias(model) for model in MODEL_NAMES))
        .where(greatest(*MODEL_NAMES) >= min_count)
    )


def _build_vocabulary(word_counts: DataFrame) -> tuple[DataFrame, int, list[int]]:
    """Return the vocabulary (``word``, ``id``, counts), its size and each model's total token count."""
    is_rare = col("target") < MIN_WORD_COUNT
    token_type = (
        when(col("key") == "", BOUNDARY).when(is_rare, UNKNOWN).otherwise(FIRST_WORD)
    )
    counts_by_type = dict.fromkeys((BOUNDARY, UNKNOWN), (0, 0))
    counts_by_type |= {
        row[0]: row[1:]
        for row in word_counts.groupBy(token_type)
        .agg(*map(F.sum, MODEL_NAMES))
        .collect()
    }

    # The upper bits hold the partition id, and the lower 33 hold the row index within the partition.
    monotonic_id = monotonically_increasing_id()
    known_words = write_scratch_table(
        word_counts.where(token_type == FIRST_WORD).withColumn("serial", monotonic_id)
    )
    known_words = known_words.withColumn("part", shiftright("serial", 33))
    partition_counts = dict(known_words.groupBy("part").count().collect())
    *start_ids, vocab_size = accumulate(partition_counts.values(), initial=FIRST_WORD)
    if vocab_size**2 > 2**63:
        raise OverflowError(f"the bigrams of {vocab_size} words do not fit 64-bit keys")

    spark = word_counts.sparkSession
    offsets = create_literal_df(
        spark, list(zip(partition_counts, start_ids)), "part long, first long"
    )
    indexed_words = known_words.join(F.broadcast(offsets), "part").select(
        "key", col("first") + col("serial") % 2**33, *MODEL_NAMES
    )
    special_rows = [
        ("", token, *counts_by_type[token]) for token in (BOUNDARY, UNKNOWN)
    ]
    special_tokens = create_literal_df(
        spark, special_rows, "word string, id long, target long, background long"
    )
    return (
        special_tokens.union(indexed_words),
        vocab_size,
        [sum(counts) for counts in zip(*counts_by_type.values())],
    )


def _compute_token_losses(
    bigram_weights: DataFrame, unigrams: DataFrame, vocab_size: int
) -> DataFrame:
    """Compute each token's unigram loss plus its backoff penalty as a context."""
    backoff_penalties = bigram_weights.groupBy(
        expr(f"key DIV {vocab_size}").alias("id")
    ).agg(*(log2(1 + F.sum(model) / PRIOR).alias(model) for model in MODEL_NAMES))
    losses = ((zeroifnull(m) - log2(f"{m}_share")).alias(m) for m in MODEL_NAMES)
    return unigrams.join(backoff_penalties.hint("merge"), "id", "left").select(
        "word", "count", "id", *losses
    )


def _compute_bigram_gains(
    bigram_weights: DataFrame, unigrams: DataFrame, vocab_size: int, total_tokens: int
) -> DataFrame:
    """Compute each bigram's loss reduction over unigram backoff, in bits, for both models."""
    max_entries = limits.BROADCAST_BYTES // _SHARES_BYTES
    is_frequent = col("count").cast("double") * max_entries > total_tokens
    frequent_words = F.broadcast(unigrams.where(is_frequent).drop("word", "count"))
    rare_words = unigrams.where(~is_frequent).drop("word", "count").hint("merge")
    bigrams = bigram_weights.withColumn("id", col("key") % vocab_size)
    rare_word_bigrams = bigrams.join(frequent_words, "id", "anti").join(
        rare_words, "id"
    )
    bigrams_with_probs = bigrams.join(frequent_words, "id").unionByName(
        rare_word_bigrams
    )
    gains = (log2(1 + col(m) / (PRIOR * col(f"{m}_share"))) for m in MODEL_NAMES)
    return bigrams_with_probs.select(
        "key",
        "count",
        *(gain.cast("float").alias(model) for model, gain in zip(MODEL_NAMES, gains)),
    )


@dataclass(frozen=True)
class _BigramScorer:
    """Broadcast scorer for frequent bigrams. The last column of ``gains`` is zero, for lookup misses."""

    size: int
    frequent: pd.Index
    gains: np.ndarray

    def score(self, tokens: TokenBatch) -> pa.RecordBatch:
        """Return each text's partial losses and its bigram keys missing from the broadcast index."""
        keys = _bigram_keys(tokens, self.size)
        starts = tokens.starts
        indices = self.frequent.get_indexer(keys)
        # Each token is a context exactly once, because the end token doubles as the start token.
        losses = [
            np.add.reduceat(
                tokens.entries[model].to_numpy() - gains[indices], starts[:-1]
            )
            for model, gains in zip(MODEL_NAMES, self.gains)
        ]
        rare_keys = pa.ListArray.from_arrays(
            prefix_sums(indices < 0)[starts], keys[indices < 0]
        )
        columns = [tokens.docs["doc_id"], np.diff(starts), *losses, rare_keys]
        return pa.record_batch(columns, ["doc_id", "n_tokens", *MODEL_NAMES, "rare"])


def _bigram_keys(tokens: TokenBatch, vocab_size: int) -> np.ndarray:
    """Encode each (previous token, token) pair as an integer key."""
    ids = tokens.entries["id"].to_numpy()
    return np.roll(ids, 1) * vocab_size + ids
