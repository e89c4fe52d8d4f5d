"""Language identification with span-level labels for mixed-language text.

Each word's script determines its candidate languages, which are scored by naive Bayes over hashed
letter n-grams. The Viterbi algorithm then finds the best label sequence for the text's words, with
a penalty for each language switch. The text is assigned the language whose spans cover the most
letters.

The model is trained on all labelled rows. It has a fixed size per language (1 MB), so it is
broadcast and prediction requires no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnotnull, struct

from aerostrata.llm.batches import (
    CHUNK_BYTES,
    limit_arrow_batch_size,
    iter_chunk_slices,
    prefix_sums,
    split_words,
)
from aerostrata.llm.letters import (
    BUCKETS,
    SCRIPT_COUNT,
    extract_letter_features,
    build_script_table,
)
from aerostrata.llm.sharing import broadcast
from aerostrata.llm.text import to_valid_utf8
from aerostrata.llm.viterbi import decode_spans

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
MIN_SCORE = 0.4
PREDICTION_SCHEMA = (
    "lang string, score double, letters long,"
    " spans array<struct<start long, end long, lang string>>"
)
# Interpolation weight of the all-language background distribution in the n-gram frequencies.
_SMOOTHING = 0.01
# A language uses a script if at least this fraction of its letters belong to that script.
_MIN_SCRIPT_FRACTION = 0.02
# Layout of a language's count vector: n-gram counts, letter counts by script, then the text count.
_COUNT_VECTOR_SIZE = BUCKETS + SCRIPT_COUNT + 1
_EXCLUDED_SCORE = -1e9


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log-probabilities, script masks and log priors, with one row per language."""

    languages: list[str]
    log_frequencies: np.ndarray
    is_written_in: np.ndarray
    log_priors: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model on ``text`` and ``lang``. Rows with no label or no letters add no n-grams.

    Rows are not deduplicated, and empty input produces a model with no languages.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labelled = docs.filter(isnotnull("lang")).select(
        col("lang").cast("string"), to_valid_utf8("text").alias("text")
    )
    totals = (
        labelled.mapInArrow(_count_features, "lang string, feature long, count long")
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(pc.unique(totals["lang"]).to_pylist())
    counts = np.zeros((len(languages), _COUNT_VECTOR_SIZE))
    language_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_indices, totals["feature"].to_numpy()] = totals["count"].to_numpy()

    ngram_counts = counts[:, :BUCKETS]
    script_counts = counts[:, BUCKETS:-1]
    text_counts = counts[:, -1]
    frequencies = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    background = (frequencies.sum(axis=0) + 1 / BUCKETS) / (len(languages) + 1)
    return LanguageModel(
        languages,
        np.log((1 - _SMOOTHING) * frequencies + _SMOOTHING * background).astype(
            np.float32
        ),
        script_counts
        >= _MIN_SCRIPT_FRACTION * script_counts.sum(axis=1, keepdims=True),
        np.log(text_counts / text_counts.sum()).astype(np.float32),
    )


def predict_language(
    text: Column | str, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> Column:
    """Predict a text's language as a struct of ``lang``, ``score``, ``letters`` and ``spans``.

    ``letters`` is the letter count. The score is the fraction of letters in spans of the predicted
    language, with each span weighted by its label probability. Spans use zero-based code point
    offsets and cover the whole text, regardless of length; words in an unknown script belong to the
    preceding span.

    Text that is null, empty or has no letters is ``UNDETERMINED`` with a score of 0 and no spans,
    as is all text if the model has no languages. Text written entirely in unknown scripts gets the
    most common language, also with a score of 0. Ties go to the language that sorts first.
    """
    spark = SparkSession.active()
    limit_arrow_batch_size(spark)
    model_bc = broadcast(spark, (model, build_script_table()))
    # The score matrix has an entry per word and language, so more languages need smaller chunks.
    chunk_bytes = CHUNK_BYTES * 2 // max(len(model.languages), 4)

    @arrow_udf(PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[chunk_slice] for chunk_slice in iter_chunk_slices(texts, chunk_bytes)
        )
        return pa.concat_arrays(
            [_predict(chunk, *model_bc.value, switch_penalty) for chunk in chunks]
        )

    return predict(to_valid_utf8(text))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose ``text`` has a language score of at least ``min_score``, with all columns.

    If the model has no languages, only texts without letters are dropped.
    """
    scored = docs.select(
        struct("*").alias("row"), predict_language("text", model).alias("p")
    )
    should_keep = (
        col("p.score") >= min_score if model.languages else col("p.letters") > 0
    )
    return scored.filter(should_keep).select("row.*")


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the per-language feature counts for one partition."""
    script_table = build_script_table()
    totals = defaultdict(lambda: np.zeros(_COUNT_VECTOR_SIZE))
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = totals[language.as_py()]
            counts[-1] += len(texts)
            for chunk_slice in iter_chunk_slices(texts):
                words = split_words(texts[chunk_slice])
                letters = extract_letter_features(words.distinct, script_table)
                occurrences = np.bincount(words.codes)[letters.word].astype(float)
                for features in (*letters.ngrams, BUCKETS + letters.script):
                    counts += np.bincount(features, occurrences, _COUNT_VECTOR_SIZE)
    for language, counts in totals.items():
        if counts[:-1].any():
            features = np.flatnonzero(counts)
            columns = [
                pa.repeat(language, len(features)),
                features,
                counts[features].astype(int),
            ]
            yield pa.record_batch(columns, ["lang", "feature", "count"])


def _score_words(
    words: pa.Array, model: LanguageModel, script_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's per-language scores, letter count and whether it has any candidates."""
    letters = extract_letter_features(words, script_table)
    script_counts = np.bincount(
        letters.word * SCRIPT_COUNT + letters.script,
        minlength=len(words) * SCRIPT_COUNT,
    ).reshape(-1, SCRIPT_COUNT)
    is_candidate = model.is_written_in[:, script_counts.argmax(axis=1)]
    scores = np.empty(is_candidate.shape, np.float32)
    for row, log_frequencies in zip(scores, model.log_frequencies):
        # The n-grams around a letter overlap, so average them to count as one observation.
        letter_scores = sum(log_frequencies[ngram] for ngram in letters.ngrams) / len(
            letters.ngrams
        )
        row[:] = np.bincount(letters.word, letter_scores, len(words))
    scores[~is_candidate] = _EXCLUDED_SCORE
    scores -= scores.max(axis=0, initial=_EXCLUDED_SCORE)
    return (
        scores,
        np.bincount(letters.word, minlength=len(words)),
        is_candidate.any(axis=0),
    )


def _predict(
    texts: pa.Array,
    model: LanguageModel,
    script_table: np.ndarray,
    switch_penalty: float,
) -> pa.StructArray:
    words = split_words(texts)
    word_scores, word_letters, has_candidates = _score_words(
        words.distinct, model, script_table
    )
    letter_counts = np.diff(prefix_sums(word_letters[words.codes])[words.starts])

    scored_indices = np.flatnonzero(has_candidates[words.codes])
    codes = words.codes[scored_indices]
    bounds = np.searchsorted(scored_indices, words.starts)
    text_starts = bounds[:-1][np.diff(bounds) > 0]
    scores = word_scores.take(codes, axis=1)
    scores[:, text_starts] += model.log_priors[:, None]
    span_starts, labels = decode_spans(scores, text_starts, switch_penalty)
    text_indices = np.searchsorted(bounds, span_starts, side="right") - 1

    # The last column represents UNDETERMINED.
    coverage = np.zeros((len(texts), len(model.languages) + 1))
    if len(span_starts):
        span_scores = np.add.reduceat(scores, span_starts, axis=1, dtype=float)
        odds = np.exp(span_scores - span_scores.max(axis=0))
        confidence = odds[labels, np.arange(len(labels))] / odds.sum(axis=0)
        span_letters = np.add.reduceat(word_letters[codes], span_starts)
        np.add.at(coverage, (text_indices, labels), confidence * span_letters)
    most_common_label = model.log_priors.argmax() if model.languages else 0
    fallback_labels = np.where(
        letter_counts > 0, most_common_label, len(model.languages)
    )
    predicted = np.where(coverage.any(axis=1), coverage.argmax(axis=1), fallback_labels)

    languages = pa.array([*model.languages, UNDETERMINED], pa.string())
    offsets = prefix_sums(pc.utf8_length(words.distinct).to_numpy()[words.codes])
    spans = _build_spans(
        offsets[scored_indices[span_starts]],
        languages.take(labels),
        text_indices,
        offsets[words.starts],
    )
    return pa.StructArray.from_arrays(
        [
            languages.take(predicted),
            coverage.max(axis=1) / np.maximum(letter_counts, 1),
            letter_counts,
            spans,
        ],
        ["lang", "score", "letters", "spans"],
    )


def _build_spans(
    span_offsets: np.ndarray,
    languages: pa.Array,
    text_indices: np.ndarray,
    text_bounds: np.ndarray,
) -> pa.ListArray:
    """Build each text's list of spans, extended to cover the whole text.

    ``span_offsets`` and ``text_bounds`` are code point offsets into the concatenated texts.
    """
    is_first = np.diff(text_indices, prepend=-1) > 0
    starts = np.where(is_first, 0, span_offsets - text_bounds[text_indices])
    ends = np.where(
        np.roll(is_first, -1), np.diff(text_bounds)[text_indices], np.roll(starts, -1)
    )
    spans = pa.StructArray.from_arrays(
        [starts, ends, languages], ["start", "end", "lang"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(text_bounds))), spans
    )
