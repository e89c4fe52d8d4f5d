"""Quality filtering with count-based heuristics and a hashed n-gram log-likelihood ratio.

Unigrams, bigrams and two-character word suffixes are hashed into buckets. One multinomial over
the buckets is fitted on trusted texts and another on the raw corpus. A document's score is the
mean log-ratio of its n-grams: near zero for ordinary prose, and strongly negative when they occur
only in the raw corpus. A document is kept if it passes the heuristics and meets a fixed threshold.

Only built-in Spark functions are used, and scoring requires no shuffle.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from aerostrata.functions.binding import let, once
from aerostrata.llm.text import WORD_PATTERN, text_or_empty, words

BUCKET_BITS = 14
# In nats per n-gram: a document is dropped if its n-grams are, on average, less than 0.6 times as
# likely in trusted texts as in the raw corpus.
MIN_LOG_RATIO = -0.5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SYMBOLS = "#*$%&|<>"
_WINDOW_WORDS = 5


def fit_log_ratios(
    trusted_docs: DataFrame, raw_docs: DataFrame, bucket_bits: int = BUCKET_BITS
) -> list[float]:
    """Return each hash bucket's trusted-to-raw log probability ratio, fitted on the ``text`` column.

    All rows are counted, including duplicates. Trusted counts are smoothed towards the raw
    distribution, so log-ratios stay near zero with little trusted text and are zero with none.
    """
    n_buckets = 1 << bucket_bits
    trusted_counts = _count_hash_buckets(trusted_docs, n_buckets)
    raw_counts = [count + 1 for count in _count_hash_buckets(raw_docs, n_buckets)]
    trusted_total = sum(trusted_counts)
    raw_total = sum(raw_counts)
    return [
        math.log(
            (trusted_count * raw_total / raw_count + n_buckets)
            / (trusted_total + n_buckets)
        )
        for trusted_count, raw_count in zip(trusted_counts, raw_counts)
    ]


def assess_quality(
    docs: DataFrame, log_ratios: Sequence[float], min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Compute quality metrics independently for each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` with:

    - ``n_words``, ``word_chars`` and ``n_symbols``: counts of words, their characters and ``SYMBOLS``;
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: number of words covered by a 5-gram that occurs more than once;
    - ``base_failed``: whether the document has too few words or too many repeated words;
    - ``kept``: whether it passes those heuristics and its ``log_ratio`` is at least the threshold.

    Null, empty or blank text has zero counts and a zero log-ratio, and fails. Long texts are not
    truncated. Duplicate rows are preserved, and ids may be null or non-unique. Other columns are
    ignored, and empty input returns an empty result.
    """
    scored_docs = _score_documents(
        docs.select("doc_id", "text"), log_ratios, min_log_ratio
    )
    return scored_docs.select("row.doc_id", *scored_docs.columns[1:])


def filter_by_quality(
    docs: DataFrame, log_ratios: Sequence[float], min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their original columns."""
    return (
        _score_documents(docs, log_ratios, min_log_ratio).filter("kept").select("row.*")
    )


def _score_documents(
    docs: DataFrame, log_ratios: Sequence[float], min_log_ratio: float
) -> DataFrame:
    text = col("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size("singles"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
        "n_dup_lines": let(lines, _count_duplicates),
        "n_repeat_words": let(_window_hashes(), _count_repeated_words),
    }
    texts = docs.select(struct("*").alias("row"), text_or_empty("text").alias("text"))
    metric_cols = {name: count.cast("long") for name, count in counts.items()}
    metrics = _with_feature_hashes(texts).select(
        "row", once(**metric_cols, log_ratio=_mean_log_ratio(log_ratios))
    )

    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    fails_heuristics = (n_words < MIN_WORDS) | is_repetitive
    passes_filter = ~fails_heuristics & (col("log_ratio") >= min_log_ratio)
    return metrics.select(
        "row",
        *counts,
        fails_heuristics.alias("base_failed"),
        passes_filter.alias("kept"),
        "log_ratio",
    )


def _count_hash_buckets(docs: DataFrame, n_buckets: int) -> list[int]:
    """Count the features of ``_with_feature_hashes`` per bucket. Uses explode, as lambdas lack codegen."""
    exploded_words = docs.select(once(words=words(text_or_empty("text")))).select(
        "*", posexplode("words")
    )
    word = col("col")
    next_word = get("words", col("pos") + 1)
    bigram_hash = xxhash64(
        xxhash64(word), when(isnotnull(next_word), xxhash64(next_word))
    )
    ngrams = exploded_words.select(
        explode(array(xxhash64(word), bigram_hash, _suffix_hash(word))).alias("ngram")
    )
    counts = dict(
        ngrams.groupBy(_bucket_index(col("ngram"), n_buckets)).count().collect()
    )
    return [counts.get(bucket, 0) for bucket in range(n_buckets)]


def _with_feature_hashes(df: DataFrame) -> DataFrame:
    """Add unigram (``singles``), bigram (``pairs``) and suffix (``endings``) hashes, one per word."""
    unigram_hashes = transform("words", lambda word: xxhash64(word))
    next_hashes = F.slice("singles", 2, size("singles"))
    return (
        df.withColumn("words", words(col("text")))
        .withColumns(
            {"singles": unigram_hashes, "endings": transform("words", _suffix_hash)}
        )
        .withColumn(
            "pairs", zip_with("singles", next_hashes, lambda a, b: xxhash64(a, b))
        )
    )


def _suffix_hash(word: Column) -> Column:
    return xxhash64(substring(word, -2, 2), lit(0))


def _bucket_index(ngram: Column, n_buckets: int) -> Column:
    return ngram.bitwiseAND(n_buckets - 1)


def _mean_log_ratio(log_ratios: Sequence[float]) -> Column:
    # The optimizer constant-folds this; building one literal per bucket would be slow.
    ratio_lookup = from_json(lit(json.dumps(list(log_ratios))), "array<double>")
    total = aggregate(
        concat("singles", "pairs", "endings"),
        lit(0.0),
        lambda acc, ngram: acc + ratio_lookup[_bucket_index(ngram, len(log_ratios))],
    )
    return total / greatest(3 * size("singles").cast("long"), lit(1))


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return size(values) - size(array_distinct(values))


def _window_hashes() -> Column:
    """Compute a 64-bit hash of each 5-gram from two bigram hashes and the last word's hash."""
    bigram_hashes = col("pairs")
    last_hashes = F.slice("singles", _WINDOW_WORDS, size("singles"))
    return transform(
        last_hashes,
        lambda last_hash, i: xxhash64(
            bigram_hashes[i], bigram_hashes[i + 2], last_hash
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            adjacent_hashes = (
                get(sorted_windows, index + offset)["hash"] for offset in (-1, 1)
            )
            return window["hash"].isin(*adjacent_hashes)

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = zip_with(
            starts,
            F.slice(starts, 2, size(starts)),
            lambda start, next_start: next_start - start,
        )
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(_WINDOW_WORDS))
        )

    indexed_windows = transform(
        windows, lambda w, i: struct(w.alias("hash"), i.alias("start"))
    )
    # Most texts have no duplicate windows, and checking for that is much cheaper than sorting.
    return when(_count_duplicates(windows) == 0, 0).otherwise(
        let(
            let(sort_array(indexed_windows), find_duplicate_starts), count_covered_words
        )
    )
