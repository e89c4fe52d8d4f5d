import math
from collections import Counter
from itertools import pairwise

import pytest

from aerostrata import limits
from aerostrata.llm.lm_scoring import (
    PRIOR,
    cross_entropy_difference,
    train_bigram_models,
)
from tests.llm.corpus import generate_text, table

TARGET = [(n, generate_text(n, 150)) for n in range(60)] + [(60, None)]
CORPUS = [
    *TARGET,
    *((100 + n, generate_text(100 + n, 150)) for n in range(40)),
    *((200 + n, generate_text(n, 150, "de")) for n in range(80)),
    (300, ""),
    (301, "  TH\u2003er \n"),
    (302, generate_text(1, 30_000, "fr")),
    (None, "no id"),
]


def reference_loss_functions() -> list:
    """Return functions computing a text's per-token loss under the target and background models."""
    word_counts = Counter(
        word for _, text in TARGET for word in (text or "").lower().split()
    )
    vocabulary = {word for word, count in word_counts.items() if count > 1}

    def extract_bigrams(text):
        words = (
            word if word in vocabulary else "<unk>"
            for word in (text or "").lower().split()
        )
        return list(pairwise(["<s>", *words, "<s>"]))

    model_counts = [
        Counter(b for _, text in rows for b in extract_bigrams(text))
        for rows in (TARGET, CORPUS)
    ]
    min_total = min(counts.total() for counts in model_counts)

    def build_loss_function(bigram_counts):
        scale = min_total / bigram_counts.total()
        unigram_counts = Counter()
        context_counts = Counter()
        for (context, word), n in bigram_counts.items():
            unigram_counts[word] += scale * n
            context_counts[context] += scale * (n - 1)

        def loss(context, word):
            unigram_prob = (unigram_counts[word] + 1) / (
                min_total + len(vocabulary) + 2
            )
            discounted_count = scale * max(bigram_counts[context, word] - 1, 0)
            return -math.log2(
                (discounted_count + PRIOR * unigram_prob)
                / (context_counts[context] + PRIOR)
            )

        assert sum(
            2 ** -loss("th", w) for w in [*vocabulary, "<s>", "<unk>"]
        ) == pytest.approx(1)
        return lambda text: sum(loss(*pair) for pair in extract_bigrams(text)) / len(
            extract_bigrams(text)
        )

    return [build_loss_function(counts) for counts in model_counts]


@pytest.fixture(scope="module")
def models(spark):
    return train_bigram_models(table(spark, TARGET), table(spark, CORPUS))


@pytest.mark.parametrize("broadcast_bytes", [0, 30_000, limits.BROADCAST_BYTES])
def test_scores_match_reference_across_broadcast_thresholds(
    spark, models, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(limits, "BROADCAST_BYTES", broadcast_bytes)
    scored_rows = cross_entropy_difference(
        table(spark, [*CORPUS, CORPUS[0]]), models
    ).collect()
    actual, (target_loss, background_loss) = {
        row.doc_id: row for row in scored_rows
    }, reference_loss_functions()
    assert len(scored_rows) == len(CORPUS)
    for doc_id, text in CORPUS:
        expected = (
            target_loss(text),
            background_loss(text),
            target_loss(text) - background_loss(text),
        )
        assert tuple(actual[doc_id])[2:] == pytest.approx(expected, abs=1e-5)
    assert [actual[doc_id].n_tokens for doc_id in (0, 1, 60, 300, 301)] == [
        302,
        151,
        1,
        1,
        3,
    ]

    in_domain, out_of_domain = (
        [actual[first_id + n].score for n in range(40)] for first_id in (100, 200)
    )
    assert max(in_domain) < 0 < min(out_of_domain)


@pytest.mark.parametrize("broadcast_bytes", [0, 5_000])
def test_models_match_reference_when_vocabulary_exceeds_broadcast_threshold(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(limits, "BROADCAST_BYTES", broadcast_bytes)
    docs_df, (target_loss, background_loss) = (
        table(spark, CORPUS),
        reference_loss_functions(),
    )
    scored_df = cross_entropy_difference(
        docs_df, train_bigram_models(table(spark, TARGET), docs_df)
    )
    expected = {
        doc_id: target_loss(text) - background_loss(text) for doc_id, text in CORPUS
    }
    assert {row.doc_id: row.score for row in scored_df.collect()} == pytest.approx(
        expected, abs=1e-5
    )


@pytest.mark.usefixtures("any_size")
def test_word_seen_twice_is_in_vocabulary_regardless_of_target_size(spark):
    target_df = table(spark, [(0, "filler " * 600_000), (1, "twice once twice")])
    docs_df = table(spark, list(enumerate(["twice", "once", "never"])))
    scored_df = cross_entropy_difference(
        docs_df, train_bigram_models(target_df, target_df)
    )
    repeated_entropy, singleton_entropy, unseen_entropy = (
        row.target_entropy for row in sorted(scored_df.collect())
    )
    assert singleton_entropy == unseen_entropy
    assert singleton_entropy - repeated_entropy == pytest.approx(math.log2(3 / 2) / 2)


def test_scores_are_zero_when_target_is_empty(spark):
    docs_df = table(spark, CORPUS[:5])
    scored_df = cross_entropy_difference(
        docs_df, train_bigram_models(table(spark, []), docs_df)
    )
    assert [row.score for row in scored_df.collect()] == [0] * 5
