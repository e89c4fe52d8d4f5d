import random
from collections import Counter

import pytest

from aerostrata.llm.quality import assess_quality, filter_by_quality, fit_log_ratios
from tests.llm.corpus import generate_text, table, split_words


def generate_corrupted_text(seed: int) -> str:
    """Generate corrupted text without introducing repeated word n-grams."""
    words = generate_text(seed, 200).split()
    return [" | ".join(words), "$$$ ".join(words), "!! ".join(words).upper()][seed % 3]


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    num_symbols = sum(c in "#*$%&|<>" for c in text or "")
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        base_failed,
    )


@pytest.fixture(scope="module")
def log_ratios(spark):
    clean_rows = [(n, generate_text(n, 200)) for n in range(400)]
    raw_rows = [
        *clean_rows,
        *((1000 + n, generate_corrupted_text(n)) for n in range(90)),
        (None, None),
        (5000, ""),
    ]
    return fit_log_ratios(table(spark, clean_rows[:200]), table(spark, raw_rows))


def test_quality_counts_match_reference(spark, log_ratios):
    rng = random.Random(0)
    unique_text = " ".join(map(str, range(40)))
    texts = [
        None,
        "",
        " \n \n",
        "a " * 4,
        "a " * 5,
        "a " * 6,
        "é😀 a\xa0b <#>\r\n\n\nx\nx\n x\nx",
    ]
    texts += [
        f"a b c d e {unique_text} a b c d e",
        f"a b c d e {unique_text[2:]} a b\tc d e",
    ]
    texts += [generate_text(0, 50_000)]
    texts += ["".join(rng.choices("ab* \n", k=rng.randrange(400))) for _ in range(150)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    actual = assess_quality(table(spark, rows), log_ratios).collect()
    assert [tuple(row)[:7] for row in actual] == [
        (n, *reference_counts(text)) for n, text in rows
    ]
    assert not any(row.kept and row.base_failed for row in actual)
    assert actual[0].log_ratio == 0


def test_filter_drops_unseen_corrupted_text_and_retains_clean_text(spark, log_ratios):
    rows = [(n, generate_text(9000 + n, 150)) for n in range(40)]
    rows += [(-n, generate_corrupted_text(500 + n)) for n in range(1, 31)]
    docs_df = table(spark, rows)
    filtered_df = filter_by_quality(docs_df, log_ratios)
    assert filtered_df.columns == docs_df.columns
    assert [row.doc_id for row in filtered_df.collect()] == list(range(40))


def test_score_is_length_normalized_and_needs_no_python_udf_or_shuffle(
    spark, log_ratios, capsys
):
    scored_df = assess_quality(
        table(
            spark,
            [
                (1, generate_corrupted_text(1)),
                (2, f"{generate_corrupted_text(1)} " * 20),
            ],
        ),
        log_ratios,
    )
    short_doc, long_doc = scored_df.collect()
    assert long_doc.log_ratio == pytest.approx(short_doc.log_ratio, abs=0.02)
    scored_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan


def test_log_ratios_are_zero_without_trusted_text(spark):
    assert set(
        fit_log_ratios(
            table(spark, []), table(spark, [(1, generate_corrupted_text(1))]), 6
        )
    ) == {0}
