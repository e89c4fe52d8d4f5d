import numpy as np
import pytest

from aerostrata.llm.language_id import (
    filter_by_language_score,
    train_language_model,
    predict_language,
)
from aerostrata.llm.viterbi import decode_spans
from tests.llm.corpus import SYLLABLES, generate_text, table

TRAINING_ROWS = [
    *((n, generate_text(n, 200, lang), lang) for n in range(20) for lang in SYLLABLES),
    *[(50, generate_text(50, 200), "en")] * 2,
    (51, None, "en"),
    (52, "12 34", "digits"),
    (None, generate_text(0, 5000, "de"), None),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(table(spark, TRAINING_ROWS))


def collect_predictions(spark, model, texts) -> list:
    predictions_df = table(spark, list(enumerate(texts))).select(
        "doc_id", predict_language("text", model)
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


def reference_best_score(scores: np.ndarray, penalty: float) -> float:
    best_scores = scores[:, 0]
    for column in scores.T[1:]:
        best_scores = column + np.maximum(best_scores, best_scores.max() - penalty)
    return best_scores.max()


@pytest.mark.parametrize("penalty", [0.0, 3.0, 40.0, 5000.0])
def test_decoded_path_score_matches_reference_viterbi(penalty):
    lengths = [1, 2, 255, 1, 256, 3000, 7]
    bounds = np.cumsum([0, *lengths])
    scores = (
        np.random.default_rng(0).integers(-9, 1, (3, bounds[-1])).astype(np.float32)
    )
    span_starts, labels = decode_spans(scores, bounds[:-1], penalty)
    path = np.repeat(labels, np.diff([*span_starts, bounds[-1]]))
    assert set(bounds[:-1]) <= set(span_starts)
    for start, end in zip(bounds, bounds[1:]):
        num_switches = np.count_nonzero(np.diff(path[start:end]))
        path_score = (
            scores[path[start:end], np.arange(start, end)].sum()
            - penalty * num_switches
        )
        assert path_score == reference_best_score(scores[:, start:end], penalty)


def test_predicts_language_of_unseen_texts(spark, model):
    languages = list(SYLLABLES) * 10
    texts = [generate_text(100 + n, 12, lang) for n, lang in enumerate(languages)]
    predictions = collect_predictions(
        spark, model, [*texts, generate_text(7, 200_000, "fr").upper()]
    )
    assert model.languages == sorted(SYLLABLES)
    assert [prediction.lang for prediction in predictions] == [*languages, "fr"]
    assert all(0.9 < prediction.score <= 1 for prediction in predictions)


def test_splits_multilingual_text_into_spans_but_ignores_single_loanword(spark, model):
    parts = [
        generate_text(1, 40, "de"),
        " " + generate_text(2, 150, "ru"),
        " " + generate_text(3, 30, "fr") + " 42 ",
    ]
    loanword_text = f"{generate_text(4, 30)} é {generate_text(5, 30)}"
    mixed_pred, loanword_pred = collect_predictions(
        spark, model, ["".join(parts), loanword_text]
    )
    bounds = np.cumsum([0, *map(len, parts)]).tolist()
    assert list(map(tuple, mixed_pred.spans)) == list(
        zip(bounds, bounds[1:], ["de", "ru", "fr"])
    )
    assert mixed_pred.lang == "ru" and 0.5 < mixed_pred.score < 0.8
    assert list(map(tuple, loanword_pred.spans)) == [(0, len(loanword_text), "en")]


def test_texts_without_known_features_have_zero_score_and_no_spans(spark, model):
    predictions = collect_predictions(
        spark, model, [None, "", " \n", "12 + 3 😀", "日本語"]
    )
    assert [(p.lang, p.score, p.spans) for p in predictions] == [("und", 0, [])] * 4 + [
        ("en", 0, [])
    ]


def test_filter_drops_rows_with_low_language_score(spark, model):
    multilingual_text = " ".join(generate_text(1, 50, lang) for lang in SYLLABLES)
    rows = [
        (1, generate_text(9, 50)),
        (1, generate_text(9, 50)),
        (None, generate_text(8, 50)),
        (2, None),
        (3, multilingual_text),
    ]
    docs_df = table(spark, rows)
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert [row.doc_id for row in filtered_df.collect()] == [1, 1, None]
    filtered_without_labels_df = filter_by_language_score(
        docs_df, train_language_model(docs_df)
    )
    assert [row.doc_id for row in filtered_without_labels_df.collect()] == [
        1,
        1,
        None,
        3,
    ]
