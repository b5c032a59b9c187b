from random import Random

import numpy as np
import pytest

from deskmill.llm.byte_network import Classifier, Weights, compute_gradients, train
from deskmill.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

# Synthetic languages. The first two have the same letter frequencies and differ only in letter order.
SYLLABLES = {"ab": "kal mor tis", "ba": "lak rom sit", "cy": "да ни жо"}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    labels = ["ab"] * 300 + ["ba"] * 40 + ["cy"] * 5
    rows = [(0, generate_text(rng, 50, SYLLABLES[lang]), lang) for lang in labels]
    rows += [
        (1, generate_text(rng, 50), None),
        (2, None, "null"),
        (3, "123 !!", "digits"),
    ]
    return train_language_model(
        make_documents_df(spark, rows), max_examples=150, steps=120
    )


def predict_languages(spark, rows, model):
    return {
        row.doc_id: row
        for row in identify_languages(make_documents_df(spark, rows), model).collect()
    }


def test_classifies_unseen_texts_regardless_of_input_label(spark, model):
    rng = Random(2)
    expected = dict(enumerate(list(SYLLABLES) * 30))
    rows = [
        (n, generate_text(rng, 2 + n, SYLLABLES[lang]).title(), "ab")
        for n, lang in expected.items()
    ]
    predictions = predict_languages(spark, rows, model)
    assert model.languages == tuple(SYLLABLES)
    assert {n: row.lang_pred for n, row in predictions.items()} == expected
    assert all(0.5 < row.score <= 1 for row in predictions.values())


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    rows = list(
        enumerate(
            generate_text(Random(5), 20, syllables) for syllables in SYLLABLES.values()
        )
    )
    for name, saved in {"trained": model, "empty": LanguageModel((), None)}.items():
        saved.save(spark, str(tmp_path / name))
        loaded = LanguageModel.load(spark, str(tmp_path / name))
        assert predict_languages(spark, rows, loaded) == predict_languages(
            spark, rows, saved
        )


def test_prediction_uses_full_text(spark, model):
    rng = Random(3)
    text = f"{generate_text(rng, 10_000, SYLLABLES['ab'])} {generate_text(rng, 30_000, SYLLABLES['ba'])}"
    prediction = predict_languages(spark, [(1, text)], model)[1]
    assert (prediction.lang_pred, prediction.score) == (
        "ba",
        pytest.approx(0.75, abs=0.03),
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_rows(Random(4)), (1, "12 + 3 = 15 😀"), (2, "漢")]
    predictions = identify_languages(make_documents_df(spark, rows), model).collect()
    assert len(predictions) == len(rows)
    undetermined = {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    }
    assert undetermined == {(1, 0), (9000, 0), (9001, 0), (9002, 0)}


def test_empty_tables(spark, model):
    untrained_model = train_language_model(make_documents_df(spark, []))
    assert (
        predict_languages(spark, [(1, "words")], untrained_model)[1].lang_pred == "und"
    )
    assert predict_languages(spark, [], model) == {}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    # Use distinct bytes within each window, since max pooling is not differentiable at ties.
    windows = np.stack([rng.permutation(255)[:16] for _ in range(6)]).astype(np.uint8)
    labels = np.arange(6) % 3
    weights = train(windows, labels, widths=(1, 3), filters_per_width=3, steps=1)

    def compute_loss(perturbed: Weights) -> float:
        return -np.log(
            Classifier(perturbed).probabilities(windows)[np.arange(6), labels]
        ).mean()

    for name, gradient in compute_gradients(weights, windows, labels)._asdict().items():
        delta = 1e-3 * gradient / np.linalg.norm(gradient)
        value = getattr(weights, name)
        plus, minus = (
            weights._replace(**{name: value + offset}) for offset in (delta, -delta)
        )
        assert compute_loss(plus) - compute_loss(minus) == pytest.approx(
            2 * (delta * gradient).sum(), rel=0.05
        )
