"""Test GRU gradients and language identification on unseen texts."""

import numpy as np
import pytest

from fieldtally.llm.gru import PADDING, ByteGru
from fieldtally.llm.language import (
    identify_language,
    filter_by_language,
    train_language_model,
)
from fieldtally.llm.queries import document_languages, read_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_docs_df,
    generate_text,
)
from tests.tables import make_dataframe

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 60, lang), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    rows += [
        *((text, "aa") for text in EDGE_CASE_TEXTS),
        ("unlabelled", None),
        ("123", "digits"),
    ]
    return train_language_model(
        make_dataframe(spark, LABELLED_SCHEMA, rows * 2), steps=150
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(weights.astype(float) for weights in ByteGru.initial(3, 4, rng))
    )
    symbols = rng.integers(5, size=(7, 3))
    targets = np.eye(3)
    symbols[4:, 0] = PADDING

    def loss(perturbed: ByteGru) -> float:
        byte_losses = -(np.log(perturbed.probabilities(symbols)) * targets).sum(axis=1)
        return byte_losses[symbols != PADDING].mean()

    for name, gradient in network.gradient(symbols, targets)._asdict().items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        plus, minus = (
            network._replace(**{name: getattr(network, name) + d})
            for d in (delta, -delta)
        )
        assert (loss(plus) - loss(minus)) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )


def test_padding_does_not_affect_predictions():
    rng = np.random.default_rng(0)
    network = ByteGru.initial(3, 4, rng)
    symbols = rng.integers(256, size=(6, 2))
    padded = np.vstack([symbols, np.full((5, 2), PADDING)])
    assert network.probabilities(padded)[:6] == pytest.approx(
        network.probabilities(symbols)
    )


def test_classifies_unseen_documents_using_full_text(spark, model):
    rows = [
        (n, generate_text(100 + n, 12, lang))
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    rows.append((30, f"{generate_text(1, 2000, 'aa')} {generate_text(2, 4000, 'bb')}"))
    predictions = (
        identify_language(create_docs_df(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [*SYLLABLES] * 10 + ["bb"]
    assert all(row.score > 0.85 for row in predictions[:30])
    assert 0.6 < predictions[30].score < 0.8


def test_handles_edge_case_rows(spark, model):
    predictions = identify_language(
        create_docs_df(spark, EDGE_CASE_ROWS, "lang_pred", "score"), model
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert identify_language(create_docs_df(spark, []), model).isEmpty()


def test_filter_keeps_only_target_languages(spark, model):
    rows = list(
        enumerate(
            [
                generate_text(1, 20),
                generate_text(2, 20, "bb"),
                "другое письмо " * 9,
                "42",
                None,
            ]
        )
    )
    docs = create_docs_df(spark, rows, "score")
    assert_rows_equal(
        filter_by_language(docs, model), [(*row, "own") for row in rows[:2]]
    )
    assert_rows_equal(
        filter_by_language(docs, model, languages=["bb"]), [(*rows[1], "own")]
    )


def test_model_trained_without_labels_predicts_undetermined(spark):
    model = train_language_model(
        make_dataframe(spark, LABELLED_SCHEMA, [("words", None)])
    )
    docs = create_docs_df(spark, [(1, "words"), (2, "42")])
    assert_rows_equal(
        identify_language(docs, model),
        [(1, "words", "und", 0.0), (2, "42", "und", 0.0)],
    )
    assert_rows_equal(filter_by_language(docs, model), [(1, "words")])


def test_held_out_accuracy_on_sample_data(spark, sample):
    predictions = document_languages(spark, sample).join(
        read_table(spark, sample, "documents"), "doc_id"
    )
    assert (
        predictions.where("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        >= 0.98
    )


def test_training_includes_language_with_heavily_duplicated_text(spark):
    rows = [(generate_text(n, 30, "aa"), "aa") for n in range(20)] + [
        (generate_text(0, 30, "bb"), "bb")
    ] * 5000
    labelled = make_dataframe(spark, "text string, lang string", rows)
    model = train_language_model(labelled, sample_rows_per_language=20, steps=1)
    assert model.languages == ("aa", "bb")
