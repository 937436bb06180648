"""Test toxicity scoring on held-out texts."""

from random import Random

import pytest
from pyspark.sql import functions as F

from fieldtally.llm.queries import read_table, toxicity_scores
from fieldtally.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, create_docs_df, words
from tests.tables import make_dataframe

LABEL_SCHEMA = "doc_id long, toxic int"
# Made-up insults.
INSULTS = ["grumpkin", "snarf", "blörtface", "kalomidork"]


def generate_text(doc_id: int) -> str:
    rng = Random(doc_id)
    doc_words = words(doc_id, 120)
    if doc_id % 5 == 0:
        doc_words += rng.choices(INSULTS, k=3)
    return " ".join(rng.sample(doc_words, len(doc_words)))


@pytest.fixture(scope="module")
def model(spark):
    rows = [*((n, generate_text(n)) for n in range(300)), *EDGE_CASE_ROWS]
    labels = [(n, int(n % 5 == 0)) for n in [*range(300), 0, 1]]
    labels += [(None, 1), (1, None), (5, 0), (9000, 0), (9001, 0), (9006, 0), (7777, 1)]
    return train_toxicity_model(
        create_docs_df(spark, rows, "toxic", "id"),
        make_dataframe(spark, LABEL_SCHEMA, labels),
    )


def test_classifies_unseen_texts(spark, model):
    rows = [
        (n, generate_text(n).upper() if n % 2 else generate_text(n))
        for n in range(1000, 1200)
    ]
    scored_rows = score_toxicity(create_docs_df(spark, rows), model).collect()
    assert {row.doc_id for row in scored_rows if row.score >= 0.7} == set(
        range(1000, 1200, 5)
    )


def test_edge_case_rows_score_low_and_long_text_with_toxic_suffix_scores_high(
    spark, model
):
    rows = [*EDGE_CASE_ROWS, (1, f"{LONG_TEXT} {' '.join(INSULTS * 500)}")]
    scored_rows = (
        score_toxicity(create_docs_df(spark, rows, "score"), model)
        .drop("text")
        .collect()
    )
    assert len(scored_rows) == len(rows)
    assert all(
        0.7 <= row.score <= 1 if row.doc_id == 1 else 0 <= row.score < 0.3
        for row in scored_rows
    )


@pytest.mark.parametrize(("labels", "share"), [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, share):
    docs_df = create_docs_df(spark, [(1, "one text"), (2, "another"), (3, None)])
    scored_df = score_toxicity(
        docs_df,
        train_toxicity_model(docs_df, make_dataframe(spark, LABEL_SCHEMA, labels)),
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([share] * 3)


@pytest.mark.parametrize(
    "bound", [{"sample_rows": 3}, {"sample_bytes": 350}, {"sample_text_bytes": 102}]
)
def test_training_sample_respects_each_size_limit(spark, bound):
    docs_df = create_docs_df(spark, [(n, "x" * (100 + n)) for n in range(10)])
    model = train_toxicity_model(
        docs_df,
        make_dataframe(spark, LABEL_SCHEMA, [(n, 0) for n in range(10)]),
        **bound,
    )
    prior_after_three_negatives = 1 / 5
    assert score_toxicity(docs_df, model).first().score == pytest.approx(
        prior_after_three_negatives
    )


def test_handles_examples_without_words_and_empty_table(spark):
    docs_df = create_docs_df(spark, [(1, "?"), (2, None)])
    model = train_toxicity_model(
        docs_df, make_dataframe(spark, LABEL_SCHEMA, [(1, 1), (2, 0)])
    )
    assert [
        row.score for row in score_toxicity(docs_df, model).collect()
    ] == pytest.approx([0.5] * 2)
    assert score_toxicity(create_docs_df(spark, []), model).isEmpty()


def test_held_out_accuracy_on_sample(spark, sample):
    labelled_df = toxicity_scores(spark, sample).join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        labelled_df.where("held_out").groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] >= 0.75
    assert positive_rate_by_label[0] <= 0.01
