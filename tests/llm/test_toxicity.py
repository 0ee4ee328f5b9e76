"""Test the positive-unlabeled (PU) toxicity classifier. The insults are made up for the tests."""

import random

import numpy as np
import pytest

from tallymill.llm import toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_text,
    make_dirty_docs_df,
    assign_random_ids,
)

INSULTS = ["grumblewort", "snagglefoot", "blorp", "zqueeb"]


def generate_toxic_text(rng):
    words = generate_text(rng, rng.randrange(10, 150)).split() + rng.choices(
        INSULTS, k=3
    )
    return " ".join(rng.sample(words, len(words)))


def make_ids_df(spark, ids):
    return spark.createDataFrame([(doc_id,) for doc_id in ids], "doc_id long")


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a corpus in which only a third of the toxic texts are labeled."""
    rng = random.Random(1)
    clean_texts = [generate_text(rng, rng.randrange(150)) for _ in range(1020)]
    texts = assign_random_ids(
        [generate_toxic_text(rng) for _ in range(180)] + clean_texts + EDGE_CASE_TEXTS
    )
    positive_ids = [*list(texts)[:60], *list(texts)[:5], None, 0]
    return toxicity.train_toxicity(
        make_dirty_docs_df(spark, texts), make_ids_df(spark, positive_ids), prior=0.15
    )


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(2)
    texts = {
        n: generate_toxic_text(rng) if n < 100 else generate_text(rng, 5 * (n - 99))
        for n in range(400)
    }
    scores = collect_by_id(toxicity.score_toxicity(make_docs_df(spark, texts), model))
    flagged_ids = {doc_id for doc_id, row in scores.items() if row["score"] >= 0.5}
    assert len(flagged_ids) >= 97 and max(flagged_ids) < 100


def test_detects_case_and_suffix_variants_and_insults_at_end_of_long_text(spark, model):
    long_text = generate_text(random.Random(3), 50_000)
    texts = {
        1: "GRUMBLEWORTS! (Snagglefooted)" * 3,
        2: long_text,
        3: long_text + " blorp" * 60,
        4: None,
    }
    assert collect_by_id(
        toxicity.drop_toxic(make_docs_df(spark, texts), model)
    ).keys() == {2, 4}


def test_edge_case_rows_are_scored_and_retained(docs, texts, model):
    scores = {
        n: row["score"]
        for n, row in collect_by_id(toxicity.score_toxicity(docs, model)).items()
    }
    assert scores.keys() == texts.keys()
    assert {scores[n] for n in texts if not texts[n]} == {min(scores.values())}
    non_toxic_df = toxicity.drop_toxic(docs, model)
    assert (
        non_toxic_df.columns == docs.columns
        and collect_by_id(non_toxic_df).keys() == texts.keys()
    )


def test_negative_risk_is_clamped_at_zero_when_model_can_overfit():
    one_hot_features = toxicity.SparseMatrix(
        np.arange(200), np.arange(200), np.ones(200), 200
    )
    is_toxic = np.arange(200) < 50
    weights, bias = toxicity.fit_non_negative_pu(one_hot_features, is_toxic, 0.4, 200)
    scores = 1 / (1 + np.exp(-weights - bias))
    assert scores[~is_toxic].mean() - 0.4 * scores[is_toxic].mean() == pytest.approx(
        0, abs=0.02
    )


def test_scores_equal_prior_without_positive_examples(spark, docs, no_docs):
    for corpus in (docs, no_docs):
        prior_model = toxicity.train_toxicity(
            corpus, make_ids_df(spark, []), prior=0.25
        )
        scores = [
            row["score"]
            for row in collect_by_id(
                toxicity.score_toxicity(docs, prior_model)
            ).values()
        ]
        assert scores == pytest.approx([0.25] * len(scores))
    assert collect_by_id(toxicity.score_toxicity(no_docs, prior_model)) == {}
