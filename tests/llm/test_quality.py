"""Test quality signals against a reference, and the label model's unsupervised accuracy estimates."""

import random
import re
from collections import Counter

import pytest

from tallymill.llm import quality
from tallymill.llm.quality import ABSTAIN, BAD, GOOD
from tests.llm import plain
from tests.llm.corpora import collect_by_id, make_docs_df, assign_random_ids


def assert_exact_signals(docs, texts):
    actual = collect_by_id(quality.quality_signals(docs))
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        expected = plain.quality_signals(text)
        assert {name: actual[doc_id][name] for name in expected} == expected, repr(
            text
        )[:80]


def test_signals_match_reference_for_edge_case_and_long_texts(docs, texts):
    assert_exact_signals(docs, texts)


def test_signals_match_reference_for_repetitive_texts(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "a",
        "\n",
        "\n",
        "\r",
        " ",
        "#",
        "|",
        ".",
        "😀",
        "\x85",
        "1",
    ]
    texts = assign_random_ids(
        ["".join(rng.choices(fragments, k=size % 60)) for size in range(600)]
    )
    assert_exact_signals(make_docs_df(spark, texts), texts)


def test_label_model_recovers_accuracies_and_weights_votes():
    rng = random.Random(2)
    accuracies = [0.95, 0.9, 0.85, 0.8, 0.55]
    pattern_counts = Counter()
    for _ in range(20_000):
        label = GOOD if rng.random() < 0.7 else BAD
        votes = (
            label if rng.random() < accuracy else -label for accuracy in accuracies
        )
        pattern_counts[
            tuple(ABSTAIN if rng.random() < 0.3 else vote for vote in votes)
        ] += 1
    model = quality.fit_label_model(pattern_counts, len(accuracies))
    assert model.prior == pytest.approx(0.7, abs=0.02)
    for label, vote_probs in ((GOOD, model.on_good), (BAD, model.on_bad)):
        estimates = [
            rule_probs[label] / (1 - rule_probs[ABSTAIN]) for rule_probs in vote_probs
        ]
        assert estimates == pytest.approx(accuracies, abs=0.03)
    assert (
        model.p_good([GOOD, 0, 0, 0, BAD])
        > 0.9
        > 0.5
        > model.p_good([BAD, 0, 0, 0, GOOD])
    )


def test_scores_edge_case_rows_without_python_udfs(docs, texts, capsys):
    scored_df = quality.score_quality(docs)
    quality.quality_signals(docs).explain()
    scored_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    actual = collect_by_id(scored_df)
    assert actual.keys() == texts.keys()
    assert all(0 <= row["p_good"] <= 1 for row in actual.values())
    for row in (row for row in actual.values() if not row["n_words"]):
        assert set(row["votes"].values()) == {ABSTAIN} and row["good"] is False


def test_empty_corpus_returns_no_scores(no_docs):
    assert collect_by_id(quality.score_quality(no_docs)) == {}
