"""Test pruned retrieval against exhaustive scoring and leak detection against all-pairs matching."""

import math
import random
import re

import numpy as np
import pytest

from tallymill.llm import bm25, decontamination
from tallymill.llm.decontamination import LeakRules, drop_leaks, find_leaks, split_items
from tests.comparing import rows_of, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    generate_text,
    make_dirty_docs_df,
    assign_random_ids,
)

ITEM_SCHEMA = "item_id long, question string, answer string"


def test_weights_match_bm25_formula():
    weights = bm25.bm25_weights(
        np.array([0, 0, 0, 1]), np.array([7, 7, 8, 8], np.uint64)
    )
    assert weights[0] == pytest.approx(
        math.log(2) * 2 * 2.2 / (2 + 1.2 * (0.25 + 0.75 * 1.5))
    )
    assert weights[3] == pytest.approx(
        math.log(1.2) * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 0.5))
    )


@pytest.mark.parametrize("block", [1, 3, 16])
def test_block_max_wand_matches_exhaustive_scoring(monkeypatch, block):
    monkeypatch.setattr(bm25, "POSTINGS_PER_BLOCK", block)
    rng = np.random.default_rng(block)
    term_mask = rng.random((300, 40)) < np.linspace(0.05, 0.9, 40)
    impacts = rng.random((300, 40)) ** 4 * term_mask
    query_mask = rng.random((200, 40)) < 0.15
    entries, terms = np.nonzero(impacts)
    index = bm25.BlockMaxIndex(
        entries, terms.astype(np.uint64), impacts[entries, terms]
    )
    queries, hits, scores = index.search(*np.nonzero(query_mask))
    exhaustive_scores = query_mask @ impacts.T
    assert (
        sorted(zip(queries, hits))
        == sorted(zip(*np.nonzero(exhaustive_scores >= 1)))
        != []
    )
    assert scores == pytest.approx(exhaustive_scores[queries, hits])


@pytest.fixture(scope="module")
def planted():
    """Return benchmark items and texts with verbatim, reformatted, edited or partial copies."""
    rng = random.Random(4)
    sizes = [
        (30, 0),
        (14, 1),
        (5, 1),
        (2, 1),
        (12, 20),
        (0, 9),
        (300, 3),
        (0, 0),
        (16, 8),
    ]
    items = [
        (n, *(generate_text(rng, size) or None for size in pair))
        for n, pair in enumerate(sizes)
    ]
    items += [(20, *items[0][1:]), (21, "echo " * 15, None)]
    texts = [*EDGE_CASE_TEXTS, f"{generate_text(rng, 100_000)} {items[0][1]}"]
    for _, question, answer in items:
        item_text = f"{question or 'none'} {answer or ''}"
        words = item_text.split()
        variants = [
            item_text,
            answer,
            "“" + ",\n".join(words).upper(),
            apply_random_edits(rng, item_text, 1),
        ]
        variants += [" ".join(words[1 : 1 + size]) for size in (7, 8, 12, 13)]
        for variant in variants:
            texts.append(
                f"{generate_text(rng, rng.randrange(250))} {variant} {generate_text(rng, 5)}"
            )
    minimal_leak = " ".join(items[1][1].split()[:8])
    texts += [
        f"{generate_text(rng, offset)} {minimal_leak}" for offset in range(105, 135)
    ]
    return items, assign_random_ids(texts)


def match_all_pairs(items, texts):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    def count_overlap(words, document):
        width = min(8, len(words))
        starts = range(len(words) - width + 1)
        match_starts = [
            i for i in starts if f" {' '.join(words[i : i + width])} " in document
        ]
        return len({i + offset for i in match_starts for offset in range(width)})

    for doc_id, text in texts.items():
        document = f" {' '.join(tokenize(text))} "
        for item_id, question, answer in (
            (n, tokenize(q), tokenize(a)) for n, q, a in items
        ):
            q_overlap = count_overlap(question, document)
            a_overlap = count_overlap(answer, document)
            covers_half = (
                2 * q_overlap >= len(question) >= 3 or 2 * a_overlap >= len(answer) >= 8
            )
            if covers_half or q_overlap + a_overlap >= 13:
                yield doc_id, item_id, q_overlap + a_overlap


@pytest.mark.parametrize(("passage_words", "index_bytes"), [(128, 1 << 20), (16, 1000)])
def test_find_leaks_matches_brute_force(
    spark, planted, monkeypatch, passage_words, index_bytes
):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", index_bytes)
    items, texts = planted
    items_df = spark.createDataFrame(
        [*items, items[0], (None, "echo echo echo", None)], ITEM_SCHEMA
    )
    leaks_df = find_leaks(
        make_dirty_docs_df(spark, texts),
        items_df,
        LeakRules(passage_words=passage_words),
    )
    expected = sorted(match_all_pairs(items, texts), key=repr)
    assert (
        collect_sorted_tuples(leaks_df, "doc_id", "item_id", "overlap_words")
        == expected
    )
    assert 60 < len({doc_id for doc_id, _, _ in expected}) < len(texts) - 30


def test_drop_leaks_preserves_clean_documents_and_columns(spark, planted):
    items, texts = planted
    docs = make_dirty_docs_df(spark, texts)
    clean_df = drop_leaks(docs, spark.createDataFrame(items, ITEM_SCHEMA))
    assert clean_df.columns == docs.columns
    assert collect_by_id(clean_df).keys() == texts.keys() - {
        leak[0] for leak in match_all_pairs(items, texts)
    }


def test_split_items_extracts_question_and_answer(spark):
    rows = enumerate(
        ["Why? Because.", "2 + 2\nAnswer: 4", "How? A: so", "A statement.", None]
    )
    items_df = split_items(spark.createDataFrame(rows, "item_id long, text string"))
    assert collect_sorted_tuples(items_df) == [
        (0, "Why?", "Because."),
        (1, "2 + 2", " 4"),
        (2, "How?", " so"),
        (3, "A statement.", None),
        (4, None, None),
    ]


def test_empty_corpus_or_benchmark_returns_no_leaks(spark, planted, docs, no_docs):
    assert (
        rows_of(find_leaks(no_docs, spark.createDataFrame(planted[0], ITEM_SCHEMA)))
        == []
    )
    assert rows_of(find_leaks(docs, spark.createDataFrame([], ITEM_SCHEMA))) == []
