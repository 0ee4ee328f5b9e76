"""Test the sketch properties LSH banding relies on, and check groups against all-pairs matching."""

import random

import numpy as np
import pytest

from tallymill.llm import near_duplicates
from tallymill.llm.arrays import sizes_to_offsets, mix64
from tallymill.llm.set_sketch import estimate_jaccard, compute_set_sketches
from tests.llm import plain
from tests.llm.corpora import (
    collect_by_id,
    apply_random_edits,
    make_docs_df,
    generate_text,
    assign_random_ids,
)


def compute_sketches(*sets):
    elements = mix64(np.concatenate([np.array(members, np.uint64) for members in sets]))
    return compute_set_sketches(
        elements, sizes_to_offsets([len(members) for members in sets])
    )


def assert_exact_groups(docs, texts):
    actual = collect_by_id(near_duplicates.near_duplicate_groups(docs))
    groups = {
        doc_id: (row["n_shingles"], row["component_id"])
        for doc_id, row in actual.items()
    }
    assert groups == plain.near_duplicates(texts)
    assert all(
        row["kept"] == (doc_id == row["component_id"]) for doc_id, row in actual.items()
    )


def test_union_sketch_equals_elementwise_max_of_sketches():
    *sketches, union = compute_sketches(
        [], [0], range(1, 40), range(20, 5000), range(5000)
    )
    assert (np.max(sketches, axis=0) == union).all() and not sketches[0].any()


@pytest.mark.parametrize("size", [7, 70, 2100])
def test_band_collision_rate_matches_independent_registers(size):
    starts = [10**6 * pair + shift for pair in range(300) for shift in (0, size // 7)]
    registers = compute_sketches(*(range(start, start + size) for start in starts))
    matches = registers[::2] == registers[1::2]
    assert matches.mean() == pytest.approx(0.75, abs=0.01)
    assert matches.reshape(-1, 4).all(axis=1).mean() == pytest.approx(
        0.75**4, abs=0.015
    )


def test_likelihood_estimates_jaccard_and_rejects_only_dissimilar_sets():
    candidates = [
        range(700),
        range(100, 800),
        range(525),
        range(350, 1050),
        range(5000, 5010),
    ]
    query_sketch, *registers = compute_sketches(range(700), *candidates)
    sizes = np.array([len(candidate) for candidate in candidates])
    estimates, rejection_scores = estimate_jaccard(
        query_sketch, 700, np.array(registers), sizes, 0.75
    )
    assert estimates == pytest.approx([1, 0.75, 0.75, 1 / 3, 0], abs=0.08)
    assert (rejection_scores < 20).tolist() == [True, True, True, False, False]


def test_groups_match_reference_for_edge_case_and_long_texts(docs, texts):
    assert_exact_groups(docs, texts)


def test_groups_match_reference_for_hot_buckets_chains_and_borderline_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "CROWD", 8)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 8000)
    rng = random.Random(2)
    original = generate_text(rng, 100)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 120)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    variants = [
        apply_random_edits(rng, original, rng.randint(2, 6)) for _ in range(250)
    ]
    variants += [apply_random_edits(rng, text, 1) for text in variants[:40]]
    overlapping_texts = [
        f"{passage} {generate_text(rng, rng.randint(7, 40))}" for _ in range(150)
    ]
    at_threshold = ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    texts = assign_random_ids(chain + variants + overlapping_texts + at_threshold)
    assert_exact_groups(make_docs_df(spark, texts), texts)


def test_near_duplicates_and_shared_passage_leave_no_hot_buckets(spark, monkeypatch):
    rng = random.Random(3)
    hot_bucket_counts = []
    open_tiles = near_duplicates._open_tiles
    original = generate_text(rng, 200)
    passage = generate_text(rng, 60)
    copies = [apply_random_edits(rng, original, 1) for _ in range(600)]
    overlapping_texts = [f"{passage} {generate_text(rng, 25)}" for _ in range(900)]

    def spy_open_tiles(cells_df):
        sizes_df = (
            cells_df.selectExpr("bucket", "explode(docs)").groupBy("bucket").count()
        )
        hot_bucket_counts.append(
            sizes_df.where(sizes_df["count"] > near_duplicates.CROWD).count()
        )
        return open_tiles(cells_df)

    monkeypatch.setattr(near_duplicates, "_open_tiles", spy_open_tiles)
    deduped_df = near_duplicates.drop_near_duplicates(
        make_docs_df(spark, assign_random_ids(copies + overlapping_texts))
    )
    assert deduped_df.count() == 1 + len(overlapping_texts) and hot_bucket_counts == [0]


def test_empty_corpus_returns_no_groups(no_docs):
    assert collect_by_id(near_duplicates.near_duplicate_groups(no_docs)) == {}
