"""Test that the shuffle is an invertible permutation and shards are balanced with no gaps."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.sharding import assign_shards, permute, write_shards
from tests.llm.corpora import collect_by_id


@settings(deadline=None, database=None)
@given(st.integers(0, 3000), st.integers(-(2**63), 2**64))
def test_permutation_is_invertible_for_any_count(count, seed):
    shuffled = permute(np.arange(count), count, seed)
    assert sorted(shuffled) == list(range(count))
    assert permute(shuffled, count, seed, inverse=True).tolist() == list(range(count))


def test_consecutive_indices_spread_uniformly_over_large_range():
    count = 10**15 + 7
    shuffled = permute(np.arange(16_000), count, seed=0)
    assert permute(shuffled, count, 0, inverse=True).tolist() == list(range(16_000))
    for bins in (shuffled % 16, shuffled * 16 // count):
        assert np.abs(np.bincount(bins) - 1000).max() < 130


def test_permute_rejects_out_of_range_index():
    with pytest.raises(ValueError, match="below 5"):
        permute([5], 5, seed=0)


def test_shard_assignment_follows_row_numbers_regardless_of_partitioning(
    docs, texts, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    assignments = collect_by_id(assign_shards(docs.repartition(5), shards=7, seed=3))
    positions = permute(np.arange(len(texts)), len(texts), seed=3)
    assert {
        doc_id: (row["slot"], row["shard"]) for doc_id, row in assignments.items()
    } == {
        doc_id: divmod(position, 7)
        for doc_id, position in zip(sorted(texts), positions)
    }
    shard_sizes = Counter(row["shard"] for row in assignments.values())
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    assert assignments != collect_by_id(assign_shards(docs, shards=7, seed=4))


def test_write_shards_stores_each_document_once(spark, docs, texts, tmp_path):
    write_shards(docs, str(tmp_path / "shards"), shards=3)
    stored = collect_by_id(spark.read.parquet(str(tmp_path / "shards")))
    assert {doc_id: row["text"] for doc_id, row in stored.items()} == texts
    assert sorted(3 * row["slot"] + row["shard"] for row in stored.values()) == [
        *range(len(texts))
    ]


def test_empty_corpus_returns_no_shard_assignments(no_docs):
    assert collect_by_id(assign_shards(no_docs)) == {}
