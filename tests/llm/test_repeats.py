"""Test byte- and word-level substring deduplication against a sliding-window reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import parcels, repeated_bytes, repeated_words, suffix_index
from tallymill.llm.corpus import select_document_texts
from tallymill.llm.suffix_index import SuffixIndex
from tests.llm import plain
from tests.llm.corpora import (
    collect_by_id,
    make_docs_df,
    generate_text,
    get_spans,
    assign_random_ids,
)


def assert_bytes_removed(result_df, texts, length=100):
    actual = collect_by_id(result_df)
    assert actual.keys() == texts.keys()
    for doc_id, (spans, kept_bytes) in plain.repeated_bytes(texts, length).items():
        row = actual[doc_id]
        assert get_spans(row) == spans
        assert (row["kept"], row["n_bytes"] - row["n_removed"]) == (
            kept_bytes,
            len(kept_bytes),
        )


def test_remove_repeated_bytes_matches_reference(docs, texts):
    assert_bytes_removed(repeated_bytes.remove_repeated_bytes(docs), texts)


def test_hot_key_suffixes_are_compared_per_window(docs, texts, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "CROWD", 3)
    assert_bytes_removed(
        repeated_bytes.remove_repeated_bytes(docs, 40, batches=1), texts, 40
    )


def test_splitting_shared_passage_bounds_group_size_and_row_count(spark, monkeypatch):
    rng = random.Random(7)
    original_split = repeated_bytes._split_crowds
    sizes = {}

    def spy_split(spans_df, *args):
        split_df = original_split(spans_df, *args)
        group_sizes_df = split_df.where("bytes IS NOT NULL").groupBy("key").count()
        sizes.update(before=spans_df.count(), after=split_df.count())
        sizes.update(largest=group_sizes_df.agg({"count": "max"}).first()[0])
        return split_df

    monkeypatch.setattr(repeated_bytes, "CROWD", 50)
    monkeypatch.setattr(repeated_bytes, "_split_crowds", spy_split)
    passage = generate_text(rng, 60)
    texts = assign_random_ids(
        [generate_text(rng, 20) + passage + generate_text(rng, 20) for _ in range(400)]
    )
    result_df = repeated_bytes.remove_repeated_bytes(
        make_docs_df(spark, texts), batches=1
    )
    assert_bytes_removed(result_df, texts)
    assert sizes["largest"] <= 50
    assert sizes["before"] < sizes["after"] < 5 * sizes["before"]


def test_index_grows_incrementally_and_merges_equal_size_levels(spark, tmp_path):
    rng = random.Random(5)
    source = "".join(rng.choices("ab\x00", k=4000))
    starts = [rng.randrange(3800) for _ in range(70)]
    texts = assign_random_ids(
        [source[start : start + rng.choice([99, 100, 101, 180])] for start in starts]
    )
    level_sizes = []
    for batch in range(5):
        index = SuffixIndex(spark, str(tmp_path), parts=3)
        index.add(
            select_document_texts(
                make_docs_df(spark, dict(list(texts.items())[batch::5]))
            )
        )
        level_sizes.append(sorted(index.levels().values()))
    assert level_sizes == [[1], [2], [1, 2], [4], [1, 4]]
    assert_bytes_removed(
        repeated_bytes.remove_matches(make_docs_df(spark, texts), index.matches()),
        texts,
    )


@pytest.mark.parametrize("width", [50, 2])
def test_remove_repeated_words_matches_reference(docs, texts, width):
    actual = collect_by_id(repeated_words.remove_repeated_words(docs, width))
    assert actual.keys() == texts.keys()
    for doc_id, (spans, kept_words) in plain.repeated_words(texts, width).items():
        row = actual[doc_id]
        assert get_spans(row) == spans
        assert (plain.words(row["text"]), row["n_words"] - row["n_removed"]) == (
            kept_words,
            len(kept_words),
        )
        assert spans or row["text"] == (texts[doc_id] or "")


@pytest.mark.parametrize(
    "shuffled",
    [
        lambda batch: repeated_words._hash_windows(50, 64, [batch]),
        lambda batch: suffix_index._build_sorted_runs(
            len(batch["text"][0].as_buffer()), 64, [batch]
        ),
    ],
)
def test_window_shared_by_all_documents_causes_no_partition_skew(shuffled):
    copies = pa.record_batch(
        {"doc_id": range(6400), "text": [generate_text(random.Random(1), 50)] * 6400}
    )
    counts = pa.Table.from_batches(shuffled(copies))["count"].to_pylist()
    assert sum(counts) == 6400 and max(counts) < 150


def test_pack_and_unpack_records_round_trip():
    records = np.array([(n, -n) for n in range(1000)], [("a", "<u2"), ("b", "<i8")])
    packed = pa.table(parcels.pack_records(records, records["a"] % 300))
    assert packed["part"].to_pylist() == list(range(300))
    assert (
        sorted(parcels.unpack_records(packed, records.dtype).tolist())
        == records.tolist()
    )


def test_empty_corpus_returns_no_rows(no_docs):
    assert collect_by_id(repeated_bytes.remove_repeated_bytes(no_docs)) == {}
    assert collect_by_id(repeated_words.remove_repeated_words(no_docs)) == {}
