"""Test token counts and packed pieces against the tokenizer's output for each full text."""

import json
import random
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm import packing
from tallymill.llm.reports import COUNTING_TOKENIZER, PACKING_TOKENIZER
from tallymill.llm.token_counts import count_tokens
from tallymill.llm.tokenizing import (
    Encoder,
    read_tokenizer_json,
    resolve_tokenizer_path,
)
from tests.comparing import rows_of
from tests.llm import plain
from tests.llm.corpora import collect_by_id

FRAGMENTS = [*"aZéß1.,' \n\t\xa0\x85\x1ć Σİ😀", "'s", "  ", " the", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
    "".join
)


@cache
def encoder_of(name):
    return Encoder(read_tokenizer_json(resolve_tokenizer_path(name)))


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_pre_token_encoding_matches_full_text_encoding(name, sample_texts):
    encoder = encoder_of(name)
    pre_tokens = encoder.pre_tokens(pa.array(sample_texts))
    for text, codes in zip(
        sample_texts, np.split(pre_tokens.codes, pre_tokens.bounds[1:-1]), strict=True
    ):
        ids = encoder.ids(pre_tokens.distinct).take(codes).flatten().to_pylist()
        assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_rejects_position_dependent_tokenizer(tmp_path):
    config = json.loads(
        Path(resolve_tokenizer_path(COUNTING_TOKENIZER)).read_text("utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="on its own"):
        read_tokenizer_json(str(tmp_path / "other.json"))


@pytest.mark.parametrize("shipped_bytes", [0, 8000, 1 << 20])
def test_token_counts_are_exact_for_any_broadcast_size(docs, texts, shipped_bytes):
    path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    counts = collect_by_id(count_tokens(docs, path, shipped_bytes))
    assert {
        doc_id: (row["n_bytes"], row["n_tokens"]) for doc_id, row in counts.items()
    } == {
        doc_id: (len((text or "").encode()), len(tokenizer.encode(text or "").ids))
        for doc_id, text in texts.items()
    }


@settings(deadline=None, database=None)
@given(st.integers(1, 40), st.integers(0, 300), st.integers())
def test_plan_matches_sequential_best_fit_decreasing(capacity, count, seed):
    rng = random.Random(seed)
    length_choices = rng.choices(range(1, capacity + 1), k=rng.randint(1, 12))
    lengths = sorted(rng.choices(length_choices, k=count), reverse=True)
    plan = np.array(packing.plan_best_fit(Counter(lengths), capacity), int).reshape(
        -1, 5
    )
    loads = Counter()
    for length, sequence_id, offset in zip(
        lengths, *packing.locate_pieces(plan, np.arange(count))
    ):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert sorted(loads) == list(range(len(loads)))
    assert sorted(loads.values()) == plain.best_fit_loads(lengths, capacity)


def test_plan_stays_small_for_trillions_of_pieces():
    length_counts = {
        length: random.Random(length).randrange(10**10) for length in range(1, 2049)
    }
    assert len(packing.plan_best_fit(length_counts, 2048)) < 20_000


def test_plan_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.plan_best_fit({9: 1}, 8)


def test_packed_sequences_preserve_all_document_pieces(docs, texts):
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    packed_df = packing.pack_pieces(
        packing.tokenize_into_pieces(docs, path, capacity=401), capacity=401
    )
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4").tolist()
        for row in rows_of(packing.assemble_sequences(packed_df))
    }
    expected = plain.pieces(texts, Tokenizer.from_file(path), 401)
    rows = rows_of(packed_df)
    assert len(rows) == len(expected)
    for row in rows:
        token_ids = sequences[row["sequence_id"]][
            row["offset"] : row["offset"] + row["length"]
        ]
        assert token_ids == expected[row["doc_id"], row["piece"]]
        assert row["start"] == 401 * row["piece"]
    loads = plain.best_fit_loads(map(len, expected.values()), 401)
    assert sorted(map(len, sequences.values())) == loads


def test_empty_corpus_returns_no_token_counts_or_pieces(no_docs):
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    assert rows_of(count_tokens(no_docs, path)) == []
    assert (
        rows_of(packing.pack_pieces(packing.tokenize_into_pieces(no_docs, path))) == []
    )
