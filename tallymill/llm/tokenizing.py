"""Batch pre-tokenization that calls the tokenizer only once per distinct word.

A BPE tokenizer first splits a text into pre-tokens (roughly words) and then encodes each one
independently. This module splits texts at the byte level, at guaranteed pre-token boundaries.
Only the distinct chunks are passed to the tokenizer's own normalizer and pre-tokenizer.
"""

import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallymill.llm.arrays import (
    SMALL_BLOCK_BYTES,
    binary_array,
    sizes_to_offsets,
    byte_view,
    list_array,
    slice_by_size,
)
from tallymill.llm.words import classify_bytes

# Larger blocks have a lower ratio of distinct words, so deduplication saves more work.
BLOCK_BYTES = 40 << 20

_IS_SEPARATOR = bytes(byte in b" \n" for byte in range(256))
_IS_PUNCTUATION = bytes(byte in b".," for byte in range(256))
_IS_VISIBLE = bytes(0x21 <= byte <= 0x7E for byte in range(256))
_IS_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
# UTF-8 lead bytes of the two-byte characters above U+00BF, none of which is whitespace.
_IS_VISIBLE_LEAD_BYTE = bytes(0xC3 <= byte <= 0xDF for byte in range(256))

_STRINGS_PER_BATCH = 1 << 15
_PROBE_TEXT = (
    "It's  a test, Señor É. \n\n  x1 23,456.7 end.\nNext;\n\tcafé   ΟΔΟΣ 漢字 we'll go "
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_json(path: str) -> str:
    """Read and validate a ``tokenizer.json``, returning its contents to ship to the executors.

    Raises ``ValueError`` if its pre-tokens span words or depend on their position in the text.
    """
    tokenizer_json = Path(path).read_text("utf-8")
    encoder = Encoder(tokenizer_json)
    probe = _PROBE_TEXT + "".join(
        f"a {token} b{token}  {token.upper()}" for token in encoder.added
    )
    pre_tokens = encoder.pre_tokens(pa.array([probe]))
    ids = encoder.ids(pre_tokens.distinct).take(pre_tokens.codes).flatten().to_pylist()
    if ids != encoder.tokenizer.encode(probe, add_special_tokens=False).ids:
        raise ValueError(f"{path} doesn't encode each word on its own")
    return tokenizer_json


@dataclass
class PreTokens:
    """Dictionary-encoded pre-tokens for a batch of texts.

    ``codes[bounds[t]:bounds[t + 1]]`` holds the indices into ``distinct`` for text ``t``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


class Encoder:
    """Tokenizer wrapper that exposes pre-tokenization and encoding as separate steps."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        self.added = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self.added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        if pre_tokenizer is None:
            raise ValueError("the tokenizer has no pre-tokens")
        self._normalize = normalizer.normalize_str if normalizer is not None else str
        self._split = pre_tokenizer.pre_tokenize_str

    def pre_tokens(self, texts: pa.Array) -> PreTokens:
        """Split texts into pre-tokens, treating each special token as a single pre-token."""
        slices = slice_by_size(pc.binary_length(texts).to_numpy(), SMALL_BLOCK_BYTES)
        blocks = [_split_into_chunks(texts[block_slice]) for block_slice in slices]
        chunks = pc.dictionary_encode(
            pa.chunked_array([block for block, _ in blocks], pa.binary())
        )
        chunks = chunks.combine_chunks()
        chunk_pre_tokens = self._split_chunks(chunks.dictionary.cast(pa.string()))
        encoded = pc.dictionary_encode(chunk_pre_tokens.flatten())
        codes_by_chunk = pa.ListArray.from_arrays(
            chunk_pre_tokens.offsets, encoded.indices
        )
        codes, sizes, start = [], [], 0
        for block, text_offsets in blocks:
            block_codes = codes_by_chunk.take(chunks.indices.slice(start, len(block)))
            codes.append(block_codes.values.to_numpy())
            sizes.append(np.diff(block_codes.offsets.to_numpy()[text_offsets]))
            start += len(block)
        return PreTokens(
            encoded.dictionary,
            np.concatenate(codes),
            sizes_to_offsets(np.concatenate(sizes)),
        )

    def ids(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the list of token ids for each pre-token."""
        encode = self.tokenizer.model.tokenize
        added = self.added
        return _map_strings(
            lambda text: (
                [added[text]] if text in added else [token.id for token in encode(text)]
            ),
            pre_tokens,
            pa.list_(pa.uint32()),
        )

    def piece_counts(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the number of tokens in each pre-token."""
        encode = self.tokenizer.model.tokenize
        added = self.added
        return _map_strings(
            lambda text: 1 if text in added else len(encode(text)),
            pre_tokens,
            pa.int64(),
        )

    def _split_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return the pre-tokens of each chunk.

        A lowercase ASCII word is already a pre-token, so only its leading space is converted.
        """
        is_plain = pc.match_substring_regex(chunks, r"\A ?[a-z]+\z")
        space_marker = self._split_chunk(" a")[0].removesuffix("a")
        plain_words = pc.replace_substring(chunks.filter(is_plain), " ", space_marker)
        other_chunks = chunks.filter(pc.invert(is_plain))
        pre_token_lists = [
            _map_strings(self._split_chunk, other_chunks, pa.list_(pa.string())),
            list_array(plain_words, np.arange(len(plain_words) + 1)),
        ]
        return pa.concat_arrays(pre_token_lists).take(
            pc.sort_indices(pc.sort_indices(is_plain))
        )

    def _split_chunk(self, chunk: str) -> list[str]:
        pre_tokens = []
        for part in self._around_added.split(chunk):
            if part in self.added:
                pre_tokens.append(part)
            else:
                pre_tokens += [
                    pre_token for pre_token, _ in self._split(self._normalize(part))
                ]
        return pre_tokens


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, returning the chunks and each text's offset into them.

    Splits occur between a visible character and a space or newline, and between a letter and a
    period or comma.
    """
    data, text_offsets = byte_view(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = classify_bytes(data, _IS_VISIBLE)
    is_boundary[2:] |= classify_bytes(data[:-1], _IS_VISIBLE_LEAD_BYTE)
    is_boundary[:-1] &= classify_bytes(data, _IS_SEPARATOR)
    punct_positions = np.flatnonzero(classify_bytes(data, _IS_PUNCTUATION))
    is_boundary[punct_positions] = classify_bytes(data[punct_positions - 1], _IS_LETTER)
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return binary_array(data, chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )


def _map_strings(func, strings: pa.Array, return_type: pa.DataType) -> pa.Array:
    """Apply ``func`` to each string, in batches to limit the Python objects held in memory."""
    starts = range(0, len(strings) + 1, _STRINGS_PER_BATCH)
    batches = (strings.slice(start, _STRINGS_PER_BATCH).to_pylist() for start in starts)
    return pa.concat_arrays(
        [pa.array(list(map(func, batch)), return_type) for batch in batches]
    )
