"""Vectorized word splitting and hashing for blocks of text, without a string object per word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    byte_view,
    sliding_uint64,
    explode_indices,
    mix64,
)

_IS_WORD_BYTE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_IS_ALNUM_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass
class Words:
    """Word spans in a shared byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` starts at word ``bounds[t]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word n-gram in a text."""
        text_indices, positions = explode_indices(
            np.maximum(self.counts - width + 1, 0)
        )
        return text_indices, self.bounds[text_indices] + positions


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalization."""
    data, text_offsets = byte_view(texts)
    return _words(data, text_offsets, classify_bytes(data, _IS_WORD_BYTE))


def split_normalised_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words, so that punctuation and case are ignored."""
    data, text_offsets = byte_view(pc.utf8_lower(texts))
    is_word_byte = classify_bytes(data, _IS_ALNUM_BYTE)
    # UTF-8 prefixes: C2 for Latin-1 symbols, E2 80 for general and E3 80 for CJK punctuation.
    latin = np.flatnonzero(data == 0xC2)
    punct = np.flatnonzero(data >> 1 == 0xE2 >> 1)
    punct = punct[data[punct + 1] == 0x80]
    is_word_byte[np.concatenate((latin, latin + 1, punct, punct + 1, punct + 2))] = (
        False
    )
    return _words(data, text_offsets, is_word_byte)


def classify_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte to a boolean using a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), bool)


def _words(
    data: np.ndarray, text_offsets: np.ndarray, is_word_byte: np.ndarray
) -> Words:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading eight bytes at a time."""
    chunks = sliding_uint64(data)
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64
    long_spans = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_spans] - 1) // 8
    parent_indices, positions = explode_indices(tail_chunk_counts)
    spans = long_spans[parent_indices]
    offsets = 8 * (positions + 1)
    tail_chunks = (
        chunks[starts[spans] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - offsets, 8)]
    )
    tail_hashes = mix64(mix64(tail_chunks) + offsets.astype(np.uint64))
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(tail_chunk_counts)[:-1]
    )
    return mix64(hashes)


def rabin_karp(
    symbols: np.ndarray,
    starts: np.ndarray,
    widths: np.ndarray | int,
    base: int = int(GOLDEN_RATIO_64),
) -> np.ndarray:
    """Compute the polynomial rolling hash, modulo 2**64, of the window at each of ``starts``.

    Each hash is the difference of two prefix sums, rescaled by an inverse power of ``base``
    (which must be odd), so its cost is independent of the window width.
    """
    powers = np.cumprod(np.full(len(symbols), base, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(symbols), pow(base, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(symbols * powers)))
    return (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers[starts]
