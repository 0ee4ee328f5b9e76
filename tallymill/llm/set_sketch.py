"""Shingle sets and their SetSketch registers.

See Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021). For each element of
a set, one exponential value is sampled per register. A register stores the minimum, on a
logarithmic scale truncated to 16 bits. The probability that two sets agree in a register is at
least their Jaccard similarity, and the sketch of a union is the element-wise maximum of the
sketches.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    explode_indices,
    mix64,
    run_start_mask,
)
from tallymill.llm.words import rabin_karp, split_words

NUM_REGISTERS = 192

# The paper's parameters for two-byte registers, which support sets of up to 1e18 elements.
_BASE = 1.001
_RATE = 20
_MAX_REGISTER_VALUE = 65535

_JACCARD_GRID = np.linspace(0, 1, 41)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and the offsets delimiting each set.

    ASCII letters are lowercased. A text with fewer than ``width`` words produces one shingle, or
    none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    sizes = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    rows, positions = explode_indices(sizes)
    widths = np.minimum(words.counts, width)[rows]
    hashes = mix64(rabin_karp(words.hashes, words.bounds[rows] + positions, widths))
    for text_hashes in np.split(hashes, sizes_to_offsets(sizes)[1:-1]):
        text_hashes.sort()
    distinct_mask = run_start_mask(rows, hashes)
    return hashes[distinct_mask], np.searchsorted(
        rows[distinct_mask], np.arange(len(texts) + 1)
    )


def compute_set_sketches(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of registers for each set of 64-bit hashes.

    An element's values are sampled in ascending order with exponential spacings, and each is
    assigned to a random register. Sampling stops once a value reaches the set's largest register
    minimum, which for most elements of a large set happens on the first draw.
    """
    minima = np.full((len(offsets) - 1, NUM_REGISTERS), np.inf)
    set_ids, _ = explode_indices(np.diff(offsets))
    last_values = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        draw_indices = np.arange(
            num_draws + 1, num_draws + max(1, num_draws // 2) + 1, dtype=np.uint64
        )
        random_bits = mix64(elements + (draw_indices * GOLDEN_RATIO_64)[:, None])
        uniform = ((random_bits >> 24).view(np.int64) + 0.5) / (1 << 40)
        values = last_values - np.cumsum(np.log(uniform), axis=0)
        registers = ((random_bits & 0xFFFFFF) * NUM_REGISTERS >> 24).view(np.int64)
        np.minimum.at(
            minima.reshape(-1),
            (set_ids * NUM_REGISTERS + registers).ravel(),
            values.ravel(),
        )
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_values = values[-1, active]
        num_draws += len(draw_indices)
    scaled = np.floor(1 - np.log(minima / (_RATE * NUM_REGISTERS)) / np.log(_BASE))
    return np.clip(scaled, 0, _MAX_REGISTER_VALUE).astype("<u2")


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Jaccard similarity of one set with each of the others by maximum likelihood.

    The likelihood uses both set sizes and the number of registers in which each sketch is greater.
    Returns the estimates and their log-likelihood ratios against the threshold (0 if the estimate
    meets it). A pair that truly meets the threshold yields a ratio of d with a probability of
    about ``exp(-d)``.
    """
    num_greater = (registers > other_registers).sum(axis=1)[:, None]
    num_less = (registers < other_registers).sum(axis=1)[:, None]
    size_fraction = (size / (size + other_sizes))[:, None]
    max_jaccard = (np.minimum(size, other_sizes) / np.maximum(size, other_sizes))[
        :, None
    ]
    candidates = np.hstack(
        (max_jaccard * _JACCARD_GRID, np.minimum(max_jaccard, threshold))
    )

    def compute_p_greater(fraction: np.ndarray) -> np.ndarray:
        exclusive_fraction = np.maximum(fraction - (1 - fraction) * candidates, 1e-300)
        return -np.log1p(-exclusive_fraction * (_BASE - 1) / _BASE) / np.log(_BASE)

    p_greater = compute_p_greater(size_fraction)
    p_less = compute_p_greater(1 - size_fraction)
    p_equal = np.maximum(1 - p_greater - p_less, 1e-300)
    log_likelihood = (
        num_greater * np.log(p_greater)
        + num_less * np.log(p_less)
        + (NUM_REGISTERS - num_greater - num_less) * np.log(p_equal)
    )
    estimates = np.take_along_axis(
        candidates, log_likelihood.argmax(axis=1)[:, None], axis=1
    )[:, 0]
    constrained_log_likelihood = np.where(
        candidates >= threshold, log_likelihood, -np.inf
    )
    return estimates, log_likelihood.max(axis=1) - constrained_log_likelihood.max(
        axis=1
    )
