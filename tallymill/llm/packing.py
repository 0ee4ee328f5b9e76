"""Pack documents into training sequences using best-fit decreasing, avoiding needless splits.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    desc,
    lit,
    sort_array,
    struct,
)

from tallymill.llm.arrays import (
    SMALL_BLOCK_BYTES,
    binary_array,
    sizes_to_offsets,
    explode_indices,
    slice_by_size,
    iter_text_blocks,
)
from tallymill.llm.corpus import select_document_texts
from tallymill.llm.counting import assign_row_numbers
from tallymill.llm.tokenizing import BLOCK_BYTES, Encoder, read_tokenizer_json
from tallymill.sources.scratch import Workspace

MAX_SEQUENCE_LENGTH = 2048

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    separator: int = 0,
) -> DataFrame:
    """Tokenize each document, append the separator id, and split it if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and the token ``ids`` as little-endian uint32. Every piece except a document's last fills a
    whole sequence. A null or empty text yields one piece containing only the separator. Null ids
    are dropped, duplicate ids count once (see ``deduplicate_by_id``), other columns are ignored,
    and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("a sequence must have room for a token")
    encode = partial(_encode, read_tokenizer_json(tokenizer_path), capacity, separator)
    return select_document_texts(docs).mapInArrow(encode, _PIECE_SCHEMA)


def _encode(
    definition: str, capacity: int, separator: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(definition)
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        pre_tokens = encoder.pre_tokens(block["text"])
        encodings = encoder.ids(pre_tokens.distinct)
        for doc_slice in slice_by_size(np.diff(pre_tokens.bounds), SMALL_BLOCK_BYTES):
            offsets = pre_tokens.bounds[doc_slice.start : doc_slice.stop + 1]
            encoded = encodings.take(pre_tokens.codes[offsets[0] : offsets[-1]])
            offsets = encoded.offsets.to_numpy()[offsets - offsets[0]].astype(np.int64)
            token_ids = np.insert(
                encoded.values.to_numpy(), offsets[1:], separator
            ).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            rows, pieces = explode_indices(-(-doc_lengths // capacity))
            lengths = np.minimum(doc_lengths[rows] - pieces * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"][doc_slice].take(rows),
                    "piece": pieces.astype(np.int32),
                    "start": pieces * capacity,
                    "length": lengths,
                    "ids": binary_array(token_ids, 4 * sizes_to_offsets(lengths)),
                }
            )


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Add a zero-based ``sequence_id`` and an ``offset`` to the ``tokenize_into_pieces`` output.

    The result matches a single best-fit-decreasing pass over the whole corpus, with ties in length
    broken by ``doc_id`` and ``piece``. That pass only needs the piece count for each length, so the
    plan is built from the length histogram and tasks look up their pieces by rank. Existing
    ``sequence_id`` and ``offset`` columns are replaced; all other columns are preserved.
    """
    with Workspace(pieces.sparkSession, "packing") as work:
        stored = work.store(pieces.drop("sequence_id", "offset"))
        plan = plan_best_fit(dict(stored.groupBy("length").count().collect()), capacity)
        ranked, _ = assign_row_numbers(
            stored, desc("row.length"), "row.doc_id", "row.piece"
        )
    plan_array = np.array(plan, np.int64).reshape(-1, len(Placement._fields))

    @arrow_udf("struct<sequence_id: long, offset: long>")
    def lookup_positions(ranks: pa.Array) -> pa.Array:
        positions = locate_pieces(plan_array, ranks.to_numpy())
        return pa.StructArray.from_arrays(positions, ["sequence_id", "offset"])

    return ranked.withColumn("place", lookup_positions("number")).select(
        "row.*", "place.*"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id``, with piece ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


class Placement(NamedTuple):
    """A packing plan step for equal-length pieces, starting at ``rank``.

    Consecutive sequences from ``sequence`` receive ``each`` pieces apiece, starting at ``offset``.
    """

    rank: int
    length: int
    each: int
    sequence: int
    offset: int


def locate_pieces(plan: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence id and offset that the plan assigns to each piece rank."""
    step = Placement(*plan[np.searchsorted(plan[:, 0], ranks, "right") - 1].T)
    sequence_delta, piece_index = np.divmod(ranks - step.rank, step.each)
    return step.sequence + sequence_delta, step.offset + piece_index * step.length


def plan_best_fit(length_counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a best-fit-decreasing packing plan from a histogram of piece lengths.

    The best-fit sequence for a piece remains the best fit for that length until no more fit, and
    sequences that had the same free space come next. One lookup therefore covers a whole run of
    equal-length pieces and equivalent sequences. Each length splits at most one run of sequences,
    so the plan size is bounded by the capacity regardless of the number of pieces.
    """
    if not all(
        length is not None and 0 < length <= capacity for length in length_counts
    ):
        raise ValueError(f"a piece must have from 1 to {capacity} tokens")
    tree = _CapacitySegmentTree(capacity)
    plan = []
    rank = 0
    tree.add(capacity, range(sum(length_counts.values())))
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            free_space, sequences = tree.take_tightest(length)
            pieces_per_sequence = min(free_space // length, remaining)
            filled = sequences[: remaining // pieces_per_sequence]
            plan.append(
                Placement(
                    rank,
                    length,
                    pieces_per_sequence,
                    filled.start,
                    capacity - free_space,
                )
            )
            tree.add(free_space, sequences[len(filled) :])
            tree.add(free_space - pieces_per_sequence * length, filled)
            rank += pieces_per_sequence * len(filled)
            remaining -= pieces_per_sequence * len(filled)
    return plan


class _CapacitySegmentTree:
    """Segment tree indexing sequences by free space. Each node stores its subtree's maximum."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, sequences: range) -> None:
        if free_space and sequences:
            self._runs[free_space].append(sequences)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Pop a run of sequences with the least free space that still fits ``length``."""
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        sequences = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, sequences

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )
