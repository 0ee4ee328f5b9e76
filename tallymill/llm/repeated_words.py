"""Remove passages that occur in an earlier document, using Rabin-Karp hashes of word windows."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from tallymill.llm import marks
from tallymill.llm.arrays import (
    SMALL_BLOCK_BYTES,
    byte_view,
    mix64,
    run_start_mask,
    iter_text_blocks,
)
from tallymill.llm.corpus import select_document_texts, total_text_bytes
from tallymill.llm.parcels import (
    PARCEL_SCHEMA,
    pack_records,
    choose_num_partitions,
    unpack_records,
)
from tallymill.llm.words import rabin_karp, split_words
from tallymill.sources.scratch import Workspace

# Bytes of text whose windows are compared together: per block before the shuffle, and per
# partition after it.
_BLOCK_BYTES = 8 << 20
_PARTITION_BYTES = 4 << 20
# Odd base for the second hash, which assigns a window to a partition.
_PARTITION_HASH_BASE = 0xD1342543DE82EF95

_WINDOW_DTYPE = np.dtype(
    [("hash", "<u8"), ("doc_id", "<i8"), ("start", "<i4"), ("settled", "?")]
)
_REPEAT_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4")])


def remove_repeated_words(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove every window of ``width`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, and repeats within one document are ignored. Returns one row per
    ``doc_id`` with ``n_words``, ``n_removed``, the maximal removed ``spans`` (zero-based word
    offsets, end exclusive) and the remaining ``text`` with its original whitespace.

    Every window is hashed twice: one hash selects its partition and the other identifies it
    within that partition. Partitions have a fixed size, so the collision probability per window
    stays near 1e-13 for a corpus of any size. Duplicates within a block of documents are resolved
    before the shuffle, so a common passage reaches its partition once per block.

    Null and empty texts have no words, texts shorter than a window lose none, and long texts are
    not truncated. Among identical texts, the smallest id keeps its words. Null ids are dropped,
    duplicate ids count once (see ``deduplicate_by_id``), other columns are ignored, and empty
    input produces empty output.
    """
    if width < 1:
        raise ValueError("a window must hold a word")
    spark = docs.sparkSession
    texts = select_document_texts(docs)
    num_partitions = choose_num_partitions(
        spark, total_text_bytes(texts), _PARTITION_BYTES
    )
    # Repeat records are fewer and smaller than window records, so use fewer, fuller parcels.
    num_repeat_partitions = num_partitions // 4

    def find_repeats(parcels: pa.Table) -> pa.Table:
        repeats = _repeats(unpack_records(parcels, _WINDOW_DTYPE))
        return pa.table(
            pack_records(
                repeats,
                mix64(repeats["doc_id"].astype(np.uint64)) % num_repeat_partitions,
            )
        )

    def merge_repeat_intervals(parcels: pa.Table) -> pa.Table:
        repeats = unpack_records(parcels, _REPEAT_DTYPE)
        doc_ids = repeats["doc_id"]
        starts = repeats["start"]
        return marks.pack_marks(*marks.merge_intervals(doc_ids, starts, starts + width))

    intervals = (
        texts.mapInArrow(partial(_hash_windows, width, num_partitions), PARCEL_SCHEMA)
        .groupBy("part")
        .applyInArrow(find_repeats, PARCEL_SCHEMA)
        .groupBy("part")
        .applyInArrow(merge_repeat_intervals, marks.MARKS_SCHEMA)
    )
    with Workspace(spark, "repeated-words") as workspace:
        doc_marks = workspace.result(intervals).withColumn("marks", array("marks"))
    schema = f"doc_id long, n_words long, n_removed long, spans {marks.SPANS_TYPE}, text string"
    # Force a sort-merge join: intervals compress so well that their size on disk could mislead
    # Spark into broadcasting them.
    return texts.join(doc_marks.hint("merge"), "doc_id", "left").mapInArrow(
        _remove_marked_words, schema
    )


def _hash_windows(
    width: int, parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        hashed = [
            _extract_windows(docs, width)
            for docs in iter_text_blocks([block], SMALL_BLOCK_BYTES)
        ]
        windows, partition_hashes = map(np.concatenate, zip(*hashed, strict=True))
        is_local_duplicate = _seen_in_earlier_document(
            windows["hash"], windows["doc_id"]
        )
        # Known duplicates need no further comparison, so partition by document and clear the hash.
        windows["settled"] = is_local_duplicate
        windows["hash"][is_local_duplicate] = 0
        partition_hashes[is_local_duplicate] = mix64(
            windows["doc_id"][is_local_duplicate].view(np.uint64)
        )
        yield pack_records(windows, (partition_hashes >> 16) % parts)


def _extract_windows(docs: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(docs["text"])
    rows, window_starts = words.windows(width)
    windows = np.zeros(len(window_starts), _WINDOW_DTYPE)
    windows["hash"] = rabin_karp(words.hashes, window_starts, width)
    windows["doc_id"] = docs["doc_id"].to_numpy()[rows]
    windows["start"] = window_starts - words.bounds[rows]
    return windows, rabin_karp(
        mix64(words.hashes), window_starts, width, _PARTITION_HASH_BASE
    )


def _seen_in_earlier_document(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the windows whose hash also occurs in a document with a smaller id."""
    order = np.argsort(np.ascontiguousarray(hashes))
    group_starts = np.flatnonzero(run_start_mask(hashes[order]))
    counts = np.diff(group_starts, append=len(order))
    ordered_ids = doc_ids[order]
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ordered_ids > np.repeat(
        np.minimum.reduceat(ordered_ids, group_starts), counts
    )
    return is_duplicate


def _repeats(windows: np.ndarray) -> np.ndarray:
    is_duplicate = windows["settled"].copy()
    unresolved = ~is_duplicate
    is_duplicate[unresolved] = _seen_in_earlier_document(
        windows["hash"][unresolved], windows["doc_id"][unresolved]
    )
    return windows[is_duplicate][list(_REPEAT_DTYPE.names)].astype(_REPEAT_DTYPE)


def _remove_marked_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in iter_text_blocks(batches, SMALL_BLOCK_BYTES):
        words, (_, offsets) = split_words(docs["text"]), byte_view(docs["text"])
        rows, starts, ends = marks.unpack_marks(docs["marks"], 2)
        # Each removed span includes the whitespace after its last word.
        word_offsets = np.append(words.starts, offsets[-1])
        byte_starts = word_offsets[words.bounds[rows] + starts] - offsets[rows]
        byte_ends = (
            np.minimum(word_offsets[words.bounds[rows] + ends], offsets[rows + 1])
            - offsets[rows]
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_words": words.counts,
                "n_removed": marks.sum_by_row(rows, ends - starts, len(docs)),
                "spans": marks.build_span_arrays(rows, starts, ends, len(docs)),
                "text": pc.cast(
                    marks.remove_spans(docs["text"], rows, byte_starts, byte_ends),
                    pa.string(),
                ),
            }
        )
