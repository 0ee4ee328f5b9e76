"""Exact substring deduplication: remove long repeated byte strings using suffix arrays.

See Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). The suffix index
finds anchors with matching suffixes. A *candidate span* (one row of ``stretches``) is the text
covered by the windows around an anchor. Spans are grouped by suffix and their windows are compared
byte for byte.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_percentile,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from tallymill.llm import arrays, marks
from tallymill.llm.corpus import select_document_texts, total_text_bytes
from tallymill.llm.parcels import choose_num_partitions
from tallymill.llm.suffix_index import PREFIX_BYTES, SuffixIndex
from tallymill.llm.words import hash_spans
from tallymill.operators.joins import union_all
from tallymill.sources.scratch import Workspace
from tallymill.sources.sizing import broadcast_if_few_rows

# Hot key threshold: if a suffix has more candidate spans than this, they are split into subspans.
CROWD = 2000

_CUTS = 3
_TEXT_BYTES_PER_PARTITION = 16 << 20
_SPANS_PER_PARTITION = 100_000
_WINDOW_BYTES_PER_BATCH = 4 << 20

# A span's anchor and bytes are null once the whole span is known to be a duplicate.
_CANDIDATE_SPAN_SCHEMA = (
    "key long, doc_id long, start long, end long, anchor long, bytes binary"
)


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, batches: int = 4
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Substrings
    never cross documents, may overlap, and are matched against the original input. Returns per
    ``doc_id``: ``n_bytes``, ``n_removed``, the maximal removed ``spans`` (zero-based UTF-8 byte
    offsets, end exclusive) and the ``kept`` bytes, where a removal may have split a character. The
    result is exact and independent of the number of ``batches`` used to build the index.

    Null and empty texts have zero bytes, texts shorter than ``length`` are unchanged, and long
    texts are not truncated. Among identical texts, the smallest id keeps its bytes. Null ids are
    dropped, duplicate ids count once (see ``deduplicate_by_id``), other columns are ignored, and
    empty input gives empty output.
    """
    spark = docs.sparkSession
    texts = select_document_texts(docs)
    num_partitions = choose_num_partitions(
        spark, total_text_bytes(texts), _TEXT_BYTES_PER_PARTITION
    )
    with Workspace(spark, "suffix-matches") as work:
        with Workspace(spark, "suffix-index") as index_workspace:
            index = SuffixIndex(
                spark, index_workspace.new_path(), num_partitions, length
            )
            for batch in _split_by_id_range(texts, batches):
                index.add(batch)
            matches = work.store(index.matches())
        return remove_matches(texts, matches, length)


def remove_matches(
    texts: DataFrame, matches: DataFrame, length: int = 100
) -> DataFrame:
    """Compute the ``remove_repeated_bytes`` result from existing index matches for ``texts``."""
    spark = texts.sparkSession

    def find_partition_duplicates(stretches: pa.Table) -> pa.Table:
        return _find_repeated_windows(stretches, length)

    with Workspace(spark, "repeated-bytes") as work:
        matched = texts.join(marks.aggregate_marks(matches), "doc_id")
        stretches = work.store(
            matched.mapInArrow(
                partial(_extract_candidate_spans, length), _CANDIDATE_SPAN_SCHEMA
            )
        )
        num_partitions = choose_num_partitions(
            spark, stretches.count(), _SPANS_PER_PARTITION
        )
        duplicates = (
            _split_crowds(stretches, length, work)
            .withColumn("part", pmod("key", lit(num_partitions)))
            .groupBy("part")
            .applyInArrow(find_partition_duplicates, marks.MARKS_SCHEMA)
        )
        doc_marks = work.result(marks.aggregate_marks(duplicates))
    schema = f"doc_id long, n_bytes long, n_removed long, spans {marks.SPANS_TYPE}, kept binary"
    return texts.join(doc_marks, "doc_id", "left").mapInArrow(
        _remove_marked_bytes, schema
    )


def _split_by_id_range(texts: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Split the texts into ``doc_id`` ranges with roughly equal row counts."""
    quantiles = [i / batches for i in range(1, batches + 1)]
    boundaries = texts.agg(approx_percentile("doc_id", quantiles)).first()[0] or []
    for boundary in sorted(set(boundaries[:-1])):
        yield texts.where(col("doc_id") <= boundary)
        texts = texts.where(col("doc_id") > boundary)
    yield texts


def _extract_candidate_spans(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in arrays.iter_text_blocks(batches, 16 * arrays.SMALL_BLOCK_BYTES):
        data, doc_offsets = arrays.byte_view(docs["text"])
        rows, starts, window_counts, anchor_offsets = marks.unpack_marks(
            docs["marks"], 3
        )
        positions, unique_indices = np.unique(
            doc_offsets[rows] + starts, return_index=True
        )
        doc_ids = docs["doc_id"].to_numpy()[rows[unique_indices]]
        starts = starts[unique_indices]
        sizes = window_counts[unique_indices] + length - 1
        keys = hash_spans(
            data,
            positions + anchor_offsets[unique_indices],
            np.full(len(unique_indices), PREFIX_BYTES),
        ).view(np.int64)
        text_bytes = data.tobytes()
        for chunk in arrays.slice_by_size(sizes, 4 * _WINDOW_BYTES_PER_BATCH):
            byte_slices = map(
                slice,
                positions[chunk].tolist(),
                (positions[chunk] + sizes[chunk]).tolist(),
            )
            columns = {
                "key": keys[chunk],
                "doc_id": doc_ids[chunk],
                "start": starts[chunk],
                "end": starts[chunk] + sizes[chunk],
                "anchor": starts[chunk] + anchor_offsets[unique_indices[chunk]],
                "bytes": pa.array(
                    [text_bytes[byte_slice] for byte_slice in byte_slices], pa.binary()
                ),
            }
            yield from _deduplicate_batch_spans([pa.record_batch(columns)])


def _duplicate_mask(values: pa.Array) -> np.ndarray:
    """Return a boolean mask of the values that duplicate an earlier value."""
    codes = pc.dictionary_encode(values).indices.to_numpy()
    return ~arrays.run_start_mask(np.maximum.accumulate(codes))


def _span_positions(stretches: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    return [stretches[name].to_numpy() for name in ("doc_id", "start", "end")]


def _deduplicate_batch_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate spans per batch: only first occurrences are shuffled with their bytes and key."""
    for batch in batches:
        batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        is_duplicate = _duplicate_mask(batch["bytes"])
        yield batch.filter(~is_duplicate)
        doc_ids, starts, ends = marks.merge_intervals(
            *_span_positions(batch.filter(is_duplicate))
        )
        keys = arrays.mix64(doc_ids.view(np.uint64)).view(np.int64)
        null_columns = (
            pa.nulls(len(keys), batch[name].type) for name in ("anchor", "bytes")
        )
        yield pa.record_batch(
            [keys, doc_ids, starts, ends, *null_columns], schema=batch.schema
        )


def _split_crowds(stretches: DataFrame, length: int, work: Workspace) -> DataFrame:
    """Reduce skew by repeatedly splitting and rekeying the candidate spans of hot keys.

    At the boundary of a passage shared by many documents, the spans have one key but diverge after
    it. Subspans inside the passage are exact duplicates, and those extending well past it get their
    own keys, so only the boundary subspan is split again. In the worst case, splitting stops at
    single windows.
    """
    non_skewed_dfs = []
    width = length - PREFIX_BYTES + 1
    while width > 1:
        key_counts = stretches.where(col("bytes").isNotNull()).groupBy("key").count()
        hot_keys = work.store(key_counts.where(col("count") > CROWD).select("key"))
        if not (num_hot_keys := hot_keys.count()):
            break
        hot_keys = broadcast_if_few_rows(hot_keys, num_hot_keys)
        width = -(-width // _CUTS)
        non_skewed_dfs.append(stretches.join(hot_keys, "key", "anti"))
        subspans = _split_spans_by_anchor(
            stretches.join(hot_keys, "key", "semi"), length, width
        )
        stretches = work.store(
            subspans.mapInArrow(_deduplicate_batch_spans, _CANDIDATE_SPAN_SCHEMA)
        )
    return union_all([*non_skewed_dfs, stretches])


def _split_spans_by_anchor(stretches: DataFrame, length: int, width: int) -> DataFrame:
    """Group each span's windows into subspans by anchor offset, ``width`` offsets per subspan.

    A subspan's key is a hash of the bytes covered by every window in its offset band. Identical
    windows have the same anchor offset, so they still get the same key.
    """
    start, end, anchor, band = map(col, ("start", "end", "anchor", "band"))
    bands = expr(
        f"sequence((anchor - end + {length}) div {width}, (anchor - start) div {width})"
    )
    max_start = anchor - band * width
    min_start = greatest(max_start - (width - 1), anchor - (length - PREFIX_BYTES))
    subspan_start = greatest(start, min_start)
    subspan_end = least(end, max_start + length)

    def slice_bytes(low: Column, high: Column) -> Column:
        return col("bytes").substr(
            (low - start + 1).cast("int"), (high - low).cast("int")
        )

    return stretches.withColumn("band", explode(bands)).select(
        xxhash64(slice_bytes(max_start, min_start + length), band).alias("key"),
        "doc_id",
        subspan_start.alias("start"),
        subspan_end.alias("end"),
        anchor,
        slice_bytes(subspan_start, subspan_end).alias("bytes"),
    )


def _find_repeated_windows(stretches: pa.Table, length: int) -> pa.Table:
    """Return marks for the windows that duplicate an earlier window in these candidate spans."""
    intervals = [_span_positions(stretches.filter(stretches["bytes"].is_null()))]
    stretches = stretches.filter(stretches["bytes"].is_valid()).sort_by(
        [("key", "ascending"), ("doc_id", "ascending"), ("start", "ascending")]
    )
    is_duplicate = _duplicate_mask(stretches["bytes"].combine_chunks())
    intervals.append(_span_positions(stretches.filter(is_duplicate)))
    stretches = stretches.filter(~is_duplicate)
    _, group_ids, group_sizes = np.unique(
        stretches["key"], return_inverse=True, return_counts=True
    )
    stretches = stretches.filter(group_sizes[group_ids] > 1)

    doc_ids, starts, ends = _span_positions(stretches)
    data, span_offsets = arrays.byte_view(stretches["bytes"].combine_chunks())
    window_counts = ends - starts - length + 1
    group_offsets = arrays.sizes_to_offsets(group_sizes[group_sizes > 1])
    window_bytes = length * np.add.reduceat(window_counts, group_offsets[:-1])
    for chunk in arrays.slice_by_size(window_bytes, _WINDOW_BYTES_PER_BATCH):
        rows, window_offsets = arrays.explode_indices(
            window_counts[group_offsets[chunk.start] : group_offsets[chunk.stop]]
        )
        rows += group_offsets[chunk.start]
        windows = arrays.gather_byte_windows(
            data, span_offsets[rows] + window_offsets, length
        ).reshape(-1)
        is_repeated = _duplicate_mask(
            arrays.binary_array(windows, np.arange(len(rows) + 1) * length)
        )
        window_starts = starts[rows[is_repeated]] + window_offsets[is_repeated]
        intervals.append(
            marks.merge_intervals(
                doc_ids[rows[is_repeated]], window_starts, window_starts + length
            )
        )
    return marks.pack_marks(*map(np.concatenate, zip(*intervals, strict=True)))


def _remove_marked_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in arrays.iter_text_blocks(batches, 4 * arrays.SMALL_BLOCK_BYTES):
        rows, starts, ends = marks.merge_intervals(
            *marks.unpack_marks(docs["marks"], 2)
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": pc.binary_length(docs["text"]).cast(pa.int64()),
                "n_removed": marks.sum_by_row(rows, ends - starts, len(docs)),
                "spans": marks.build_span_arrays(rows, starts, ends, len(docs)),
                "kept": marks.remove_spans(docs["text"], rows, starts, ends),
            }
        )
