"""An incremental index of sparse suffix arrays for finding candidate long repeats.

Every window of ``length`` bytes has an *anchor* (its minimizer): the position whose next eight
bytes have the lowest hash, among those at least ``PREFIX_BYTES`` bytes from the window's end.
Identical windows have their anchors at the same offset, and a few dozen adjacent windows share
one. It is therefore enough to sort the anchored suffixes by a prefix of that length: a window can
only repeat if its anchor's prefix matches another.

The arrays use the logarithmic method (Bentley and Saxe, "Decomposable Searching Problems", 1980).
A level holds 1, 2, 4, ... batches, and two equal-sized levels merge into the next. After n batches
there are at most log n levels to scan, and each suffix has been rewritten at most log n times.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallymill.llm.arrays import (
    GOLDEN_RATIO_64,
    SMALL_BLOCK_BYTES,
    gather_byte_windows,
    byte_view,
    sliding_uint64,
    explode_indices,
    mix64,
    run_start_mask,
    iter_text_blocks,
)
from tallymill.llm.marks import pack_marks
from tallymill.llm.parcels import PARCEL_SCHEMA, pack_records, unpack_records
from tallymill.llm.words import hash_spans
from tallymill.operators.joins import union_all
from tallymill.sources.outputs import Output
from tallymill.sources.scratch import releasing_shuffles

PREFIX_BYTES = 32

# ``head`` is the suffix's prefix. The suffix anchors ``windows`` consecutive windows beginning at
# ``start``, and ``offset`` is its position within the first one.
_SUFFIX_DTYPE = np.dtype(
    [
        ("head", f"S{PREFIX_BYTES}"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("windows", "<u2"),
        ("offset", "<u2"),
        ("state", "u1"),
    ]
)
# Suffix states: unique so far, representative of its duplicates, or duplicate of a representative.
_ALONE, _STANDS_FOR_OTHERS, _STOOD_FOR = range(3)

_SUFFIXES_PER_RUN = 1 << 19
_BYTES_PER_CHUNK = 1 << 15
_TABLE_NAME = "suffixes"
_INDEX_SCHEMA = f"{PARCEL_SCHEMA}, doc_id long, marks binary"


class SuffixIndex:
    """A suffix index persisted in a directory, which may contain batches from earlier runs.

    Every level is hash-partitioned by suffix prefix into ``parts`` partitions, so each partition
    of a batch is scanned against the same partition of the levels in its own task. Use one
    partition per 16 MB of text to be indexed. Only one writer may add batches at a time, and an
    interrupted batch leaves the index unchanged.
    """

    def __init__(
        self, spark: SparkSession, index_dir: str, parts: int, length: int = 100
    ):
        if not PREFIX_BYTES <= length < 1 << 16:
            raise ValueError(
                f"the length of a repeat must be from {PREFIX_BYTES} to 65535 bytes"
            )
        self._spark = spark
        self._parts = parts
        self._length = length
        self._output = Output(spark, f"{index_dir}/length-{length}-parts-{parts}")
        self._batches = self._output.versions()

    def levels(self) -> dict[int, int]:
        """Return each active level's batch count, keyed by the batch number that wrote it."""
        return _levels_after(len(self._batches))

    def add(self, texts: DataFrame) -> None:
        """Sort the suffixes of a new batch, record their matches and merge the levels.

        ``texts`` is the output of ``select_document_texts``.
        """
        batch_id = len(self._batches) + 1
        scan_levels = list(self.levels())
        merge_levels = [
            level for level in scan_levels if level not in _levels_after(batch_id)
        ]
        runs = texts.mapInArrow(
            partial(_build_sorted_runs, self._length, self._parts), PARCEL_SCHEMA
        )
        sources = {batch_id: runs} | {
            level: self._read(level)
            .where(col("part").isNotNull())
            .select(*runs.columns)
            for level in scan_levels
        }

        def scan_partition(parcels: pa.Table) -> pa.Table:
            return _scan_and_merge(parcels, batch_id, scan_levels, merge_levels)

        parcels = union_all(
            df.withColumn("level", lit(level)) for level, df in sources.items()
        )
        index_rows = parcels.groupBy("part").applyInArrow(scan_partition, _INDEX_SCHEMA)
        with releasing_shuffles(self._spark), self._output.publish(
            self._batches
        ) as version:
            version.write(_TABLE_NAME, index_rows)

    def matches(self) -> DataFrame:
        """Return marks for every suffix, across all batches, whose prefix occurs more than once.

        Each mark holds the start of the first window anchored at the suffix, the number of such
        windows and the anchor's offset in the first. A suffix may appear more than once.
        """
        index_rows = self._read(*range(1, len(self._batches) + 1))
        return index_rows.where(col("doc_id").isNotNull()).select("doc_id", "marks")

    def _read(self, *batch_ids: int) -> DataFrame:
        paths = (
            self._batches[batch_id - 1].path(_TABLE_NAME) for batch_id in batch_ids
        )
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(*paths)


def _levels_after(batches: int) -> dict[int, int]:
    """Return the active levels for a batch count: one per set bit of the count."""
    levels = {}
    while batches:
        levels[batches] = batches & -batches
        batches -= levels[batches]
    return levels


def _build_sorted_runs(
    length: int, parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending, count = [], 0
    for docs in iter_text_blocks(batches, SMALL_BLOCK_BYTES):
        for suffixes in _extract_anchored_suffixes(docs, length):
            pending.append(suffixes)
            count += len(suffixes)
            if count >= _SUFFIXES_PER_RUN:
                yield _pack_run(np.concatenate(pending), parts)
                pending, count = [], 0
    if count:
        yield _pack_run(np.concatenate(pending), parts)


def _extract_anchored_suffixes(
    docs: pa.RecordBatch, length: int
) -> Iterator[np.ndarray]:
    data, offsets = byte_view(docs["text"])
    doc_ids = docs["doc_id"].to_numpy()
    ngrams = sliding_uint64(data)
    num_candidates = length - PREFIX_BYTES + 1
    is_valid_start = np.ones(len(data), bool)
    rows, distance_from_end = explode_indices(np.minimum(np.diff(offsets), length - 1))
    is_valid_start[offsets[rows + 1] - 1 - distance_from_end] = False
    for chunk_start in range(0, len(data) - length + 1, _BYTES_PER_CHUNK):
        starts = np.flatnonzero(
            is_valid_start[chunk_start : chunk_start + _BYTES_PER_CHUNK]
        )
        anchors = _find_minimizers(
            ngrams[chunk_start : chunk_start + _BYTES_PER_CHUNK + num_candidates - 1],
            num_candidates,
        )[starts]
        run_starts = np.flatnonzero(run_start_mask(anchors))
        suffixes = np.zeros(len(run_starts), _SUFFIX_DTYPE)
        suffixes["windows"] = np.diff(run_starts, append=len(starts))
        starts = chunk_start + starts[run_starts]
        anchors = chunk_start + anchors[run_starts].astype(np.int64)
        rows = np.searchsorted(offsets, starts, "right") - 1
        suffixes["head"] = (
            gather_byte_windows(data, anchors, PREFIX_BYTES)
            .reshape(-1)
            .view(f"S{PREFIX_BYTES}")
        )
        suffixes["doc_id"] = doc_ids[rows]
        suffixes["start"] = starts - offsets[rows]
        suffixes["offset"] = anchors - starts
        yield suffixes


def _find_minimizers(ngrams: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum hash in each sliding window of n-grams."""
    keys = ngrams * GOLDEN_RATIO_64 >> 32 << 32 | np.arange(
        len(ngrams), dtype=np.uint64
    )
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return keys.astype(np.uint32)


def _sort_suffixes(suffixes: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix. The stable sort merges each presorted run in linear time."""
    return np.take(suffixes, np.argsort(suffixes["head"], kind="stable"))


def _mark_adjacent_duplicates(suffixes: np.ndarray) -> None:
    duplicate_indices = np.flatnonzero(~run_start_mask(suffixes["head"]))
    suffixes["state"][duplicate_indices - 1] = _STANDS_FOR_OTHERS
    suffixes["state"][duplicate_indices] = _STOOD_FOR


def _pack_run(suffixes: np.ndarray, parts: int) -> pa.RecordBatch:
    """Pack a sorted run, partitioning one suffix per prefix by hash and duplicates by document."""
    suffixes = _sort_suffixes(suffixes)
    _mark_adjacent_duplicates(suffixes)
    prefixes = np.ascontiguousarray(suffixes["head"]).view(np.uint8)
    partition_hashes = hash_spans(
        prefixes,
        np.arange(0, len(prefixes), PREFIX_BYTES),
        np.full(len(suffixes), PREFIX_BYTES),
    )
    is_duplicate = suffixes["state"] == _STOOD_FOR
    partition_hashes[is_duplicate] = mix64(
        suffixes["doc_id"][is_duplicate].view(np.uint64)
    )
    suffixes["head"][is_duplicate] = b""
    return pack_records(suffixes, partition_hashes % parts)


def _scan_and_merge(
    parcels: pa.Table, batch_id: int, scan_levels: list, merge_levels: list
) -> pa.Table:
    """Return one partition of the new level, plus marks for the batch's matches in it."""

    def unpack_level(level: int) -> np.ndarray:
        return unpack_records(
            parcels.filter(pc.equal(parcels["level"], level)), _SUFFIX_DTYPE
        )

    incoming = unpack_level(batch_id)
    is_duplicate = incoming["state"] == _STOOD_FOR
    matched = [incoming[is_duplicate]]
    to_merge = []
    new = _sort_suffixes(incoming[~is_duplicate])
    _mark_adjacent_duplicates(new)
    for level in scan_levels:
        old = unpack_level(level)
        # Both arrays are sorted, so each search resumes where the previous one ended.
        positions = np.searchsorted(old["head"], new["head"])
        new_matches = np.flatnonzero(positions < len(old))
        new_matches = new_matches[
            old["head"][positions[new_matches]] == new["head"][new_matches]
        ]
        old_matches = np.unique(positions[new_matches])
        matched.append(old[old_matches[old["state"][old_matches] == _ALONE]])
        old["state"][old_matches] = _STANDS_FOR_OTHERS
        new["state"][new_matches] = _STOOD_FOR
        if level in merge_levels:
            to_merge.append(old)
    level = _sort_suffixes(np.concatenate([*to_merge, new[new["state"] != _STOOD_FOR]]))
    all_matches = np.concatenate([*matched, new[new["state"] != _ALONE]])
    tables = [
        pa.table(pack_records(level, np.full(len(level), parcels["part"][0].as_py()))),
        pack_marks(
            all_matches["doc_id"],
            all_matches["start"],
            all_matches["windows"],
            all_matches["offset"],
        ),
    ]
    return pa.concat_tables(tables, promote_options="default")
