"""Helpers for grouping marks by document and removing marked spans from text.

A mark is a small tuple of 32-bit integers, such as the start and end of an interval.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from tallymill.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    byte_view,
    list_array,
    run_start_mask,
)

MARKS_SCHEMA = "doc_id long, marks binary"
SPANS_TYPE = "array<struct<start: long, end: long>>"


def pack_marks(doc_ids: np.ndarray, *fields: np.ndarray) -> pa.Table:
    """Pack the given mark fields into one binary value per document."""
    order = np.argsort(doc_ids, kind="stable")
    doc_ids = doc_ids[order]
    marks = np.column_stack(fields).astype("<i4")[order]
    doc_starts = np.flatnonzero(run_start_mask(doc_ids))
    offsets = np.append(doc_starts, len(doc_ids)) * 4 * len(fields)
    return pa.table(
        {
            "doc_id": doc_ids[doc_starts],
            "marks": binary_array(marks.reshape(-1), offsets),
        }
    )


def aggregate_marks(marks: DataFrame) -> DataFrame:
    """Aggregate ``marks`` into one row per document. Row size is bounded by the text length."""
    return marks.groupBy("doc_id").agg(collect_list("marks").alias("marks"))


def unpack_marks(marks: pa.Array, num_fields: int) -> tuple[np.ndarray, ...]:
    """Unpack aggregated marks into their row indices, followed by one array per field."""
    data, offsets = byte_view(marks.flatten())
    parent_rows = np.repeat(
        np.arange(len(marks)), marks.value_lengths().fill_null(0).to_numpy()
    )
    rows = np.repeat(parent_rows, np.diff(offsets) // (4 * num_fields))
    return rows, *data.view("<i4").reshape(-1, num_fields).T.astype(np.int64)


def merge_intervals(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals within each group, sorted by group and start."""
    order = np.lexsort((starts, group_ids))
    group_ids = group_ids[order]
    starts = starts[order]
    ends = ends[order]
    group_offsets = np.cumsum(run_start_mask(group_ids)) << 32
    running_max_end = np.maximum.accumulate(group_offsets + ends)
    first_indices = np.flatnonzero(
        group_offsets + starts > np.append(0, running_max_end)[:-1]
    )
    return (
        group_ids[first_indices],
        starts[first_indices],
        np.maximum.reduceat(ends, first_indices),
    )


def build_span_arrays(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_rows: int
) -> pa.Array:
    """Build a ``SPANS_TYPE`` column of length ``num_rows`` from intervals sorted by row."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return list_array(spans, np.searchsorted(rows, np.arange(num_rows + 1)))


def sum_by_row(rows: np.ndarray, values: np.ndarray, num_rows: int) -> np.ndarray:
    """Sum integer values by row index, returning ``num_rows`` totals."""
    return np.bincount(rows, values, num_rows).astype(np.int64)


def remove_spans(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove byte spans from each text. Spans must be sorted, disjoint and relative to the text."""
    data, offsets = byte_view(texts)
    boundaries = np.column_stack(
        (offsets[rows] + starts, offsets[rows] + ends)
    ).reshape(-1)
    segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    return binary_array(
        data[keep_mask],
        offsets - sizes_to_offsets(sum_by_row(rows, ends - starts, len(texts))),
    )
