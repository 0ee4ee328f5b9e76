"""Resolve, in parallel, which forward jumps a sequential scan of a file would take.

A sequential scan jumps past multiline records and dropped blocks, skipping any jumps that start
inside them. Whether a jump is taken therefore depends on all preceding jumps.

No jump is longer than ``max_jump``, so a file segment has at most that many entry points. Each
segment is reduced to one combined jump per entry point. The same problem is then solved
recursively on segments ``FAN_IN`` times as long, which gives each segment its actual entry point.
No group holds more than ``FAN_IN * max_jump`` jumps, regardless of file length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallymill.sources.scratch import materialize

FAN_IN = 50


def resolve_jumps(jumps: DataFrame, max_jump: int, last_position: int) -> DataFrame:
    """Return the jumps (``start`` to ``stop``) taken by a scan of each ``path`` from position 0."""
    return _resolve_by_segment(jumps, max_jump, last_position, max_jump * FAN_IN)


def _resolve_by_segment(
    jumps: DataFrame, max_jump: int, last_position: int, length: int
) -> DataFrame:
    segment = expr(f"start div {length}").alias("stretch")
    if last_position >= length:
        jumps = materialize(jumps, "jumps")
        bounds = jumps.select("path", "start", "stop")
        crossings = bounds.groupBy("path", segment).applyInArrow(
            lambda group: _segment_crossings(group, max_jump), bounds.schema
        )
        entries = _resolve_by_segment(
            crossings, max_jump, last_position, length * FAN_IN
        ).select("path", segment, col("start").alias("entry"))
        joined = jumps.select("*", segment).join(entries, ["path", "stretch"])
        jumps = joined.where(col("start") >= col("entry")).drop("stretch", "entry")
    return jumps.groupBy("path", segment).applyInArrow(_walk, jumps.schema)


def _with_successors(jumps: pa.Table) -> tuple[pa.Table, list[int]]:
    """Return the sorted jumps and, for each, the index of the next jump that a scan reaches."""
    jumps = jumps.sort_by("start")
    return jumps, np.searchsorted(jumps["start"], jumps["stop"]).tolist()


def _walk(jumps: pa.Table) -> pa.Table:
    """Return the jumps visited by following successors from the first jump."""
    jumps, successors = _with_successors(jumps)
    visited, index = [], 0
    while index < len(successors):
        visited.append(index)
        index = successors[index]
    return jumps.take(visited)


def _segment_crossings(jumps: pa.Table, max_jump: int) -> pa.Table:
    """Extend each possible entry jump of a segment to the end of its successor chain."""
    jumps, successors = _with_successors(jumps)
    stops = jumps["stop"].to_pylist()
    for index in reversed(range(len(stops))):
        if successors[index] < len(stops):
            stops[index] = stops[successors[index]]
    return pa.table([jumps["path"], jumps["start"], stops], schema=jumps.schema).slice(
        0, max_jump
    )
