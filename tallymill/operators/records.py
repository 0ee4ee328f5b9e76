"""Parse JSON Lines files into records and repair records split across lines.

The result matches a sequential scan of each file, but the work is distributed across tasks:

1. Every line is parsed once, independently. Only *irregular* lines, those that aren't a JSON
   object, are shuffled and processed further.
2. A multiline record can only end where its opening bracket closes, so bracket matching gives each
   opening line a single candidate record, which is reassembled and validated.
3. ``resolve_jumps`` determines which malformed lines a sequential scan would reach.
4. All lines outside the *spans* that start at those lines are complete records or blank.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    try_subtract,
    when,
)

from tallymill.functions.json_values import STRING_LITERAL, is_blank_line, is_valid_json
from tallymill.functions.text import is_blank, null_to_empty, null_to_zero
from tallymill.operators.joins import union_all
from tallymill.operators.jumps import FAN_IN, resolve_jumps
from tallymill.operators.ordering import SEQUENCE, sequenced, with_running
from tallymill.sources.scratch import Workspace, materialize
from tallymill.sources.sizing import broadcast_if_few_rows, repartition_if_small

BLOCK_LIMIT = 1000

# Parse status of a line or a span of lines.
WHOLE = "whole"
REJOINED = "rejoined"
BLANK = "blank"
DROPPED = "dropped"
REJECTED = "rejected"

# Parses the JSON in the ``text`` column and adds the extracted columns plus ``is_object``, which
# may be true only if the text is exactly one JSON object.
RecordReader = Callable[[DataFrame], DataFrame]

# Bin size, in line positions, for the range join between lines and spans.
_RANGE_BIN_SIZE = 256


class LineFiles:
    """Parsed and validated file lines (``path``, ``line_no``, ``worker_id``, ``line``).

    A record may span at most ``block_limit`` lines. The constructor parses every line in a single
    pass, during which ``reader`` also extracts its columns. Results are materialized in the given
    workspace or, if there is none, for the lifetime of the application.
    """

    def __init__(
        self,
        lines: DataFrame,
        reader: RecordReader,
        block_limit: int = BLOCK_LIMIT,
        work: Workspace | None = None,
    ):
        if block_limit < 1:
            raise ValueError("the block limit must be at least one line")
        self._limit, self._read = block_limit, reader
        self._store = work.store if work else partial(materialize, label="lines")
        parsed = self._store(_parsed_lines(lines, reader))
        self.extents = self._store(_file_line_stats(parsed))
        self._place(parsed)
        self._odd = self._store(_irregular_lines(self._parsed, block_limit))
        self._repairs = _repairs(self._odd, self._parsed, lines)

    def _place(self, parsed: DataFrame) -> None:
        """Assign each line a consecutive ``position``, renumbering only files with gaps."""
        files = self.extents.groupBy("path").agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum("lines").alias("lines"),
        )
        has_gaps = col("high") - (col("lines") - 1) != col("low")
        low, high, max_gapped_lines = files.agg(
            null_to_zero(F.min(when(~has_gaps, col("low")))),
            null_to_zero(F.max(when(~has_gaps, col("high")))),
            null_to_zero(F.max(when(has_gaps, col("lines")))),
        ).first()
        last_position = when(has_gaps, col("lines")).otherwise(col("high") - low)
        self._file_ends = files.select("path", (last_position + 1).alias("file_end"))
        self._last_position = max(high - low, max_gapped_lines)
        if not max_gapped_lines:
            self._parsed = parsed.withColumn("position", col("line_no") - low)
            return
        gapped_files = broadcast_if_few_rows(files.where(has_gaps).select("path"))
        sorted_lines = sequenced(
            parsed.join(gapped_files, "path", "left_semi"), "path", "line_no"
        )
        renumbered = with_running(sorted_lines, ["path"], "position", lit(1)).drop(
            SEQUENCE
        )
        contiguous = parsed.join(gapped_files, "path", "left_anti")
        self._parsed = self._store(renumbered).unionByName(
            contiguous.withColumn("position", try_subtract("line_no", lit(low)))
        )

    def read_line_by_line(self) -> DataFrame:
        """Return the result of applying ``reader`` to each line independently."""
        return self._parsed

    def read_dropping_blocks(self) -> DataFrame:
        """Read records, dropping each unrecoverable line together with the rest of its block.

        Returns one row per record, blank line or dropped block, with ``path``, ``worker_id``,
        ``first_line``, ``last_line``, the ``lines`` count, ``status`` and the ``reader`` columns.
        A dropped block reports only its first line's number, with that line in ``lost_text``.
        """
        spans = self._spans(self._limit, DROPPED)
        blocks = spans.where(is_dropped()).join(self._file_ends, "path", "left")
        blocks = blocks.withColumn("stop", least("stop", "file_end")).drop("file_end")
        return _union_spans(self._outside(spans), spans.where(~is_dropped()), blocks)

    def read_resyncing(self) -> DataFrame:
        """Read records, rejecting only unrecoverable lines.

        The output schema matches that of ``read_dropping_blocks``.
        """
        spans = self._spans(1, REJECTED)
        return _union_spans(self._outside(spans), spans)

    def _spans(self, lines_lost: int, failure_status: str) -> DataFrame:
        """Return the repaired and discarded spans that a sequential scan would reach."""
        is_unrecoverable = isnull("text")
        malformed = self._odd.where("is_damaged").withColumnRenamed("position", "start")
        candidates = malformed.join(self._repairs, ["path", "start"], "left").select(
            "path",
            "worker_id",
            "start",
            coalesce("stop", col("start") + lines_lost).alias("stop"),
            coalesce("covers_objects", lit(lines_lost > 1)).alias("covers_objects"),
            col("line_no").alias("first_line"),
            coalesce("last_line", "line_no").alias("last_line"),
            when(is_unrecoverable, failure_status).otherwise(REJOINED).alias("status"),
            when(is_unrecoverable, col("line")).alias("lost_text"),
            "text",
        )
        resolved = resolve_jumps(candidates, self._limit, self._last_position)
        return self._store(self._read(resolved).drop("text", "is_object"))

    def _outside(self, spans: DataFrame) -> DataFrame:
        """Return the lines not covered by any span, each as a single-line span."""
        # Few spans cover an object line, so broadcasting them usually avoids shuffling most lines.
        object_bins = broadcast_if_few_rows(
            _explode_range_bins(spans.where("covers_objects"))
        )
        objects = self._parsed.where("is_object").join(
            object_bins, _range_join_condition(), "left_anti"
        )
        non_objects = self._odd.where("NOT is_damaged").join(
            _explode_range_bins(spans), _range_join_condition(), "left_anti"
        )
        blank = ~col("is_object") & is_blank(col("line"))
        uncovered = union_all([objects, non_objects]).withColumns(
            {
                "start": col("position"),
                "stop": col("position") + 1,
                "first_line": col("line_no"),
                "last_line": col("line_no"),
                "status": when(blank, BLANK).otherwise(WHOLE),
            }
        )
        return uncovered.select(*spans.drop("covers_objects", "lost_text").columns)


def is_record() -> Column:
    """Return a predicate matching intact and repaired records."""
    return col("status").isin(WHOLE, REJOINED)


def is_dropped() -> Column:
    """Return a predicate matching dropped blocks and rejected lines."""
    return isnotnull("lost_text")


def _union_spans(*spans: DataFrame) -> DataFrame:
    length = col("stop") - col("start")
    return (
        union_all(spans)
        .withColumn("lines", length)
        .drop("start", "stop", "covers_objects")
    )


def _file_line_stats(lines: DataFrame) -> DataFrame:
    """Return the line count and line number range (``low``, ``high``) per file and worker."""
    return lines.groupBy("path", "worker_id").agg(
        F.min("line_no").alias("low"),
        F.max("line_no").alias("high"),
        F.count("*").alias("lines"),
    )


def _parsed_lines(lines: DataFrame, reader: RecordReader) -> DataFrame:
    """Parse every line with ``reader``, keeping the raw ``line`` only for irregular lines."""
    line = col("line")
    lines = repartition_if_small(lines, "path", expr("line_no div 1024"))
    parsed = reader(lines.withColumn("text", when(~is_blank_line(line), line)))
    return parsed.withColumn("line", when(~col("is_object"), null_to_empty(line))).drop(
        "text"
    )


def _irregular_lines(parsed: DataFrame, limit: int) -> DataFrame:
    """Return the lines that aren't JSON objects, annotated with context from nearby lines.

    ``is_damaged`` marks lines that are neither blank nor valid JSON. ``closes`` is the position of
    the closing line for a line that may start a record. ``awaits_object`` marks lines that can
    precede a JSON value and are followed by exactly one object line.
    """
    line, position, balance, closes = map(col, ("line", "position", "opened", "closes"))
    # Copy a segment's leading lines into the previous segment, whose records they may close.
    segment = expr(f"position div {limit * FAN_IN}")
    overlap_segment = expr(f"greatest(position - {limit}, 0) div {limit * FAN_IN}")
    window = Window.partitionBy("path", "stretch").orderBy(position)
    with_depth = (
        parsed.where("NOT is_object")
        .withColumn("opened", _bracket_balance(line))
        .withColumn("stretch", explode(sequence(overlap_segment, segment)))
        .withColumns(
            {
                "depth": F.sum(balance).over(window),
                "next_odd": lead(position).over(window),
            }
        )
    )
    # Emit each line at both its starting and ending nesting depth. Its closing line is the next
    # one that ends at its starting depth.
    levels = posexplode(array(col("depth") - balance, "depth")).alias("after", "level")
    level_window = Window.partitionBy("path", "stretch", "level").orderBy(
        position, "after"
    )
    opens_record = (balance > 0) & line.rlike(r"\A[ \t\r\n]*[{\[]")
    expects_value = line.rlike(r"(?:\A|[:,\[])\s*+\z")
    return (
        with_depth.select("*", levels)
        .withColumn("closes", lead(position).over(level_window))
        .where((col("after") == 0) & (col("stretch") == segment))
        .select(
            *parsed.columns,
            (~is_blank(line) & ((balance != 0) | ~is_valid_json(line))).alias(
                "is_damaged"
            ),
            when(opens_record & (closes - position < limit), closes).alias("closes"),
            ((col("next_odd") == position + 2) & expects_value).alias("awaits_object"),
        )
    )


def _bracket_balance(line: Column) -> Column:
    """Count opening minus closing brackets outside JSON strings, which never span lines."""
    outside_strings = regexp_replace(line, STRING_LITERAL, "")
    open_count = regexp_count(outside_strings, lit(r"[{\[]"))
    return open_count - regexp_count(outside_strings, lit(r"[}\]]"))


def _repairs(irregular: DataFrame, parsed: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the spans of lines that form valid JSON when concatenated.

    A span consists of irregular lines, except for the rare nested object on its own line. The input
    is reread only in that case. Two consecutive object lines can't be part of any JSON value.
    """
    spans = irregular.where(isnotnull("closes")).select(
        "path", col("position").alias("start"), (col("closes") + 1).alias("stop")
    )
    bins = _explode_range_bins(spans)
    positions = irregular.where("awaits_object").select(
        "path", (col("position") + 1).alias("position")
    )
    positions = positions.join(bins, _range_join_condition(), "left_semi")
    count = positions.count()
    line_keys = parsed.select("path", "line_no", "position").join(
        broadcast_if_few_rows(positions, count), ["path", "position"], "left_semi"
    )
    nested_objects = lines.join(
        broadcast_if_few_rows(line_keys, count), ["path", "line_no"]
    )
    sorted_lines = sort_array(collect_list(struct("position", "line")))
    return (
        union_all([irregular, nested_objects.withColumn("is_object", lit(True))])
        .join(bins, _range_join_condition())
        .groupBy("path", "start", "stop")
        .agg(
            F.count("*").alias("lines_found"),
            F.max("line_no").alias("last_line"),
            bool_or("is_object").alias("covers_objects"),
            array_join(sorted_lines["line"], "\n").alias("text"),
        )
        .where(col("lines_found") == col("stop") - col("start"))
        .where(is_valid_json(col("text")))
    )


def _explode_range_bins(spans: DataFrame) -> DataFrame:
    """Explode each span ``[start, stop)`` into one row per bin that it overlaps."""
    bin_id = expr(
        f"explode(sequence(start div {_RANGE_BIN_SIZE}, (stop - 1) div {_RANGE_BIN_SIZE}))"
    )
    return spans.select(
        col("path").alias("file"), "start", "stop", bin_id.alias("cell")
    )


def _range_join_condition() -> Column:
    """Return the join condition that matches a line to the binned spans containing it."""
    return expr(
        f"path = file AND position div {_RANGE_BIN_SIZE} = cell AND position >= start AND position < stop"
    )
